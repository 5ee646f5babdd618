"""Star schema: dimensions with surrogate keys, key lookups and the fact.

All four keyed dimensions come from one aggregation of the clean rows: the
distinct combinations of the eleven lookup columns, each with its first
position in file order. That table is tiny next to the extract (it grows
with the number of distinct category combinations, not with customers), so
it is materialised once and counted, and its size decides whether the
dimensions and the key map may be broadcast. The fact then needs a single
lookup join instead of four.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.plans import sqlparts
from starling.operators.keys import first_by_order
from starling.schema import (
    CUSTOMER_ATTRIBUTES,
    FACT_COLUMNS,
    FEATURE_COLUMNS,
    KEYED_DIMENSIONS,
    LOOKUP_COLUMNS,
    ORDER_COLUMNS,
    SERVICE_FLAGS,
    SURROGATE_KEYS,
)


def _required(c: str, table: str) -> Column:
    return F.when(F.col(c).isNull(), F.raise_error(F.lit(f"null {c} in {table}"))).otherwise(F.col(c)).alias(c)


def _all_not_null(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


@dataclass
class Star:
    """The six warehouse tables of one load, as DataFrames.

    ``key_map`` maps every observed combination of the lookup columns to its
    four surrogate keys (null where a part of that dimension's key is null).
    """

    clean: DataFrame
    dim_customer: DataFrame
    dimensions: dict[str, DataFrame]
    key_map: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_customer": self.dim_customer, **self.dimensions,
                "fact_customer_churn": self.fact}


LINE_BITS = 40


def with_position(clean: DataFrame) -> DataFrame:
    """Add ``pos``, a single long that follows file order (src_file, then
    src_line), so first-appearance aggregations are hash-based ``min``s
    instead of sort-based aggregations over structs. Files are ranked by
    name through a table of the distinct file names (one row per file)."""
    files = clean.select("src_file").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    n_files = files.count()
    if n_files >= 1 << (63 - LINE_BITS):
        raise ValueError(f"{n_files} extract files are too many to order")
    ranks = files.withColumn("file_rank", F.row_number().over(Window.orderBy("src_file")).cast("long"))
    line = F.col("src_line")
    checked = F.when((line < 0) | (line >= F.lit(1 << LINE_BITS)) | line.isNull(),
                     F.raise_error(F.lit("src_line out of range"))).otherwise(line)
    return (clean.join(ranks, "src_file")
            .withColumn("pos", F.shiftleft(F.col("file_rank"), LINE_BITS) + checked).drop("file_rank"))


def lookup_combinations(positioned: DataFrame) -> DataFrame:
    """Distinct combinations of the lookup columns with their first position
    (over rows that carry ``pos``)."""
    return positioned.groupBy(*LOOKUP_COLUMNS).agg(F.min("pos").alias("first_seen"))


def dim_customer(clean: DataFrame, strict: bool = True) -> DataFrame:
    """One row per customer id with the demographics of its first row in file order."""
    positioned = clean if "pos" in clean.columns else with_position(clean)
    src = positioned.select(
        _required("customer_id", "dim_customer") if strict else F.col("customer_id"),
        *CUSTOMER_ATTRIBUTES, "pos")
    return first_by_order(src, ["customer_id"], list(CUSTOMER_ATTRIBUTES), ["pos"])


def attach_keys(rows: DataFrame, key_map: DataFrame, how: str = "left") -> DataFrame:
    """Add the four surrogate keys to rows by their lookup columns (a null
    lookup column matches only the combination that has that null)."""
    right = key_map.select(*[F.col(c).alias(f"_k_{i}") for i, c in enumerate(LOOKUP_COLUMNS)],
                           *SURROGATE_KEYS)
    cond = reduce(lambda a, b: a & b,
                  [rows[c].eqNullSafe(right[f"_k_{i}"]) for i, c in enumerate(LOOKUP_COLUMNS)])
    return rows.join(right, cond, how).drop(*[f"_k_{i}" for i in range(len(LOOKUP_COLUMNS))])


def numbered_keys(combos: DataFrame, strict: bool) -> DataFrame:
    """The natural keys of all four keyed dimensions numbered in one pass:
    one row per (dim, key) with the key parts as an array and ``sk`` = 1..N
    within the dimension by first appearance.

    With ``strict`` a null key part fails the query; otherwise keys with a
    null part are left out (their rows then find no key). The grouped window
    orders only the distinct keys."""
    parts = []
    for d in KEYED_DIMENSIONS:
        nk = list(d.natural_key)
        key = F.array(*[F.col(c) for c in nk])
        ok = _all_not_null(nk)
        if strict:
            key = F.when(ok, key).otherwise(F.raise_error(F.lit(f"null natural key in {d.name}")))
            ok = F.lit(True)
        parts.append(F.struct(F.lit(d.name).alias("dim"), key.alias("key"), ok.alias("ok")))
    exploded = (combos.select(F.explode(F.array(*parts)).alias("_k"), "first_seen")
                .select("_k.*", "first_seen").where("ok"))
    firsts = exploded.groupBy("dim", "key").agg(F.min("first_seen").alias("first_seen"))
    order = Window.partitionBy("dim").orderBy("first_seen")
    return firsts.select("dim", "key", F.row_number().over(order).cast("long").alias("sk"))


def _key_tables(positioned: DataFrame, strict: bool) -> tuple[dict[str, DataFrame], DataFrame]:
    """The four keyed dimensions and the key map, kept in executor memory
    (spilling to disk) because every later join reads them. Both are
    deterministic, so a lost block is simply recomputed."""
    combos = lookup_combinations(positioned).persist(StorageLevel.MEMORY_AND_DISK)
    numbered = numbered_keys(combos, strict).persist(StorageLevel.MEMORY_AND_DISK)
    dims = {d.name: numbered.where(F.col("dim") == d.name).select(
        F.col("sk").alias(d.key), *[F.col("key")[i].alias(c) for i, c in enumerate(d.natural_key)])
        for d in KEYED_DIMENSIONS}
    key_map = combos.select(*LOOKUP_COLUMNS)
    for d in KEYED_DIMENSIONS:
        key_map = key_map.join(dims[d.name], list(d.natural_key), "left")
    key_map = key_map.select(*LOOKUP_COLUMNS, *SURROGATE_KEYS).persist(StorageLevel.MEMORY_AND_DISK)
    return dims, key_map


def build_star(clean: DataFrame, strict: bool = True) -> Star:
    """Cut the clean rows into the six warehouse tables.

    With ``strict`` the plans fail on what fails a load at row level: a null
    customer id or natural key, or a row that finds no key. Repeated customer
    ids are left to the checks, which need an aggregation.
    """
    positioned = with_position(clean)
    dims, key_map = _key_tables(positioned, strict)
    rows = clean.select("customer_id", *LOOKUP_COLUMNS, "tenure", "monthly_charges",
                        "total_charges", "churn")
    keyed = attach_keys(rows, key_map)
    if strict:
        keyed = keyed.select(
            _required("customer_id", "fact_customer_churn"),
            *[F.when(F.col(k).isNull(), F.raise_error(F.concat(
                F.lit(f"no {k} for customer "), F.coalesce(F.col("customer_id"), F.lit("null")))))
              .otherwise(F.col(k)).alias(k) for k in SURROGATE_KEYS],
            "tenure", "monthly_charges", "total_charges", "churn")
    fact = keyed.select(*FACT_COLUMNS)
    return Star(clean=clean, dim_customer=dim_customer(positioned, strict), dimensions=dims,
                key_map=key_map, fact=fact)


def unmapped_rows(clean: DataFrame) -> DataFrame:
    """Clean rows that find no key in at least one of the four keyed
    dimensions (built from the rows whose key parts are all non-null)."""
    _, key_map = _key_tables(with_position(clean), strict=False)
    # Only combinations that miss a key can yield unmapped rows: the lookup
    # joins just those (usually none) instead of every row's keys.
    missing = key_map.where(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in SURROGATE_KEYS]))
    rows = clean.select("src_file", "src_line", "customer_id", *LOOKUP_COLUMNS)
    keyed = attach_keys(rows, missing, how="inner")
    return keyed.select("src_file", "src_line", "customer_id", *SURROGATE_KEYS)


def feature_rows(fact: DataFrame, customers: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Join the star back into one wide row per fact row (inner joins only):
    the fact's measures, the customer's demographics and the names that the
    four surrogate keys stand for."""
    wide = fact.join(customers, "customer_id")
    for d in KEYED_DIMENSIONS:
        wide = wide.join(dimensions[d.name], d.key)
    return wide.select(
        "customer_id", F.col("churn").cast("int").alias("churn"), "tenure", "monthly_charges",
        "total_charges", *CUSTOMER_ATTRIBUTES, "contract", "paperless_billing", "payment_method",
        "internet_service", *SERVICE_FLAGS).select(*FEATURE_COLUMNS)


def feature_view(star: Star) -> DataFrame:
    """The star of one load joined back into wide rows. Within a load the
    key map pairs each combination of the four surrogate keys with exactly
    one combination of the eleven names they stand for, so one lookup by
    the four keys replaces the four dimension joins."""
    names = star.key_map.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in SURROGATE_KEYS]))
    wide = (star.fact.join(star.dim_customer, "customer_id")
            .join(names, list(SURROGATE_KEYS)))
    return wide.select(
        "customer_id", F.col("churn").cast("int").alias("churn"), "tenure", "monthly_charges",
        "total_charges", *CUSTOMER_ATTRIBUTES, "contract", "paperless_billing", "payment_method",
        "internet_service", *SERVICE_FLAGS).select(*FEATURE_COLUMNS)


def _star_sql(select: str) -> str:
    return f"WITH {sqlparts.star_ctes()} {select}"


DIM_CUSTOMER_SQL = _star_sql("SELECT customer_id, gender, senior_citizen, partner, dependents FROM d_customer")
DIM_CONTRACT_SQL = _star_sql("SELECT contract_sk, contract, paperless_billing FROM d_contract")
DIM_PAYMENT_METHOD_SQL = _star_sql("SELECT payment_method_sk, payment_method FROM d_payment")
DIM_INTERNET_SERVICE_SQL = _star_sql("SELECT internet_service_sk, internet_service FROM d_internet")
DIM_SERVICE_BUNDLE_SQL = _star_sql(f"SELECT service_bundle_sk, {sqlparts.SERVICE_COLS} FROM d_bundle")
FACT_CUSTOMER_CHURN_SQL = _star_sql(
    "SELECT customer_id, contract_sk, payment_method_sk, internet_service_sk, service_bundle_sk, "
    "tenure, monthly_charges, total_charges, churn FROM fact")
FEATURE_VIEW_SQL = _star_sql("SELECT * FROM features")
UNMAPPED_ROWS_SQL = _star_sql(
    "SELECT src_file, src_line, customer_id, contract_sk, payment_method_sk, internet_service_sk, "
    "service_bundle_sk FROM fact WHERE contract_sk IS NULL OR payment_method_sk IS NULL "
    "OR internet_service_sk IS NULL OR service_bundle_sk IS NULL")
