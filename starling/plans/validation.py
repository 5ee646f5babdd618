"""Validation: each warehouse rule as a query that returns its violations.

Parquet enforces no keys, uniqueness, foreign keys, checks or types, so the
jobs run these before publishing and fail on any violation. Row-level rules
of one table are folded into a single aggregation pass; only key rules need
a shuffle (a partially aggregated ``groupBy``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions import null_tokens_to_null, strip
from starling.functions.cleaning import parsed_is_number, parsed_is_whole, with_parsed_numbers
from starling.plans import sqlparts
from starling.plans.star import Star, unmapped_rows
from starling.schema import KEYED_DIMENSIONS, LOOKUP_COLUMNS, RAW_ATTRIBUTES, RAW_ID, SURROGATE_KEYS
from starling.sources.tables import select_raw_columns

REQUIRED_CLEAN = ("customer_id",) + LOOKUP_COLUMNS
REQUIRED_SNAPSHOT = ("as_of_date", "customer_id")
WHOLE_COLUMNS = ("SeniorCitizen", "tenure")
NUMBER_COLUMNS = ("MonthlyCharges",)
REQUIRED_CHANGE = ("customerID", "Contract", "PaperlessBilling", "PaymentMethod", "InternetService",
                   "PhoneService", "MultipleLines", "OnlineSecurity", "OnlineBackup",
                   "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies")


class LoadRejected(ValueError):
    """A load or snapshot broke a warehouse rule; nothing was published."""


def _explode_hits(df: DataFrame, hits: list, keep: list[str]) -> DataFrame:
    """Rows x rules: keep one output row per non-null struct in ``hits``."""
    arr = F.filter(F.array(*hits), lambda x: x.isNotNull())
    return df.select(*keep, F.explode(arr).alias("_hit")).select(*keep, "_hit.*")


def check_key_mapping(clean: DataFrame) -> DataFrame:
    """One row: how many clean rows lack any of their four dimension keys."""
    return unmapped_rows(clean).agg(F.count(F.lit(1)).alias("unmapped_count"))


def _key_violations(df: DataFrame, table: str, key_value) -> DataFrame:
    keyed = df.select(key_value.alias("key_value"))
    return (keyed.groupBy("key_value").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("key_value").isNull() | (F.col("n_rows") > 1))
            .select(F.lit(table).alias("table_name"), "key_value", "n_rows"))


def check_primary_key(clean: DataFrame, snapshots: DataFrame | None) -> DataFrame:
    """Null or repeated customer ids (the key of the fact and of dim_customer)
    and null or repeated (as_of_date, customer_id) in the feature store."""
    out = _key_violations(clean, "fact_customer_churn", F.col("customer_id"))
    if snapshots is not None:
        key = F.when(F.col("as_of_date").isNotNull() & F.col("customer_id").isNotNull(),
                     F.concat(F.date_format("as_of_date", "yyyy-MM-dd"), F.lit("|"), F.col("customer_id")))
        out = out.unionByName(_key_violations(snapshots, "feature_snapshots", key))
    return out


def check_unique(star: Star) -> DataFrame:
    """Natural keys held by more than one row of a keyed dimension."""
    parts = []
    for d in KEYED_DIMENSIONS:
        dim = star.dimensions[d.name]
        nk = list(d.natural_key)
        parts.append(
            dim.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in nk]))
            .groupBy(*nk).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")
            .select(F.lit(d.name).alias("table_name"), F.concat_ws("|", *nk).alias("natural_key"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def _null_counts(df: DataFrame, table: str, cols) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.unpivot([], list(cols), "column_name", "null_count")
    return (stacked.where("null_count > 0")
            .select(F.lit(table).alias("table_name"), "column_name", F.col("null_count").cast("long")))


def check_not_null(clean: DataFrame, snapshots: DataFrame | None) -> DataFrame:
    """Null counts of the required columns, one row per column that has any."""
    out = _null_counts(clean, "clean_subscribers", REQUIRED_CLEAN)
    if snapshots is not None:
        out = out.unionByName(_null_counts(snapshots, "feature_snapshots", REQUIRED_SNAPSHOT))
    return out


def check_foreign_key(star: Star) -> DataFrame:
    """Fact rows whose customer id or surrogate keys have no dimension row."""
    fact = star.fact
    parts = [fact.where(F.col("customer_id").isNotNull())
             .join(star.dim_customer.select("customer_id"), "customer_id", "left_anti")
             .select("customer_id", F.lit("customer_id").alias("key_name"),
                     F.col("customer_id").alias("key_value"))]
    for d in KEYED_DIMENSIONS:
        dim_keys = star.dimensions[d.name].select(d.key)
        parts.append(fact.where(F.col(d.key).isNotNull()).join(dim_keys, d.key, "left_anti")
                     .select("customer_id", F.lit(d.key).alias("key_name"),
                             F.col(d.key).cast("string").alias("key_value")))
    return reduce(DataFrame.unionByName, parts)


def check_domain(fact: DataFrame, snapshots: DataFrame | None) -> DataFrame:
    """Rows whose churn label is neither 0, 1 nor null."""
    bad = ~F.col("churn").isin(0, 1)
    out = fact.where(bad).select(F.lit("fact_customer_churn").alias("table_name"),
                                 F.lit(None).cast("date").alias("as_of_date"), "customer_id",
                                 F.col("churn").cast("int").alias("churn"))
    if snapshots is not None:
        out = out.unionByName(snapshots.where(bad).select(
            F.lit("feature_snapshots").alias("table_name"), "as_of_date", "customer_id",
            F.col("churn").cast("int").alias("churn")))
    return out


def conform_types(raw: DataFrame) -> DataFrame:
    """Raw values that do not fit their numeric column type, one row per
    (extract row, column)."""
    raw = select_raw_columns(raw, ("src_file", "src_line"))
    parsed = with_parsed_numbers(raw.select("src_file", F.col("src_line").cast("long").alias("src_line"),
                                            *WHOLE_COLUMNS, *NUMBER_COLUMNS), WHOLE_COLUMNS + NUMBER_COLUMNS)
    hits = [F.when(~parsed_is_whole(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
            for c in WHOLE_COLUMNS]
    hits += [F.when(~parsed_is_number(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
             for c in NUMBER_COLUMNS]
    return _explode_hits(parsed, hits, ["src_file", "src_line"])


def raw_quality_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, nulls (null tokens included), padded values and
    distinct values. Values are first counted per (column, value) with
    partial aggregation, so the shuffle carries distinct values, not rows."""
    raw = select_raw_columns(raw)
    cols = (RAW_ID,) + RAW_ATTRIBUTES
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("_p")
    ).select("_p.*")
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    is_null = null_tokens_to_null(F.col("value")).isNull()
    padded = F.col("value").isNotNull() & (strip(F.col("value")) != F.col("value"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(is_null, F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(F.sum(F.when(padded, F.col("n"))), F.lit(0)).cast("long").alias("n_padded"),
        F.count_if(~is_null).cast("long").alias("n_distinct"))


def change_record_violations(changes: DataFrame) -> DataFrame:
    """Change messages that would break a load, one row per message and rule.

    Rules are evaluated row by row first; only the (usually few) violation
    rows are then de-duplicated across repeated deliveries."""
    op = F.col("op")
    upsert = op.isin("I", "U")
    hits = [F.when(op.isNull() | ~op.isin("I", "U", "D"),
                   F.struct(F.lit("bad_op").alias("rule"), op.alias("raw_value")))]
    hits += [F.when(upsert & null_tokens_to_null(c).isNull(),
                    F.struct(F.lit(f"null:{c}").alias("rule"), F.lit(None).cast("string").alias("raw_value")))
             for c in REQUIRED_CHANGE]
    hits += [F.when(upsert & ~parsed_is_whole(c),
                    F.struct(F.lit(f"type:{c}").alias("rule"), F.col(c).alias("raw_value")))
             for c in WHOLE_COLUMNS]
    hits += [F.when(upsert & ~parsed_is_number(c),
                    F.struct(F.lit(f"type:{c}").alias("rule"), F.col(c).alias("raw_value")))
             for c in NUMBER_COLUMNS]
    found = _explode_hits(with_parsed_numbers(changes, WHOLE_COLUMNS + NUMBER_COLUMNS), hits,
                          ["change_id", "received_at", "customerID"])
    return (found.dropDuplicates(["change_id", "received_at", "rule"])
            .select("change_id", "received_at", F.col("customerID").alias("customer_id"), "rule", "raw_value"))


# --- the same results stated in SQL (DuckDB) ------------------------------------------

_CLEAN = sqlparts.clean_cte()

CHECK_PRIMARY_KEY_SQL = (
    f"WITH {_CLEAN} "
    "SELECT 'fact_customer_churn' AS table_name, customer_id AS key_value, count(*) AS n_rows "
    "FROM clean GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1 "
    "UNION ALL SELECT 'feature_snapshots', k, count(*) FROM (SELECT CASE WHEN as_of_date IS NULL OR "
    "customer_id IS NULL THEN NULL ELSE strftime(as_of_date, '%Y-%m-%d') || '|' || customer_id END AS k "
    "FROM feature_snapshots) GROUP BY k HAVING k IS NULL OR count(*) > 1")

CHECK_NOT_NULL_SQL = (
    f"WITH {_CLEAN}, counts AS (SELECT 'clean_subscribers' AS table_name, column_name, null_count FROM "
    "(UNPIVOT (SELECT " + ", ".join(f"count_if({c} IS NULL) AS {c}" for c in REQUIRED_CLEAN)
    + " FROM clean) ON " + ", ".join(REQUIRED_CLEAN) + " INTO NAME column_name VALUE null_count) "
    "UNION ALL SELECT 'feature_snapshots', column_name, null_count FROM (UNPIVOT (SELECT "
    "count_if(as_of_date IS NULL) AS as_of_date, count_if(customer_id IS NULL) AS customer_id "
    "FROM feature_snapshots) ON as_of_date, customer_id INTO NAME column_name VALUE null_count)) "
    "SELECT table_name, column_name, CAST(null_count AS BIGINT) AS null_count FROM counts WHERE null_count > 0")

CHECK_DOMAIN_SQL = (
    f"WITH {sqlparts.star_ctes()} "
    "SELECT 'fact_customer_churn' AS table_name, CAST(NULL AS DATE) AS as_of_date, customer_id, "
    "CAST(churn AS INTEGER) AS churn FROM fact WHERE churn NOT IN (0, 1) "
    "UNION ALL SELECT 'feature_snapshots', as_of_date, customer_id, churn FROM feature_snapshots "
    "WHERE churn NOT IN (0, 1)")

CHECK_KEY_MAPPING_SQL = (
    f"WITH {sqlparts.star_ctes()} SELECT count(*) AS unmapped_count FROM fact WHERE contract_sk IS NULL "
    "OR payment_method_sk IS NULL OR internet_service_sk IS NULL OR service_bundle_sk IS NULL")

CONFORM_TYPES_SQL = (
    "SELECT src_file, src_line, column_name, raw_value FROM ("
    + " UNION ALL ".join(
        f"SELECT src_file, src_line, '{c}' AS column_name, {c} AS raw_value, "
        f"{sqlparts.fits_whole(c) if c in WHOLE_COLUMNS else sqlparts.fits_number(c)} AS ok "
        "FROM subscriber_extract" for c in WHOLE_COLUMNS + NUMBER_COLUMNS)
    + ") WHERE NOT ok")

RAW_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count_if({sqlparts.nt(c)} IS NULL) AS n_null, "
    f"count_if({c} IS NOT NULL AND {sqlparts.strip(c)} <> {c}) AS n_padded, "
    f"count(DISTINCT {sqlparts.nt(c)}) AS n_distinct FROM subscriber_extract"
    for c in (RAW_ID,) + RAW_ATTRIBUTES)

CHANGE_RECORD_VIOLATIONS_SQL = (
    "WITH msgs AS (SELECT DISTINCT * FROM subscriber_changes), hits AS ("
    "SELECT change_id, received_at, customerID, 'bad_op' AS rule, op AS raw_value FROM msgs "
    "WHERE op IS NULL OR op NOT IN ('I', 'U', 'D') "
    + "".join(
        f"UNION ALL SELECT change_id, received_at, customerID, 'null:{c}', NULL FROM msgs "
        f"WHERE op IN ('I', 'U') AND {sqlparts.nt(c)} IS NULL " for c in REQUIRED_CHANGE)
    + "".join(
        f"UNION ALL SELECT change_id, received_at, customerID, 'type:{c}', {c} FROM msgs "
        f"WHERE op IN ('I', 'U') AND NOT {sqlparts.fits_whole(c)} " for c in WHOLE_COLUMNS)
    + "".join(
        f"UNION ALL SELECT change_id, received_at, customerID, 'type:{c}', {c} FROM msgs "
        f"WHERE op IN ('I', 'U') AND NOT {sqlparts.fits_number(c)} " for c in NUMBER_COLUMNS)
    + ") SELECT change_id, received_at, customerID AS customer_id, rule, raw_value FROM hits")

CHECK_UNIQUE_SQL = (
    f"WITH {sqlparts.star_ctes()} "
    "SELECT 'dim_contract' AS table_name, contract || '|' || paperless_billing AS natural_key, count(*) AS n_rows "
    "FROM d_contract GROUP BY contract, paperless_billing HAVING count(*) > 1 "
    "UNION ALL SELECT 'dim_payment_method', payment_method, count(*) FROM d_payment "
    "GROUP BY payment_method HAVING count(*) > 1 "
    "UNION ALL SELECT 'dim_internet_service', internet_service, count(*) FROM d_internet "
    "GROUP BY internet_service HAVING count(*) > 1 "
    f"UNION ALL SELECT 'dim_service_bundle', concat_ws('|', {sqlparts.SERVICE_COLS}), count(*) FROM d_bundle "
    f"GROUP BY {sqlparts.SERVICE_COLS} HAVING count(*) > 1")

CHECK_FOREIGN_KEY_SQL = (
    f"WITH {sqlparts.star_ctes()} "
    "SELECT customer_id, 'customer_id' AS key_name, customer_id AS key_value FROM fact "
    "WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM d_customer "
    "WHERE customer_id IS NOT NULL) "
    "UNION ALL SELECT customer_id, 'contract_sk', CAST(contract_sk AS VARCHAR) FROM fact "
    "WHERE contract_sk IS NOT NULL AND contract_sk NOT IN (SELECT contract_sk FROM d_contract) "
    "UNION ALL SELECT customer_id, 'payment_method_sk', CAST(payment_method_sk AS VARCHAR) FROM fact "
    "WHERE payment_method_sk IS NOT NULL AND payment_method_sk NOT IN (SELECT payment_method_sk FROM d_payment) "
    "UNION ALL SELECT customer_id, 'internet_service_sk', CAST(internet_service_sk AS VARCHAR) FROM fact "
    "WHERE internet_service_sk IS NOT NULL AND internet_service_sk NOT IN "
    "(SELECT internet_service_sk FROM d_internet) "
    "UNION ALL SELECT customer_id, 'service_bundle_sk', CAST(service_bundle_sk AS VARCHAR) FROM fact "
    "WHERE service_bundle_sk IS NOT NULL AND service_bundle_sk NOT IN (SELECT service_bundle_sk FROM d_bundle)")
