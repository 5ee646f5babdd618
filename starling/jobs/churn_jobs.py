"""The two batch jobs and the entry point that chains them.

``load_warehouse`` validates the extract and publishes the six-table star
all or nothing; ``build_feature_snapshot`` joins the published star back
into wide rows, stamps them with a date and replaces that date in the
feature store; ``run_churn_jobs`` runs the second only after the first
succeeded.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions import null_tokens_to_null, resolve_date, utc_date
from starling.functions.cleaning import parsed_is_number, parsed_is_whole, with_parsed_numbers
from starling.operators.lineage import cut_lineage
from starling.operators.spread import spread_rows
from starling.plans import validation
from starling.plans.changes import apply_subscriber_changes, records_by_day
from starling.plans.cleaning import clean_subscribers
from starling.plans.star import build_star, feature_rows
from starling.schema import FEATURE_SCHEMA, KEYED_DIMENSIONS, RENAME, SNAPSHOT_COLUMNS, WAREHOUSE_TABLES
from starling.sinks.feature_store import FeatureStore
from starling.sinks.warehouse import Warehouse
from starling.sources.tables import select_raw_columns

RAW_OF = {v: k for k, v in RENAME.items()}


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(t, int(counts[t])) for t in WAREHOUSE_TABLES],
                                 "table_name string, row_count bigint")


def load_rule_violations(raw: DataFrame) -> dict[str, int]:
    """Count every row-level and key violation of the load in one job.

    Rows are grouped by customer id (the shuffle the key rule needs anyway)
    with the per-row rule counts summed map-side, then one global
    aggregation adds them up and counts null or repeated ids."""
    raw = with_parsed_numbers(select_raw_columns(raw, ("src_file", "src_line")),
                              validation.WHOLE_COLUMNS + validation.NUMBER_COLUMNS)
    flags = {f"type:{c}": e for c, e in (
        ("SeniorCitizen", ~parsed_is_whole("SeniorCitizen")),
        ("tenure", ~parsed_is_whole("tenure")),
        ("MonthlyCharges", ~parsed_is_number("MonthlyCharges")))}
    per_row = raw.select(
        null_tokens_to_null("customerID").alias("customer_id"),
        *[F.coalesce(e, F.lit(False)).cast("int").alias(k) for k, e in flags.items()],
        *[null_tokens_to_null(RAW_OF[c]).isNull().cast("int").alias(f"null:{c}")
          for c in validation.LOOKUP_COLUMNS],
        F.greatest(*[null_tokens_to_null(RAW_OF[c]).isNull().cast("int") for c in validation.LOOKUP_COLUMNS])
        .alias("rows without a dimension key"))
    counters = [c for c in per_row.columns if c != "customer_id"]
    per_key = per_row.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.col(f"`{c}`")).alias(c) for c in counters])
    totals = per_key.agg(
        *[F.sum(F.col(f"`{c}`")).alias(c) for c in counters],
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("_n"))), F.lit(0)).alias("null:customer_id"),
        F.count_if(F.col("customer_id").isNotNull() & (F.col("_n") > 1)).alias("repeated:customer_id")).first()
    return {k: int(v or 0) for k, v in totals.asDict().items()}


def validate_extract(raw: DataFrame) -> DataFrame:
    """Run the load's rules on the raw extract and fail on any violation;
    return the clean rows, which are then known to be loadable."""
    problems = {k: v for k, v in load_rule_violations(raw).items() if v}
    if problems:
        raise validation.LoadRejected(f"extract breaks load rules: {problems}")
    return clean_subscribers(raw, strict=True)


def load_warehouse(spark: SparkSession, raw: DataFrame, warehouse: Warehouse,
                   on_table_written: Callable[[str, int], None] | None = None) -> DataFrame:
    """Validate, build and publish the star from a raw extract; return the
    rows written per table. On any failure nothing is published and the
    previous load stays the current one."""
    raw = select_raw_columns(raw, ("src_file", "src_line"))
    # Every table of the load is cut from the clean rows; keep them rather
    # than re-parse the extract once per table.
    clean = validate_extract(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        star = build_star(clean, strict=True)
        _, counts = warehouse.publish(star.tables(), on_table_written)
    finally:
        clean.unpersist()
    return _counts_frame(spark, counts)


def snapshot_date(spark: SparkSession, as_of: str | None) -> _dt.date:
    """Resolve the snapshot date once per run."""
    return spark.range(1).select(resolve_date(as_of).alias("d")).first()["d"]


def published_feature_rows(spark: SparkSession, warehouse: Warehouse) -> DataFrame | None:
    tables = warehouse.read()
    if tables is None:
        return None
    dims = {d.name: tables[d.name] for d in KEYED_DIMENSIONS}
    return feature_rows(tables["fact_customer_churn"], tables["dim_customer"], dims)


def build_feature_snapshot(spark: SparkSession, warehouse: Warehouse, store: FeatureStore,
                           as_of: str | None = None) -> tuple[_dt.date, int]:
    """Stamp the published warehouse's feature rows with the snapshot date
    and make them the store's rows for that date. The date is only a label:
    a past date still stamps today's warehouse. Returns (date, rows)."""
    d = snapshot_date(spark, as_of)
    wide = published_feature_rows(spark, warehouse)
    if wide is None:
        store.create()
        store.delete_date(d)
        return d, 0
    rows = wide.select(F.lit(d).alias("as_of_date"), *wide.columns).select(*SNAPSHOT_COLUMNS)
    checks = [F.col("customer_id").isNotNull(), F.col("churn").isNull() | F.col("churn").isin(0, 1)]
    n = store.replace_date(rows, d, checks)
    return d, n


def run_churn_jobs(spark: SparkSession, raw: DataFrame, warehouse: Warehouse, store: FeatureStore,
                   as_of: str | None = None) -> DataFrame:
    """Load the warehouse, then build the snapshot only if the load
    succeeded; return the whole feature store afterwards."""
    load_warehouse(spark, raw, warehouse)
    build_feature_snapshot(spark, warehouse, store, as_of)
    return store.read()


def merged_as_extract(merged: DataFrame) -> DataFrame:
    """Present merged current records as an extract: one line per customer,
    file order by customer id."""
    from starling.operators.keys import number_in_order
    from starling.schema import RAW_ATTRIBUTES
    rows = merged.select(F.col("customer_id").alias("customerID"), *RAW_ATTRIBUTES)
    numbered = number_in_order(rows, "customerID", "src_line")
    return numbered.select("customerID", *RAW_ATTRIBUTES, F.lit("merged").alias("src_file"),
                           (F.col("src_line") + 1).alias("src_line"))


def refresh_warehouse_from_changes(spark: SparkSession, raw: DataFrame, changes: DataFrame,
                                   warehouse: Warehouse, store: FeatureStore,
                                   as_of: str | None = None) -> DataFrame:
    """Merge the valid changes of the feed into the extract, then reload the
    star and replace the snapshot date from the merged records.

    Changes that break a rule of ``change_record_violations`` are written with
    it to a folder of this run under the warehouse's ``quarantine``, and not
    applied. Whatever else breaks the load's rules rejects the whole refresh and
    leaves the previous warehouse and store as they were. Returns the rows per
    published table."""
    valid = set_invalid_aside(changes, f"{warehouse.root}/quarantine")
    merged = apply_subscriber_changes(raw, valid)
    counts = load_warehouse(spark, merged_as_extract(merged), warehouse)
    build_feature_snapshot(spark, warehouse, store, as_of)
    return counts


def set_invalid_aside(changes: DataFrame, quarantine: str) -> DataFrame:
    """Write the changes that break a load rule, with the rule, to a new folder below
    ``quarantine``; all other changes.

    Those come in even partitions: what follows sorts whole records by customer, and
    a part of a well compressed file can hold millions."""
    folder = f"{quarantine}/{uuid.uuid4().hex}"
    validation.change_record_violations(changes).write.parquet(folder)
    set_aside = changes.sparkSession.read.parquet(folder).select("change_id").distinct()
    return spread_rows(changes.join(set_aside, "change_id", "left_anti"), 200_000, "customerID", "change_id")


def backfill_feature_snapshots(spark: SparkSession, raw: DataFrame, changes: DataFrame, store: FeatureStore) -> DataFrame:
    """Rebuild the store's rows for every UTC day of the change feed from each
    customer's record as it was at the day's end; the rows written.

    Changes count from the day they were made, however late they arrived. Those that
    break a load rule are set aside, as in ``refresh_warehouse_from_changes``. All
    days are replaced in one commit and other dates stay. A record that still breaks
    a rule fails the backfill and leaves the store as it was. The feed is read once
    for all days: customers keep one record for each day they changed on."""
    days = [r["d"] for r in changes.select(utc_date("changed_at").alias("d")).where("d is not null").distinct().sort("d").collect()]
    records = cut_lineage(records_by_day(raw, set_invalid_aside(changes, f"{store.path}/_quarantine"), days))
    # A customer has one record a day, so their ids repeat across days only.
    problems = {rule: n for rule, n in load_rule_violations(records).items() if n and not rule.startswith("repeated:")}
    if problems:
        raise validation.LoadRejected(f"records break load rules: {problems}")
    feed_days = F.array(*map(F.lit, days)).cast("array<date>")
    first = F.array_position(feed_days, F.to_date("src_file")).cast("int")
    rows = clean_subscribers(records).select(
        F.explode(F.slice(feed_days, first, F.col("src_line").cast("int"))).alias("as_of_date"),
        *[F.col(f.name).cast(f.dataType) for f in FEATURE_SCHEMA.fields])
    store.replace_dates(rows, days)
    return store.read().where(F.col("as_of_date").isin(days))


# --- the same results stated in SQL (DuckDB) ------------------------------------------

def _star_sql(select: str) -> str:
    from starling.plans import sqlparts
    return f"WITH {sqlparts.star_ctes()} {select}"


LOAD_WAREHOUSE_SQL = _star_sql(
    "SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM d_customer "
    "UNION ALL SELECT 'dim_contract', count(*) FROM d_contract "
    "UNION ALL SELECT 'dim_payment_method', count(*) FROM d_payment "
    "UNION ALL SELECT 'dim_internet_service', count(*) FROM d_internet "
    "UNION ALL SELECT 'dim_service_bundle', count(*) FROM d_bundle "
    "UNION ALL SELECT 'fact_customer_churn', count(*) FROM fact")

# Rows written for a snapshot of today's date (the default date).
BUILD_FEATURE_SNAPSHOT_SQL = _star_sql("SELECT current_date AS as_of_date, * FROM features")
