"""Named queries over a folder of landed tables.

Every function takes a SparkSession and the folder that holds
``subscriber_extract``, ``subscriber_changes`` and ``feature_snapshots``
(one Parquet file each) and returns a DataFrame. Jobs that write (the
warehouse load, snapshot builds, streaming state) write under a fresh folder
below the session's shared checkpoint folder and return what they published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.jobs import churn_jobs
from starling.plans import analytics, changes, cleaning, retention, segments, snapshots, spelling, star, validation
from starling.schema import CHANGE_COLUMNS, FEATURE_SCHEMA
from starling.sinks.customer_history import CustomerHistory
from starling.sinks.warehouse import Warehouse
from starling.sources.tables import read_changes, read_extract, read_snapshots
from starling.streaming import feeds
from starling.workspace import new_run_dir


def _clean(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    return cleaning.clean_subscribers(read_extract(spark, folder), strict=strict)


def _star(spark: SparkSession, folder: str) -> star.Star:
    return star.build_star(_clean(spark, folder))


# --- cleaning and the star schema -------------------------------------------------

def clean_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, cleaned extract rows: the working table every warehouse table is cut from."""
    return _clean(spark, folder)


def total_charges_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Which extract rows had their total charges zeroed, imputed or left null."""
    return cleaning.total_charges_repairs(read_extract(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: demographics from each customer's first extract line."""
    return star.dim_customer(_clean(spark, folder))


def dim_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Contract dimension with surrogate keys in order of first appearance."""
    return _star(spark, folder).dimensions["dim_contract"]


def dim_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Payment-method dimension with surrogate keys in order of first appearance."""
    return _star(spark, folder).dimensions["dim_payment_method"]


def dim_internet_service(spark: SparkSession, folder: str) -> DataFrame:
    """Internet-service dimension with surrogate keys in order of first appearance."""
    return _star(spark, folder).dimensions["dim_internet_service"]


def dim_service_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Observed combinations of the eight service flags (a junk dimension)."""
    return _star(spark, folder).dimensions["dim_service_bundle"]


def fact_customer_churn(spark: SparkSession, folder: str) -> DataFrame:
    """One fact row per extract row with its four dimension keys and measures."""
    return _star(spark, folder).fact


def feature_view(spark: SparkSession, folder: str) -> DataFrame:
    """The star joined back into one wide feature row per customer. Fails on an
    extract that the load rejects."""
    return star.feature_view(star.build_star(churn_jobs.validate_extract(read_extract(spark, folder))))


def unmapped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows that would find no key in at least one dimension."""
    return star.unmapped_rows(_clean(spark, folder, strict=False))


# --- validation ---------------------------------------------------------------------

def check_key_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """How many extract rows lack any dimension key (the load's gate)."""
    return validation.check_key_mapping(_clean(spark, folder, strict=False))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated keys of the customer tables and of the feature store."""
    return validation.check_primary_key(_clean(spark, folder, strict=False), read_snapshots(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys that appear under more than one surrogate key."""
    return validation.check_unique(star.build_star(_clean(spark, folder, strict=False), strict=False))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of the columns that must be filled."""
    return validation.check_not_null(_clean(spark, folder, strict=False), read_snapshots(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys without a matching dimension row."""
    return validation.check_foreign_key(star.build_star(_clean(spark, folder, strict=False), strict=False))


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Churn labels outside 0 and 1 in the fact and in the feature store."""
    fact = star.build_star(_clean(spark, folder, strict=False), strict=False).fact
    return validation.check_domain(fact, read_snapshots(spark, folder))


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values that do not fit their declared numeric column types."""
    return validation.conform_types(read_extract(spark, folder))


def raw_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, padded values and distinct values of each raw extract column."""
    return validation.raw_quality_profile(read_extract(spark, folder))


def change_record_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Change messages that would break a load, one row per message and rule."""
    return validation.change_record_violations(read_changes(spark, folder))


# --- jobs: warehouse load and feature snapshots ---------------------------------------

def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the extract and publish the six-table star into a new
    warehouse folder below the shared checkpoint folder; rows per table."""
    warehouse = Warehouse(spark, f"{new_run_dir(spark, 'load_warehouse')}/warehouse")
    return churn_jobs.load_warehouse(spark, read_extract(spark, folder), warehouse)


def _latest_stored_date(snapshots: DataFrame):
    return snapshots.agg(F.max("as_of_date").alias("d")).first()["d"]


def read_snapshot_date(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Every customer's stored feature row on one date (the latest stored
    one unless ``as_of`` is given)."""
    snapshots = read_snapshots(spark, folder)
    d = as_of or _latest_stored_date(snapshots)
    return snapshots.where(F.col("as_of_date") == F.to_date(F.lit(str(d))))


# --- analytics over the loaded warehouse ----------------------------------------------

def _features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows for reports. An extract that the load accepts has one clean
    row per customer, with the values that the star would join back together."""
    return churn_jobs.validate_extract(read_extract(spark, folder)).select(*FEATURE_SCHEMA.fieldNames())


def churn_rate_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per contract type."""
    return analytics.churn_rate_by(_features(spark, folder), "contract")


def churn_rate_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per payment method."""
    return analytics.churn_rate_by(_features(spark, folder), "payment_method")


def churn_rate_by_internet_service(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per internet service."""
    return analytics.churn_rate_by(_features(spark, folder), "internet_service")


def churn_rate_by_tenure_year(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate and mean monthly charge per tenure year."""
    return analytics.churn_rate_by_tenure_year(_features(spark, folder))


def churn_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Churn counts for every combination of contract, internet service and payment method."""
    return analytics.churn_cube(_features(spark, folder))


def revenue_at_risk_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue of churned customers per contract and its share."""
    return analytics.revenue_at_risk_by_contract(_features(spark, folder))


def bundle_popularity_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Service bundles ranked by customers, with their churn rate."""
    return analytics.bundle_popularity_rank(_features(spark, folder))


def top_customers_by_total_charges(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 customers with the highest total charges, ties kept."""
    return analytics.top_customers_by_total_charges(_features(spark, folder))


def monthly_charge_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles and 90th percentile of monthly charges per contract."""
    return analytics.monthly_charge_percentiles(_features(spark, folder))


def approx_monthly_charge_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median and 90th percentile of monthly charges per contract."""
    return analytics.approx_monthly_charge_quantiles(_features(spark, folder))


def service_adoption_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of eligible customers taking each service."""
    return analytics.service_adoption_rates(_features(spark, folder))


def churn_lift_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate with and without each service, and their ratio."""
    return analytics.churn_lift_by_service(_features(spark, folder))


def retention_curve_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers expected to stay beyond each month of tenure, per contract."""
    return retention.retention_curve(_features(spark, folder))


def expected_revenue_next_year(spark: SparkSession, folder: str) -> DataFrame:
    """What each remaining customer can be expected to pay over the next twelve months."""
    return retention.expected_revenue(_features(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Five segments of customers with similar tenure and spending."""
    return segments.customer_segments(_features(spark, folder))


def key_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and categories that differ only in case or white space."""
    return spelling.spelling_variants(read_extract(spark, folder), _deduped(spark, folder, *spelling.COLUMNS))


# --- the feature store's history ------------------------------------------------------

def snapshot_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, customers and churn per stored snapshot date."""
    return snapshots.snapshot_row_counts(read_snapshots(spark, folder))


def churn_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per date and contract with its change from the previous stored date."""
    return snapshots.churn_rate_trend(read_snapshots(spark, folder))


def snapshot_customer_diff(spark: SparkSession, folder: str, d1=None, d2=None) -> DataFrame:
    """Customers added, removed or changed between two stored dates (by
    default the last two)."""
    snaps = read_snapshots(spark, folder)
    if d1 is None or d2 is None:
        dates = snapshots.stored_dates(snaps)
        d1, d2 = (dates[-2:] if len(dates) > 1 else dates * 2) or (None, None)
    return snapshots.snapshot_customer_diff(snaps, d1, d2)


def snapshot_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the numeric features per stored date."""
    return snapshots.snapshot_feature_drift(read_snapshots(spark, folder))


def population_stability_index(spark: SparkSession, folder: str, base=None, current=None) -> DataFrame:
    """PSI of each categorical feature between two stored dates (by default
    the first and the last)."""
    snaps = read_snapshots(spark, folder)
    if base is None or current is None:
        dates = snapshots.stored_dates(snaps)
        base, current = (dates[0], dates[-1]) if dates else (None, None)
    return snapshots.population_stability_index(snaps, base, current)


def customer_churn_history(spark: SparkSession, folder: str) -> DataFrame:
    """First and last date seen and first churn date per customer."""
    return snapshots.customer_churn_history(read_snapshots(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-seen cohort still present at every later stored date."""
    return snapshots.cohort_retention(read_snapshots(spark, folder))


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every change with the customer's latest snapshot taken on or before its date."""
    return snapshots.point_in_time_features(read_changes(spark, folder), read_snapshots(spark, folder))


# --- the change feed ------------------------------------------------------------------

def _deduped(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The feed without repeated deliveries; with ``columns``, only those and change_id."""
    return changes.dedupe_changes(read_changes(spark, folder), columns or CHANGE_COLUMNS)


def dedupe_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per change message: the copy received first."""
    return _deduped(spark, folder)


def latest_change_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's most recent change, deletes included."""
    return changes.latest_change_per_customer(read_changes(spark, folder))


def apply_subscriber_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into the extract and store the current raw record of
    every live customer as a table; the stored table."""
    merged = changes.apply_subscriber_changes(read_extract(spark, folder), read_changes(spark, folder))
    path = f"{new_run_dir(spark, 'apply_subscriber_changes')}/subscribers_current"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of every customer's raw record: a stored table that starts with
    the extract and takes in the feed."""
    history = CustomerHistory(spark, f"{new_run_dir(spark, 'customer_scd2_history')}/customer_history")
    history.start(read_extract(spark, folder))
    history.merge(read_changes(spark, folder))
    return history.read()


def change_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of changes to one customer that follow each other within 30 minutes."""
    return changes.change_bursts(read_changes(spark, folder))


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals and worst delay per event day and source system."""
    return changes.late_change_report(_deduped(spark, folder, "changed_at", "received_at", "source"))


def change_counts_topk_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 customers with the most changes, ties kept."""
    return changes.change_counts_topk_customers(_deduped(spark, folder, "customerID", "changed_at"))


def churn_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that turn a customer from not churned to churned."""
    feed = _deduped(spark, folder, "customerID", "op", "changed_at", "source", "Churn")
    return changes.churn_transitions(read_extract(spark, folder), feed)


def approx_distinct_changed_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct customers changed per day."""
    return changes.approx_distinct_changed_customers_daily(read_changes(spark, folder))


def approx_top_payment_methods_in_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Payment-method values set by at least 1% of change messages."""
    return changes.approx_top_payment_methods(read_changes(spark, folder))


# --- streaming jobs over the change feed ------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_run_dir(spark, name)
    return f"{root}/sink", f"{root}/checkpoint"


def _run_to_end(job, spark: SparkSession, folder: str):
    query = job.start(feeds.read_change_stream(spark, folder, "subscriber_changes.parquet"))
    query.awaitTermination()
    return job.current()


def stream_subscriber_state(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming upsert of every live customer's latest record; the sink's content."""
    sink, checkpoint = _stream_dirs(spark, "stream_subscriber_state")
    return _run_to_end(feeds.SubscriberStateJob(spark, sink, checkpoint), spark, folder)


def stream_dedupe_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming de-duplication: each change message once, first copy kept."""
    sink, checkpoint = _stream_dirs(spark, "stream_dedupe_changes")
    return _run_to_end(feeds.DedupeJob(spark, sink, checkpoint), spark, folder)


def stream_change_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming distinct changes and customers per event hour and op, late rows included."""
    sink, checkpoint = _stream_dirs(spark, "stream_change_counts_hourly")
    return _run_to_end(feeds.HourlyCountsJob(spark, sink, checkpoint), spark, folder)


def stream_late_changes_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming hourly counts closed by a watermark; later changes are dropped."""
    sink, checkpoint = _stream_dirs(spark, "stream_late_changes_watermark")
    return _run_to_end(feeds.WatermarkCountsJob(spark, sink, checkpoint), spark, folder)


def stream_churn_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming churn alerts judged in event order; the alerts standing at the end."""
    root = new_run_dir(spark, "stream_churn_alerts")
    job = feeds.ChurnAlertJob(spark, read_extract(spark, folder), f"{root}/sink", f"{root}/checkpoint")
    return _run_to_end(job, spark, folder)


# --- churn model ----------------------------------------------------------------------


READ_SNAPSHOT_DATE_SQL = (
    "SELECT * FROM feature_snapshots WHERE as_of_date = (SELECT max(as_of_date) FROM feature_snapshots)")
