import tempfile

import pytest
from pyspark.sql import functions as F

from starling_testing import assert_same_rows, data_dir, run_duckdb, to_pandas
from starling import queries
from starling.plans import changes, spelling
from starling.sinks.customer_history import CustomerHistory
from starling.sources.tables import read_changes, read_extract

CASES = {
    "dedupe_changes": (queries.dedupe_changes, changes.DEDUPE_CHANGES_SQL),
    "latest_change_per_customer": (queries.latest_change_per_customer, changes.LATEST_CHANGE_PER_CUSTOMER_SQL),
    "apply_subscriber_changes": (queries.apply_subscriber_changes, changes.APPLY_SUBSCRIBER_CHANGES_SQL),
    "customer_scd2_history": (queries.customer_scd2_history, changes.CUSTOMER_SCD2_HISTORY_SQL),
    "late_change_report": (queries.late_change_report, changes.LATE_CHANGE_REPORT_SQL),
    "change_counts_topk_customers": (queries.change_counts_topk_customers,
                                     changes.CHANGE_COUNTS_TOPK_CUSTOMERS_SQL),
    "change_bursts": (queries.change_bursts, changes.CHANGE_BURSTS_SQL),
    "key_spelling_variants": (queries.key_spelling_variants, spelling.KEY_SPELLING_VARIANTS_SQL),
    "churn_transitions": (queries.churn_transitions, changes.CHURN_TRANSITIONS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_its_sql(spark, name, scale):
    folder = data_dir(scale)
    fn, sql = CASES[name]
    assert_same_rows(to_pandas(fn(spark, folder)), run_duckdb(folder, sql))


def test_history_merged_in_parts_equals_one_run(spark):
    folder = data_dir("odd")
    feed = read_changes(spark, folder)
    history = CustomerHistory(spark, tempfile.mkdtemp(prefix="history-") + "/h", buckets=7)
    history.start(read_extract(spark, folder))
    # The halves are mixed in time, so the second brings changes from before those of the first.
    history.merge(feed.where("change_id % 2 = 0"))
    history.merge(feed.where("change_id % 2 = 1"))
    expected = run_duckdb(folder, changes.CUSTOMER_SCD2_HISTORY_SQL)
    assert_same_rows(to_pandas(history.read()), expected)
    merges = history._commits().count()
    history.merge(feed.limit(500))
    assert history._commits().count() == merges
    one = feed.where("op = 'U'").orderBy("change_id").limit(1).withColumn("change_id", F.lit(10**12))
    history.merge(one)
    assert history._commits().count() == merges + 1


def test_history_of_busy_customers_equals_one_run(spark):
    folder = data_dir("odd")
    history = CustomerHistory(spark, tempfile.mkdtemp(prefix="history-") + "/h", buckets=3, busy=12)
    history.start(read_extract(spark, folder))
    history.merge(read_changes(spark, folder))
    assert_same_rows(to_pandas(history.read()), run_duckdb(folder, changes.CUSTOMER_SCD2_HISTORY_SQL))


def test_history_orders_events_in_one_shuffle(spark):
    folder = data_dir("sf0.001")
    events = changes.customer_events(read_extract(spark, folder), read_changes(spark, folder)).localCheckpoint()
    plan = changes.history_of(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_bursts_shuffle_digests_instead_of_records(spark):
    plan = changes.change_bursts(read_changes(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "min_by" in line]
    assert shuffled and not any("PaymentMethod" in line for line in shuffled)
