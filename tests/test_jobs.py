import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from starling_testing import data_dir
from starling.functions import resolve_date
from starling.jobs import churn_jobs
from starling.plans.validation import LoadRejected
from starling.schema import WAREHOUSE_TABLES
from starling.sinks import catalog
from starling.sinks.feature_store import FeatureStore
from starling.sinks.warehouse import Warehouse
from starling.sources.tables import read_extract, read_snapshots


def _fresh(spark):
    root = tempfile.mkdtemp(prefix="jobs-")
    return Warehouse(spark, f"{root}/wh"), FeatureStore(spark, f"{root}/fs")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def extract(spark):
    return read_extract(spark, data_dir("sf0.001")).persist()


def test_loading_twice_gives_identical_tables(spark, extract):
    wh, _ = _fresh(spark)
    churn_jobs.load_warehouse(spark, extract, wh)
    first = wh.latest_load()
    churn_jobs.load_warehouse(spark, extract, wh)
    second = wh.latest_load()
    assert first != second
    a, b = wh.read(first), wh.read(second)
    assert all(_same(a[t], b[t]) for t in WAREHOUSE_TABLES)
    counts = {r["table_name"]: r["row_count"] for r in wh.row_counts().collect()}
    assert counts["fact_customer_churn"] == extract.count()


def test_reversed_file_order_changes_keys_not_features(spark, extract):
    wh1, _ = _fresh(spark)
    wh2, _ = _fresh(spark)
    churn_jobs.load_warehouse(spark, extract, wh1)
    reversed_rows = extract.withColumn("src_line", F.lit(10_000) - F.col("src_line"))
    churn_jobs.load_warehouse(spark, reversed_rows, wh2)
    f1 = churn_jobs.published_feature_rows(spark, wh1)
    f2 = churn_jobs.published_feature_rows(spark, wh2)
    assert _same(f1, f2)
    k1 = wh1.read()["dim_payment_method"].collect()
    k2 = wh2.read()["dim_payment_method"].collect()
    assert sorted(r["payment_method"] for r in k1) == sorted(r["payment_method"] for r in k2)


def test_rejected_load_keeps_previous_load(spark, extract):
    wh, _ = _fresh(spark)
    churn_jobs.load_warehouse(spark, extract, wh)
    before = wh.latest_load()
    repeated = extract.unionByName(extract.limit(1).withColumn("src_line", F.lit(99_999).cast("long")))
    with pytest.raises(LoadRejected, match="repeated:customer_id"):
        churn_jobs.load_warehouse(spark, repeated, wh)
    null_key = extract.withColumn("Contract", F.when(F.col("src_line") == 5, F.lit("NA")).otherwise(F.col("Contract")))
    with pytest.raises(LoadRejected, match="null:contract"):
        churn_jobs.load_warehouse(spark, null_key, wh)
    bad_type = extract.withColumn("tenure", F.when(F.col("src_line") == 7, F.lit("ten")).otherwise(F.col("tenure")))
    with pytest.raises(LoadRejected, match="type:tenure"):
        churn_jobs.load_warehouse(spark, bad_type, wh)
    assert wh.latest_load() == before


def test_odd_extract_is_rejected(spark):
    wh, _ = _fresh(spark)
    with pytest.raises(LoadRejected, match="'rows without a dimension key': 422"):
        churn_jobs.load_warehouse(spark, read_extract(spark, data_dir("odd")), wh)
    assert wh.latest_load() is None


def test_empty_extract_publishes_six_empty_tables(spark, extract):
    wh, _ = _fresh(spark)
    counts = {r["table_name"]: r["row_count"] for r in
              churn_jobs.load_warehouse(spark, extract.limit(0), wh).collect()}
    assert counts == {t: 0 for t in WAREHOUSE_TABLES}


def test_snapshot_replaces_one_date_idempotently(spark, extract):
    wh, store = _fresh(spark)
    history = read_snapshots(spark, data_dir("sf0.001"))
    store.create()
    store.append(history)
    churn_jobs.load_warehouse(spark, extract, wh)
    d, n = churn_jobs.build_feature_snapshot(spark, wh, store, "2026-09-30T08:00:00")
    assert d == datetime.date(2026, 9, 30)
    churn_jobs.build_feature_snapshot(spark, wh, store, "2026-09-30")
    rows = store.read_date(d)
    assert rows.count() == n == extract.count()
    assert rows.select("customer_id").distinct().count() == n
    others = store.read().where(F.col("as_of_date") != F.lit(d))
    assert _same(others, history.where(F.col("as_of_date") != F.lit(d)))


def test_empty_warehouse_clears_the_date(spark):
    wh, store = _fresh(spark)
    history = read_snapshots(spark, data_dir("sf0.001"))
    store.create()
    store.append(history)
    d, n = churn_jobs.build_feature_snapshot(spark, wh, store, "2026-10-31")
    assert n == 0 and store.read_date(d).count() == 0
    assert store.read().count() == history.where(F.col("as_of_date") != F.lit(d)).count()


def test_delete_date_twice_equals_once_and_prunes_partitions(spark):
    _, store = _fresh(spark)
    history = read_snapshots(spark, data_dir("sf0.001"))
    store.create()
    store.append(history)
    store.delete_date("2026-08-31")
    once = store.read().persist()
    store.delete_date("2026-08-31")
    store.delete_date("1999-01-01")
    assert _same(store.read(), once)
    assert _same(once, history.where(F.col("as_of_date") != F.lit(datetime.date(2026, 8, 31))))
    once.unpersist()
    assert all("as_of_date=2026-07-31" in f for f in store.read_date("2026-07-31").inputFiles())


def test_a_stop_before_the_commit_keeps_the_old_rows(spark):
    _, store = _fresh(spark)
    history = read_snapshots(spark, data_dir("sf0.001"))
    store.create()
    store.append(history)
    day = datetime.date(2026, 8, 31)
    new = store.read_date(day).withColumn("tenure", F.lit(1))
    version, counts = store.stage(new)
    assert _same(store.read(), history)
    store.commit(version, counts)
    assert _same(store.read_date(day), new) and store.read().count() == history.count()


def test_reports_fail_on_an_extract_that_the_load_rejects(spark, extract):
    from starling import queries
    folder = tempfile.mkdtemp(prefix="reports-")
    repeated = extract.unionByName(extract.limit(1).withColumn("src_line", F.lit(99_999).cast("long")))
    repeated.write.parquet(f"{folder}/subscriber_extract.parquet")
    for query in (queries.feature_view, queries.churn_rate_by_contract):
        with pytest.raises(LoadRejected, match="repeated:customer_id"):
            query(spark, folder)


def test_snapshot_date_resolution(spark):
    today = spark.range(1).select(F.current_date()).first()[0]
    assert churn_jobs.snapshot_date(spark, None) == today
    assert churn_jobs.snapshot_date(spark, "") == today
    assert churn_jobs.snapshot_date(spark, "2026-01-25") == datetime.date(2026, 1, 25)
    with pytest.raises(ValueError):
        resolve_date("25/01/2026")


def test_catalog_names_point_at_published_tables(spark, extract):
    wh, store = _fresh(spark)
    churn_jobs.load_warehouse(spark, extract, wh)
    churn_jobs.build_feature_snapshot(spark, wh, store, "2026-12-31")
    catalog.register(spark, wh, store, "dw_test", "fs_test")
    assert spark.table("dw_test.fact_customer_churn").count() == extract.count()
    assert spark.sql("SELECT count(*) FROM fs_test.customer_features_snapshot "
                     "WHERE as_of_date = DATE'2026-12-31'").first()[0] == extract.count()


def test_feature_plan_broadcasts_dimensions_without_python(spark, extract):
    from starling.plans.cleaning import clean_subscribers
    from starling.plans.star import build_star, feature_view
    plan = feature_view(build_star(clean_subscribers(extract)))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_load_counts_and_snapshot_rows_match_their_sql(spark, extract):
    from starling_testing import assert_same_rows, run_duckdb, to_pandas
    from starling import queries
    folder = data_dir("sf0.01")
    assert_same_rows(to_pandas(queries.load_warehouse(spark, folder)),
                     run_duckdb(folder, churn_jobs.LOAD_WAREHOUSE_SQL))
    assert_same_rows(to_pandas(queries.read_snapshot_date(spark, folder)),
                     run_duckdb(folder, queries.READ_SNAPSHOT_DATE_SQL))
    wh, store = _fresh(spark)
    churn_jobs.load_warehouse(spark, read_extract(spark, folder), wh)
    d, _ = churn_jobs.build_feature_snapshot(spark, wh, store)
    assert_same_rows(to_pandas(store.read_date(d)), run_duckdb(folder, churn_jobs.BUILD_FEATURE_SNAPSHOT_SQL))
