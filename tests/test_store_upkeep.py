"""Table set-up, SQL over the warehouse, backfills, erasure and storage upkeep."""

import tempfile

import pytest
from pyspark.sql import functions as F

from starling.jobs import churn_jobs, maintenance
from starling.plans.changes import apply_subscriber_changes
from starling.schema import CHANGE_SCHEMA, RAW_ATTRIBUTES
from starling.sinks import catalog, folders
from starling.sinks.feature_store import FeatureStore
from starling.sinks.warehouse import Warehouse
from starling.sources.tables import read_changes, read_extract, read_snapshots
from starling_testing import data_dir


@pytest.fixture
def places(spark):
    root = tempfile.mkdtemp(prefix="upkeep-")
    store = FeatureStore(spark, f"{root}/store")
    store.append(read_snapshots(spark, data_dir("sf0.001")))
    return Warehouse(spark, f"{root}/warehouse"), store


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tables_answer_sql_before_the_first_load(spark, places):
    warehouse, store = places
    names = ("dw_new", "fs_new")
    catalog.create_tables(spark, warehouse, store, *names)
    first = catalog.describe_tables(spark, *names).collect()
    assert len({r["table_name"] for r in first}) == 7
    counts = {r["table_name"]: r["row_count"] for r in first}
    assert counts.pop("fs_new.customer_features_snapshot") == store.read().count() > 0
    assert set(counts.values()) == {0}
    catalog.create_tables(spark, warehouse, store, *names)
    assert catalog.describe_tables(spark, *names).collect() == first
    churn_jobs.load_warehouse(spark, read_extract(spark, data_dir("sf0.001")), warehouse)
    catalog.register(spark, warehouse, store, *names)
    shown = {r["table_name"]: r["row_count"] for r in catalog.describe_tables(spark, *names).collect()}
    assert all(shown[f"dw_new.{r['table_name']}"] == r["row_count"] for r in warehouse.row_counts().collect())


def test_only_queries_are_answered(spark, places):
    warehouse, store = places
    churn_jobs.load_warehouse(spark, read_extract(spark, data_dir("sf0.001")), warehouse)
    customers = warehouse.read()["dim_customer"].count()
    count = "WITH c AS (SELECT * FROM dw.dim_customer) SELECT count(*) AS n FROM c -- all of them"
    assert catalog.query_warehouse(spark, count, warehouse, store).first()["n"] == customers
    for text in ("DROP TABLE dw.dim_customer", "DELETE FROM dw.dim_customer", "SELECT 1; DROP TABLE dw.dim_customer",
                 "INSERT INTO dw.dim_customer SELECT * FROM dw.dim_customer", "SELECT 1) t; DROP TABLE dw.dim_customer --", ""):
        with pytest.raises(Exception):
            catalog.query_warehouse(spark, text, warehouse, store)
    assert catalog.query_warehouse(spark, count, warehouse, store).first()["n"] == customers


def test_deleted_date_is_gone_from_storage(spark, places):
    _, store = places
    day = min(store.current_versions())
    store.replace_date(store.read_date(day).limit(3), day)
    others = store.read().where(F.col("as_of_date") != F.lit(day)).collect()
    assert store.delete_date(day) == []
    assert folders.find_folders(spark, f"{store.path}/version=*/as_of_date={day}") == []
    assert sorted(map(tuple, store.read().collect()), key=str) == sorted(map(tuple, others), key=str)
    assert store.delete_date(day) == []


def test_files_of_earlier_runs_are_named_and_left(spark, places, monkeypatch):
    _, store = places
    day = min(store.current_versions())
    monkeypatch.setattr(folders, "_made", set())
    left = store.delete_date(day)
    assert len(left) == 1 and left == [f for f in left if spark.read.parquet(f).count() > 0]
    assert store.read_date(day).count() == 0


def test_superseded_files_go_and_readers_see_no_change(spark, places):
    warehouse, store = places
    extract = read_extract(spark, data_dir("sf0.001"))
    for _ in range(2):
        churn_jobs.run_churn_jobs(spark, extract, warehouse, store, "2027-01-31")
    before = store.read().count()
    stored = {r["table_name"]: r for r in maintenance.stored_rows(spark, warehouse, store).collect()}
    assert stored["dw.fact_customer_churn"]["stored_rows"] == 2 * stored["dw.fact_customer_churn"]["row_count"]
    assert maintenance.remove_superseded(warehouse, store) == []
    after = maintenance.stored_rows(spark, warehouse, store).collect()
    assert all(r["stored_rows"] == r["row_count"] == stored[r["table_name"]]["row_count"] for r in after)
    assert store.read().count() == before
    assert maintenance.remove_superseded(warehouse, store) == []


def _change(number, customer, op, at, record=None, received=None):
    return (number, customer, op, at, received or at, "crm", *(record or [None] * len(RAW_ATTRIBUTES)))


def test_removed_customers_are_erased_under_every_spelling(spark, places):
    warehouse, store = places
    churn_jobs.load_warehouse(spark, read_extract(spark, data_dir("sf0.001")), warehouse)
    kept, gone = [r["customer_id"] for r in store.read().select("customer_id").distinct().sort("customer_id").limit(2).collect()]
    at = [F.lit(f"2027-01-0{d} 00:00:00").cast("timestamp") for d in (1, 2, 3)]
    times = spark.range(1).select(*at).first()
    # Made-up changes: one customer is removed under another spelling, one comes back.
    feed = spark.createDataFrame([_change(1, gone, "I", times[0]), _change(2, f" {gone.lower()} ", "D", times[1]),
                                  _change(3, kept, "D", times[0]), _change(4, kept.lower(), "I", times[2])], CHANGE_SCHEMA)
    before = store.read().collect()
    assert maintenance.erase_removed_customers(feed, warehouse, store) == []
    expected = [r for r in before if r["customer_id"] != gone]
    assert sorted(map(tuple, store.read().collect()), key=str) == sorted(map(tuple, expected), key=str)
    for table in ("dim_customer", "fact_customer_churn"):
        assert warehouse.read()[table].where(F.col("customer_id") == gone).count() == 0
        assert warehouse.read()[table].where(F.col("customer_id") == kept).count() <= 1
    stored = spark.read.parquet(f"{store.path}/version=*/as_of_date=*")
    assert stored.where(F.col("customer_id") == gone).count() == 0


def test_backfill_restores_each_day(spark, places):
    warehouse, store = places
    folder = data_dir("sf0.001")
    raw, feed = read_extract(spark, folder), read_changes(spark, folder)
    earlier = store.read().persist()
    earlier.count()
    rows = churn_jobs.backfill_feature_snapshots(spark, raw, feed, store).persist()
    days = [r[0] for r in rows.select("as_of_date").distinct().sort("as_of_date").collect()]
    assert len(days) > 3
    _same(store.read().where(~F.col("as_of_date").isin(days)), earlier)
    _same(churn_jobs.backfill_feature_snapshots(spark, raw, feed, store), rows)
    # Any day equals a merge of the changes made until then, and the last one the refresh.
    valid = churn_jobs.set_invalid_aside(feed, f"{store.path}/_quarantine")
    until = valid.where(F.to_date("changed_at") <= F.lit(days[2]))
    ids = apply_subscriber_changes(raw, until).select("customer_id", F.col("Contract").alias("contract"))
    _same(rows.where(F.col("as_of_date") == F.lit(days[2])).select("customer_id", "contract"), ids)
    churn_jobs.refresh_warehouse_from_changes(spark, raw, feed, warehouse, store, "2030-01-01")
    _same(store.read_date("2030-01-01").drop("as_of_date"), rows.where(F.col("as_of_date") == F.lit(days[-1])).drop("as_of_date"))
