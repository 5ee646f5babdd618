import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling_testing import data_dir
from starling.plans import changes
from starling.sinks import batch_tables
from starling.sources.tables import read_changes, read_extract
from starling.streaming import feeds


def _landing(folder: str, n_files: int) -> str:
    """Split the change feed into arrival-ordered files, oldest first."""
    table = pq.read_table(os.path.join(folder, "subscriber_changes.parquet"))
    table = table.sort_by([("received_at", "ascending"), ("change_id", "ascending")])
    landing = tempfile.mkdtemp(prefix="landing-")
    step = -(-table.num_rows // n_files)
    now = time.time()
    for i in range(n_files):
        path = os.path.join(landing, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (now - 1000 + i, now - 1000 + i))
    return landing


def _run(job, spark, landing):
    q = job.start(feeds.read_change_stream(spark, landing, max_files_per_trigger=1))
    q.awaitTermination()
    return job.current()


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def feed(spark):
    folder = data_dir("odd")
    return folder, _landing(folder, 6)


def test_state_equals_latest_live_changes(spark, feed):
    folder, landing = feed
    root = tempfile.mkdtemp(prefix="state-")
    got = _run(feeds.SubscriberStateJob(spark, f"{root}/sink", f"{root}/ck"), spark, landing)
    latest = changes.latest_change_per_customer(changes.dedupe_changes(read_changes(spark, folder)))
    want = latest.where("op <> 'D'").selectExpr("customerID AS customer_id", *got.columns[1:])
    _same(got, want)


class _FailOnce(feeds.SubscriberStateJob):
    failed = False

    def process_batch(self, batch, batch_id):
        self.table.write_batch(batch, batch_id)
        if batch_id == 2 and not _FailOnce.failed:
            _FailOnce.failed = True
            raise RuntimeError("stopped after writing batch 2")


def test_restart_from_checkpoint_equals_uninterrupted_run(spark, feed):
    folder, landing = feed
    root = tempfile.mkdtemp(prefix="restart-")
    job = _FailOnce(spark, f"{root}/sink", f"{root}/ck")
    q = job.start(feeds.read_change_stream(spark, landing, max_files_per_trigger=1))
    with pytest.raises(Exception):
        q.awaitTermination()
    resumed = _run(_FailOnce(spark, f"{root}/sink", f"{root}/ck"), spark, landing)
    other = tempfile.mkdtemp(prefix="straight-")
    straight = _run(feeds.SubscriberStateJob(spark, f"{other}/sink", f"{other}/ck"), spark, landing)
    _same(resumed, straight)


def test_merging_batches_takes_more_tasks_for_a_larger_table(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(batch_tables, "TASK_ROWS", 20)
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    table = batch_tables.UpsertTable(spark, str(tmp_path), schema, ["k"])
    table.write_batch(spark.range(500).selectExpr("id AS k", "'old' AS v"), 0)
    table.write_batch(spark.range(300).selectExpr("id AS k", "'new' AS v"), 1)
    got = table.read().withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r["k"], r["v"]) for r in got) == [(k, "new" if k < 300 else "old") for k in range(500)]
    assert len({r["task"] for r in got}) > 30


def test_dedupe_emits_each_change_once_with_first_copy(spark, feed):
    folder, landing = feed
    root = tempfile.mkdtemp(prefix="dedupe-")
    got = _run(feeds.DedupeJob(spark, f"{root}/sink", f"{root}/ck"), spark, landing)
    want = changes.dedupe_changes(read_changes(spark, folder)).select(*got.columns)
    assert got.count() == got.select("change_id").distinct().count()
    _same(got, want)


def test_hourly_counts_include_late_rows(spark, feed):
    folder, landing = feed
    root = tempfile.mkdtemp(prefix="hourly-")
    got = _run(feeds.HourlyCountsJob(spark, f"{root}/sink", f"{root}/ck"), spark, landing)
    want = (changes.dedupe_changes(read_changes(spark, folder))
            .selectExpr("date_trunc('hour', changed_at) AS window_start", "op", "change_id", "customerID")
            .groupBy("window_start", "op")
            .agg({"change_id": "count", "customerID": "approx_count_distinct"}))
    exact = (changes.dedupe_changes(read_changes(spark, folder))
             .selectExpr("date_trunc('hour', changed_at) AS window_start", "op", "change_id", "customerID")
             .groupBy("window_start", "op")
             .agg({"change_id": "count"}).withColumnRenamed("count(change_id)", "n_changes"))
    customers = (changes.dedupe_changes(read_changes(spark, folder))
                 .selectExpr("date_trunc('hour', changed_at) AS window_start", "op", "customerID").distinct()
                 .groupBy("window_start", "op").count().withColumnRenamed("count", "n_customers"))
    del want
    _same(got, exact.join(customers, ["window_start", "op"]).select(*got.columns))


def test_alerts_equal_batch_transitions(spark, feed):
    folder, landing = feed
    root = tempfile.mkdtemp(prefix="alerts-")
    job = feeds.ChurnAlertJob(spark, read_extract(spark, folder), f"{root}/sink", f"{root}/ck")
    got = _run(job, spark, landing)
    want = changes.churn_transitions(read_extract(spark, folder), changes.dedupe_changes(read_changes(spark, folder)))
    _same(got.select(*want.columns), want)


def test_each_standing_alert_is_written_once(spark, feed):
    folder, landing = feed

    class StopsOnce(feeds.ChurnAlertJob):
        stopped = False

        def process_batch(self, batch, batch_id):
            super().process_batch(batch, batch_id)
            if batch_id == 3 and not StopsOnce.stopped:
                StopsOnce.stopped = True
                raise RuntimeError("stopped after writing batch 3")

    root = tempfile.mkdtemp(prefix="alerts-once-")
    job = StopsOnce(spark, read_extract(spark, folder), f"{root}/sink", f"{root}/ck")
    with pytest.raises(Exception):
        _run(job, spark, landing)
    current = _run(StopsOnce(spark, read_extract(spark, folder), f"{root}/sink", f"{root}/ck"), spark, landing)
    _same(current, changes.churn_transitions(read_extract(spark, folder), changes.dedupe_changes(read_changes(spark, folder))))
    written = {}
    for r in job.alerts.read_with_batches().sort("batch_id").collect():
        written.setdefault(r["change_id"], []).append(r["stands"])
    # Records of one alert take turns: raised, withdrawn, raised again.
    assert all(states == [i % 2 == 0 for i in range(len(states))] for states in written.values())
    assert len({r["batch_id"] for r in job.alerts.read_with_batches().select("batch_id").distinct().collect()}) > 3


def _write_changes(spark, path, rows):
    from starling.schema import CHANGE_SCHEMA, RAW_ATTRIBUTES
    full = [r + (None,) * len(RAW_ATTRIBUTES) for r in rows]
    spark.createDataFrame(full, CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_watermark_closes_windows_and_drops_later_changes(spark):
    import datetime as dt
    # Made-up change messages for this test: one per hour, then a change for
    # an already closed hour that arrives after the watermark passed it.
    t = dt.datetime(2027, 1, 2, 10, 0)
    landing = tempfile.mkdtemp(prefix="late-")
    first = [(i, "c1", "U", t + dt.timedelta(hours=i, minutes=5), t + dt.timedelta(hours=i, minutes=6), "crm")
             for i in range(6)]
    _write_changes(spark, f"{landing}/a", first)
    late = [(100, "c2", "U", t + dt.timedelta(minutes=30), t + dt.timedelta(hours=9), "crm"),
            (101, "c3", "U", t + dt.timedelta(hours=7), t + dt.timedelta(hours=7, minutes=1), "crm")]
    root = tempfile.mkdtemp(prefix="late-run-")
    job = feeds.WatermarkCountsJob(spark, f"{root}/sink", f"{root}/ck", delay="2 hours")
    job.start(feeds.read_change_stream(spark, f"{landing}/a")).awaitTermination()
    _write_changes(spark, f"{landing}/a", late)
    job.start(feeds.read_change_stream(spark, f"{landing}/a")).awaitTermination()
    counts = {r["window_start"].hour: r["n_changes"] for r in job.current().collect()}
    assert counts.get(10) == 1          # the late 10:30 change was dropped
    assert set(counts) <= set(range(10, 18))
    assert all(n == 1 for n in counts.values())
