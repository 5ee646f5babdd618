"""Structured Streaming jobs over the subscriber change feed.

The feed is read in arrival order from a landing folder of Parquet files.
State lives in Spark's state store under each query's checkpoint folder;
sinks are written per micro-batch with ``foreachBatch`` into replay-safe
tables, so a query stopped at any point and restarted from its checkpoint
ends with the same content as an uninterrupted run.

None of the jobs needs a watermark for correctness: late changes update
the counts and the state they belong to. ``watermarked_hourly_counts`` is
the one job that trades completeness for bounded state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starling.operators.lineage import cut_lineage
from starling.plans.changes import churn_transitions
from starling.schema import CHANGE_SCHEMA, RAW_ATTRIBUTES
from starling.sinks.batch_tables import AppendTable, UpsertTable


def read_change_stream(spark: SparkSession, landing: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream of the Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool = True, output_mode: str = "update", name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- latest record per customer ---------------------------------------------------------

STATE_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType()), T.StructField("change_id", T.LongType()),
     T.StructField("changed_at", T.TimestampType()), T.StructField("op", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in RAW_ATTRIBUTES])


def latest_record_updates(changes: DataFrame) -> DataFrame:
    """Per customer, the change that is last in event order (latest
    changed_at, larger id on a tie), kept in the state store. A late change
    that is older never wins; of several deliveries of that change the
    first received stands, so a repeated delivery changes nothing."""
    payload = F.struct("change_id", "changed_at", "op", *RAW_ATTRIBUTES)
    order = F.struct("changed_at", "change_id", (-F.unix_micros("received_at")).alias("first_received"))
    latest = F.max_by(payload, order).alias("_r")
    return (changes.groupBy("customerID").agg(latest)
            .select(F.col("customerID").alias("customer_id"), "_r.*"))


class SubscriberStateJob:
    """Streaming upsert of every customer's latest record into a keyed table."""

    def __init__(self, spark: SparkSession, sink_path: str, checkpoint: str):
        self.table = UpsertTable(spark, sink_path, STATE_SCHEMA, ["customer_id"])
        self.checkpoint = checkpoint

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write_batch(batch, batch_id)

    def start(self, changes: DataFrame, available_now: bool = True) -> StreamingQuery:
        return _start(latest_record_updates(changes), self.process_batch, self.checkpoint, available_now)

    def current(self) -> DataFrame:
        """Live customers: those whose latest change is not a delete."""
        rows = self.table.read()
        return rows.where(F.col("op").isNull() | (F.col("op") != "D")).select(
            "customer_id", "change_id", "changed_at", *RAW_ATTRIBUTES)


# --- exactly-once de-duplication ----------------------------------------------------------

FIRST_COPY_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("customerID", T.StringType()),
    T.StructField("op", T.StringType()), T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType())])


def first_copies(changes: DataFrame, columns: list[str]) -> DataFrame:
    """Per change id, its earliest-received copy, plus the first and last
    micro-batch times at which the id was seen. The stream arrives in
    received order, so the first batch holding an id holds its first copy;
    a row emitted with first == last is that first sighting."""
    payload = F.struct(*[c for c in columns if c != "change_id"])
    stamped = changes.withColumn("_batch_time", F.current_timestamp())
    return stamped.groupBy("change_id").agg(
        F.min_by(payload, F.col("received_at")).alias("_c"),
        F.min("_batch_time").alias("_first_batch"), F.max("_batch_time").alias("_last_batch"))


def newly_seen(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("_first_batch") == F.col("_last_batch")).select("change_id", "_c.*")


class DedupeJob:
    """Pass every change message downstream once: an append-only table."""

    def __init__(self, spark: SparkSession, sink_path: str, checkpoint: str):
        self.table = AppendTable(spark, sink_path, FIRST_COPY_SCHEMA)
        self.checkpoint = checkpoint

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write_batch(newly_seen(batch), batch_id)

    def start(self, changes: DataFrame, available_now: bool = True) -> StreamingQuery:
        return _start(first_copies(changes, FIRST_COPY_SCHEMA.fieldNames()), self.process_batch,
                      self.checkpoint, available_now)

    def current(self) -> DataFrame:
        return self.table.read()


# --- hourly counts, late rows included ----------------------------------------------------

HOURLY_INCREMENT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("op", T.StringType()),
    T.StructField("customerID", T.StringType()), T.StructField("n_changes", T.LongType())])


def hourly_increments(first_seen: DataFrame) -> DataFrame:
    """New distinct changes of one micro-batch per (UTC hour of event time,
    op, customer); partial aggregation keeps a busy customer's rows from
    piling up in one task."""
    window_start = F.window("changed_at", "1 hour").start.alias("window_start")
    return first_seen.groupBy(window_start, "op", "customerID").agg(F.count(F.lit(1)).alias("n_changes"))


class HourlyCountsJob:
    """Per hour and op: distinct changes and distinct customers, late rows
    included. Change ids are de-duplicated in the state store (first copy
    kept, as in ``DedupeJob``); each micro-batch appends its new changes'
    counts per (hour, op, customer), and the totals are a roll-up of those
    increments, so a late change updates its own hour."""

    def __init__(self, spark: SparkSession, sink_path: str, checkpoint: str):
        self.table = AppendTable(spark, sink_path, HOURLY_INCREMENT_SCHEMA)
        self.checkpoint = checkpoint

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write_batch(hourly_increments(newly_seen(batch)), batch_id)

    def start(self, changes: DataFrame, available_now: bool = True) -> StreamingQuery:
        return _start(first_copies(changes, FIRST_COPY_SCHEMA.fieldNames()), self.process_batch,
                      self.checkpoint, available_now)

    def current(self) -> DataFrame:
        return (self.table.read().groupBy("window_start", "op")
                .agg(F.sum("n_changes").alias("n_changes"), F.count_distinct("customerID").alias("n_customers")))


# --- hourly counts closed by a watermark ----------------------------------------------------

WATERMARK_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("op", T.StringType()), T.StructField("n_changes", T.LongType())])


def watermarked_hourly_counts(changes: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly change counts per op, each window final once the watermark
    (latest event time seen minus ``delay``) passes its end; changes later
    than that are dropped, which bounds the state to the open windows."""
    timed = changes.withWatermark("changed_at", delay).dropDuplicatesWithinWatermark(["change_id"])
    w = F.window("changed_at", "1 hour")
    return (timed.groupBy(w.alias("w"), "op").agg(F.count(F.lit(1)).alias("n_changes"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "op", "n_changes"))


class WatermarkCountsJob:
    def __init__(self, spark: SparkSession, sink_path: str, checkpoint: str, delay: str = "2 hours"):
        self.table = AppendTable(spark, sink_path, WATERMARK_COUNT_SCHEMA)
        self.checkpoint = checkpoint
        self.delay = delay

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write_batch(batch, batch_id)

    def start(self, changes: DataFrame, available_now: bool = True) -> StreamingQuery:
        return _start(watermarked_hourly_counts(changes, self.delay), self.process_batch, self.checkpoint,
                      available_now, output_mode="append")

    def current(self) -> DataFrame:
        return self.table.read()


# --- churn alerts ---------------------------------------------------------------------------

ALERT_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("change_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()), T.StructField("source", T.StringType()),
    T.StructField("stands", T.BooleanType()), T.StructField("bucket", T.IntegerType())])


class ChurnAlertJob:
    """Alerts for changes that turn a customer from not churned to churned,
    judged in event order even when changes arrive late.

    Each micro-batch appends its first-seen changes to an event log, judges the
    customers it touched again over their logged changes and the extract, and
    writes only what differs from the alerts written by earlier batches: new
    alerts, and withdrawals of alerts that a late change made wrong. Log and alerts
    lie in buckets of customers, of which a batch reads those it touches. A batch
    that is run again after a restart replaces its own output."""

    def __init__(self, spark: SparkSession, extract: DataFrame, root: str, checkpoint: str, buckets: int = 64):
        self.spark = spark
        self.extract = extract
        self.buckets = buckets
        logged = T.StructType([*CHANGE_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])
        self.log = AppendTable(spark, f"{root}/changes", logged, ("bucket",))
        self.alerts = AppendTable(spark, f"{root}/alerts", ALERT_SCHEMA, ("bucket",))
        self.checkpoint = checkpoint

    def _standing(self, rows: DataFrame) -> DataFrame:
        """Alerts whose last record says that they stand."""
        others = F.struct("customer_id", "changed_at", "source", "stands")
        last = rows.groupBy("change_id").agg(F.max_by(others, "batch_id").alias("_last"))
        return last.select("change_id", "_last.*").where("stands").drop("stands")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("customerID"), F.lit(self.buckets)).cast("int")
        fresh = newly_seen(batch).withColumn("bucket", bucket).persist()
        self.log.write_batch(fresh, batch_id)
        buckets = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
        touched = fresh.select("customerID").distinct()
        history = self.log.read().where(F.col("bucket").isin(*buckets)).join(touched, "customerID", "left_semi")
        found = churn_transitions(self.extract.join(touched, "customerID", "left_semi"), history)
        found = found.select("change_id", "customer_id", "changed_at", "source")
        written = self.alerts.read_with_batches().where(F.col("bucket").isin(*buckets) & (F.col("batch_id") < batch_id))
        standing = self._standing(written).join(touched.withColumnRenamed("customerID", "customer_id"), "customer_id", "left_semi")
        new = found.join(standing, "change_id", "left_anti").withColumn("stands", F.lit(True))
        withdrawn = standing.join(found, "change_id", "left_anti").withColumn("stands", F.lit(False))
        differences = new.unionByName(withdrawn).withColumn("bucket", F.pmod(F.xxhash64("customer_id"), F.lit(self.buckets)).cast("int"))
        # The alerts that are read here must not change while their table is written.
        self.alerts.write_batch(cut_lineage(differences), batch_id)
        fresh.unpersist()

    def start(self, changes: DataFrame, available_now: bool = True) -> StreamingQuery:
        cols = CHANGE_SCHEMA.fieldNames()
        return _start(first_copies(changes, cols), self.process_batch, self.checkpoint, available_now)

    def current(self) -> DataFrame:
        return self._standing(self.alerts.read_with_batches()).select("change_id", "customer_id", "changed_at", "source")


# --- the final sink contents stated in SQL (DuckDB) --------------------------------------

def _with_first_copies(select: str) -> str:
    dedup = ("dedup AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id "
             "ORDER BY received_at) AS rn FROM subscriber_changes) WHERE rn = 1)")
    return f"WITH {dedup} {select}"


STREAM_SUBSCRIBER_STATE_SQL = _with_first_copies(
    "SELECT customerID AS customer_id, change_id, changed_at, " + ", ".join(RAW_ATTRIBUTES) + " FROM ("
    "SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) AS r "
    "FROM dedup) WHERE r = 1 AND op <> 'D'")

STREAM_DEDUPE_CHANGES_SQL = _with_first_copies(
    "SELECT change_id, customerID, op, changed_at, received_at FROM dedup")

STREAM_CHANGE_COUNTS_HOURLY_SQL = _with_first_copies(
    "SELECT date_trunc('hour', changed_at) AS window_start, op, count(*) AS n_changes, "
    "count(DISTINCT customerID) AS n_customers FROM dedup GROUP BY 1, 2")
