"""The type-2 history of customers as a stored table that changes are merged into.

Customers are dealt to buckets. A merge reads and rewrites only the buckets of
customers with new changes. Next to the versions it keeps every event they were
made from, because a late change can give weight to one that changed nothing
before. Each merge writes its events and its buckets' versions to new folders,
which count once the merge is in the commit log; a stopped merge is not seen.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.plans.changes import BUSY_CUSTOMER, busy_customers, customer_events, history_of, history_of_busy
from starling.schema import CHANGE_SCHEMA, RAW_ATTRIBUTES
from starling.sinks.warehouse import path_exists

_RECORD = [T.StructField(c, T.StringType()) for c in RAW_ATTRIBUTES]
EVENT_SCHEMA = T.StructType([
    T.StructField("customerID", T.StringType()), T.StructField("ts", T.TimestampType()), T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()), *_RECORD, T.StructField("bucket", T.IntegerType())])
VERSION_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()), T.StructField("is_current", T.BooleanType()),
    *_RECORD, T.StructField("bucket", T.IntegerType())])
COMMIT_SCHEMA = "merge_id string, bucket int"


class CustomerHistory:
    """``buckets`` must stay the same for a table. More buckets mean less rewriting per
    merge and more, smaller files. Customers with more than ``busy`` events have theirs
    put in order by many tasks."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64, busy: int = BUSY_CUSTOMER):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets
        self.busy = busy

    def _commits(self) -> DataFrame:
        log = f"{self.path}/_commits"
        if not path_exists(self.spark, log):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).json(log)

    def _read(self, kind: str, schema: T.StructType, parts: list[tuple[str, int]]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.path}/{kind}/{merge}/bucket={bucket}" for merge, bucket in parts]
        stored = T.StructType([f for f in schema.fields if f.name != "bucket"])
        return self.spark.read.schema(stored).parquet(*folders).withColumn("bucket", self._bucket(schema.names[0]))

    def _bucket(self, customer: str) -> Column:
        return F.pmod(F.xxhash64(customer), F.lit(self.buckets)).cast("int")

    def start(self, extract: DataFrame, extract_time: _dt.datetime | None = None) -> None:
        """Begin the history with each extract customer's first row, valid from
        ``extract_time``."""
        none = self.spark.createDataFrame([], CHANGE_SCHEMA)
        self._merge(customer_events(extract, none, extract_time).withColumn("received_at", F.col("ts")))

    def merge(self, changes: DataFrame) -> None:
        """Take in changes, in whatever order they arrive. Repeated deliveries and
        changes that are in the history already are passed over."""
        self._merge(changes.select("customerID", F.col("changed_at").alias("ts"), F.col("change_id").alias("seq"), "op",
                                   *RAW_ATTRIBUTES, "received_at"))

    def _new_events(self, deliveries: DataFrame, earlier: list[tuple[str, int]]) -> DataFrame:
        """The first copy of each event that isn't among the ``earlier`` ones, dealt out
        by bucket. One shuffle brings copies and known events together."""
        known = self._read("events", EVENT_SCHEMA, earlier).select("customerID", "seq", F.lit(True).alias("known"))
        offered = deliveries.withColumn("known", F.lit(False)).unionByName(known, allowMissingColumns=True)
        dealt = (offered.withColumns({"bucket": self._bucket("customerID"), "share": F.pmod("seq", F.lit(16))})
                 .repartition("bucket", "share"))
        first = F.min_by(F.struct("ts", "op", *RAW_ATTRIBUTES), "received_at").alias("_first")
        return (dealt.groupBy("bucket", "share", "customerID", "seq").agg(first, F.bool_or("known").alias("known"))
                .where("not known").select("customerID", "_first.ts", "seq", "_first.op", *[f"_first.{c}" for c in RAW_ATTRIBUTES], "bucket")
                .where(F.col("op").isin("B", "I", "U", "D")))

    def _write_versions(self, events: DataFrame, path: str) -> None:
        busy = busy_customers(events, self.busy)
        is_busy = F.coalesce(F.col("customerID").isin(busy), F.lit(False))
        dealt = (events.where(~is_busy).withColumn("share", F.pmod(F.hash("customerID"), F.lit(8)))
                 .repartition("bucket", "share"))
        history_of(dealt, "bucket", "share").drop("share").write.partitionBy("bucket").parquet(path)
        if busy:
            (history_of_busy(events.where(is_busy)).withColumn("bucket", self._bucket("customer_id"))
             .repartition("bucket", F.pmod(F.unix_micros("valid_from"), F.lit(8)))
             .write.mode("append").partitionBy("bucket").parquet(path))

    def _merge(self, deliveries: DataFrame) -> None:
        """Take in events with the time at which each was received. They are read twice."""
        merge_id = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        offered = {r[0] for r in deliveries.select(self._bucket("customerID")).distinct().collect()}
        earlier = [(r["merge_id"], r["bucket"]) for r in self._commits().where(F.col("bucket").isin(*offered)).collect()]
        new_events = f"{self.path}/events/{merge_id}"
        self._new_events(deliveries, earlier).write.partitionBy("bucket").parquet(new_events)
        touched = [r["bucket"] for r in self.spark.read.schema(EVENT_SCHEMA).parquet(new_events).select("bucket").distinct().collect()]
        if not touched:
            return
        parts = [(merge, bucket) for merge, bucket in earlier if bucket in touched] + [(merge_id, b) for b in touched]
        self._write_versions(self._read("events", EVENT_SCHEMA, parts), f"{self.path}/versions/{merge_id}")
        (self.spark.createDataFrame([(merge_id, b) for b in touched], COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").json(f"{self.path}/_commits"))

    def read(self) -> DataFrame:
        """All versions of all customers."""
        newest = self._commits().groupBy("bucket").agg(F.max("merge_id").alias("merge_id")).collect()
        parts = [(r["merge_id"], r["bucket"]) for r in newest]
        existing = [p for p in parts if path_exists(self.spark, f"{self.path}/versions/{p[0]}/bucket={p[1]}")]
        return self._read("versions", VERSION_SCHEMA, existing).drop("bucket")
