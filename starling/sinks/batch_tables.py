"""Parquet tables fed one micro-batch at a time, safe to replay.

Each micro-batch is written to its own ``batch_id=<n>`` partition with
dynamic partition overwrite, so a batch re-run after a restart replaces its
own earlier output instead of adding a second copy.

``UpsertTable`` is keyed: a batch carries the new current row of every key
it touched, and readers take, per key, the row of the latest batch
(merge on read).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.sinks.warehouse import path_exists

# A task that merges batches puts about this many rows in order.
TASK_ROWS = 200_000


class AppendTable:
    """``folders`` names columns by which the files are split further, so that reads
    filtered on them open only the matching files."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, folders: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.folders = folders

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        (df.select(*self.schema.fieldNames()).withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.folders, "batch_id").parquet(self.path))

    def read_with_batches(self) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path)

    def read(self) -> DataFrame:
        return self.read_with_batches().drop("batch_id")


class UpsertTable(AppendTable):
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str]):
        super().__init__(spark, path, schema)
        self.keys = keys

    def read(self) -> DataFrame:
        """The current row of every key: the one from its latest batch.

        The rows are dealt by key over as many tasks as their number needs, before
        they are put in order, so that a task's memory does not grow with the table."""
        rows = self.read_with_batches()
        rows = rows.repartition(max(1, math.ceil(rows.count() / TASK_ROWS)), *self.keys)
        others = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = F.max_by(F.struct(*others), F.col("batch_id")).alias("_r")
        return rows.groupBy(*self.keys).agg(latest).select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in others])
