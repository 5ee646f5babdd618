"""Publishing the six warehouse tables together.

Parquet has no multi-table transactions, so a load writes all six tables
under a new ``loads/<load_id>/`` folder and only then appends one record per
table to the commit log ``_commits``. Readers take the newest load id found
in the log, so they see the previous complete load or the new one, never a
mix; a load stopped before its commit record is never read. Surrogate keys
are recomputed by every load, so loading the same extract again gives
identical tables.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.schema import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from starling.sinks.folders import find_folders, note_made, remove_made

COMMIT_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class Warehouse:
    """A folder holding successive loads of the star schema and their commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    def table_path(self, load_id: str, name: str) -> str:
        return f"{self.root}/loads/{load_id}/{name}"

    def commits(self) -> DataFrame:
        if not path_exists(self.spark, self.commit_log):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).json(self.commit_log)

    def latest_load(self) -> str | None:
        row = self.commits().agg(F.max("load_id").alias("load_id")).first()
        return row["load_id"] if row else None

    def row_counts(self, load_id: str | None = None) -> DataFrame:
        """Rows per table of a published load (the newest by default)."""
        load_id = load_id or self.latest_load()
        return (self.commits().where(F.col("load_id") == F.lit(load_id))
                .select("table_name", "row_count"))

    def read(self, load_id: str | None = None) -> dict[str, DataFrame] | None:
        """The six tables of a published load, or None when nothing is published."""
        load_id = load_id or self.latest_load()
        if load_id is None:
            return None
        return {name: self.spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(self.table_path(load_id, name))
                for name in WAREHOUSE_TABLES}

    def publish(self, tables: dict[str, DataFrame],
                on_table_written: Callable[[str, int], None] | None = None) -> tuple[str, dict[str, int]]:
        """Write the six tables as a new load, then commit it.

        The dimensions are written first (concurrently), then the fact. Row
        counts for the report are read from the written files' footers, not
        by a second pass over the data. ``on_table_written`` is told after
        each table.
        """
        now = _dt.datetime.now(_dt.timezone.utc)
        load_id = f"{now.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
        note_made(f"{self.root}/loads/{load_id}")
        counts: dict[str, int] = {}

        def write(name: str) -> int:
            path = self.table_path(load_id, name)
            tables[name].select(*WAREHOUSE_SCHEMAS[name].fieldNames()).write.mode("errorifexists").parquet(path)
            # Row counts come from the Parquet footers of the files just written.
            return self.spark.read.parquet(path).count()

        # The dimensions are small and independent: submit their jobs together.
        dims = [n for n in WAREHOUSE_TABLES if n != "fact_customer_churn"]
        with ThreadPoolExecutor(max_workers=len(dims)) as pool:
            futures = {pool.submit(write, n): n for n in dims}
            for done in as_completed(futures):
                name = futures[done]
                counts[name] = done.result()
                if on_table_written is not None:
                    on_table_written(name, counts[name])
        counts["fact_customer_churn"] = write("fact_customer_churn")
        if on_table_written is not None:
            on_table_written("fact_customer_churn", counts["fact_customer_churn"])
        record = self.spark.createDataFrame(
            [(load_id, now.replace(tzinfo=None), name, counts[name]) for name in WAREHOUSE_TABLES],
            COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(self.commit_log)
        return load_id, counts

    def remove_superseded(self) -> list[str]:
        """Remove replaced and stopped loads as far as this process wrote them; returns
        the folders of earlier runs that remain. No load may be running."""
        latest = self.latest_load()
        loads = [path.rsplit("/", 1)[1] for path in find_folders(self.spark, f"{self.root}/loads/*")]
        return remove_made(self.spark, f"{self.root}/loads", [load for load in loads if load != latest])
