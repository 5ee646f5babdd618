"""Previous / next row of the same key in a given order, safe for hot keys.

``lag(...) OVER (PARTITION BY key ORDER BY ...)`` sends all rows of a key
to one task; a key holding a third of the data then runs in a single task.
Here rows are range-partitioned on (key, order), which splits a hot key
across partitions at sampled boundaries. Lag/lead runs inside each
(partition, key) slice, and the rows at the edge of a slice take their
neighbour from a boundary table with one row per partition: the first and
last row of every partition, ordered by partition index.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def neighbor_within_key(df: DataFrame, key: str, order: list[str], values: list[str], out: str,
                        direction: str = "previous", num_partitions: int | None = None) -> DataFrame:
    """Add struct column ``out`` holding ``values`` of the previous (or next)
    row with the same ``key`` in ``order`` (ascending), null at the ends.

    ``order`` must make the order within a key total (e.g. a timestamp and
    a unique id). Rows with a null key are never anyone's neighbour.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = F.struct(F.col(key), *[F.col(c) for c in order])
    ranged = (df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order])
              .withColumn("_part", F.spark_partition_id())
              .persist(StorageLevel.MEMORY_AND_DISK))
    payload = F.struct(*[F.col(v) for v in values])

    w = Window.partitionBy("_part", key).orderBy(*order)
    # The payload struct is never null, so a null lag/lead marks the first
    # (or last) row of a slice: the rows that look across the boundary.
    inner = F.lag(payload).over(w) if direction == "previous" else F.lead(payload).over(w)

    ends = ranged.groupBy("_part").agg(
        F.min_by(F.struct(F.col(key).alias("k"), payload.alias("v")), sort_key).alias("_first"),
        F.max_by(F.struct(F.col(key).alias("k"), payload.alias("v")), sort_key).alias("_last"))
    by_part = Window.orderBy("_part")
    if direction == "previous":
        bounds = ends.select("_part", F.lag("_last").over(by_part).alias("_b"))
    else:
        bounds = ends.select("_part", F.lead("_first").over(by_part).alias("_b"))

    sliced = ranged.withColumn("_inner", inner).withColumn("_edge", F.col("_inner").isNull())
    joined = sliced.join(F.broadcast(bounds), "_part", "left")
    across = F.when(F.col("_edge") & (F.col("_b.k") == F.col(key)), F.col("_b.v"))
    return (joined.withColumn(out, F.coalesce(F.col("_inner"), across))
            .drop("_part", "_inner", "_edge", "_b"))
