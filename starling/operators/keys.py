"""Keying operators: first row per key in a given order, and contiguous
surrogate keys 1..N in order of first appearance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.lineage import cut_lineage


def first_by_order(df: DataFrame, keys: list[str] | tuple[str, ...],
                   values: list[str] | tuple[str, ...], order: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per key with the values of its first row in ``order``.

    Uses ``min_by`` so partial aggregation runs before the shuffle: a hot key
    costs one partial row per input partition, not all of its rows in one task.
    """
    by = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    picked = F.min_by(F.struct(*values), by).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])


def number_in_order(df: DataFrame, order_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = 1..N following ``order_col`` (whose values must be distinct).

    Rows are range-partitioned on the order column, each row gets its index
    within the partition, and the partition sizes (one row per partition) give
    each partition's offset.
    """
    ranged = (df.repartitionByRange(order_col).sortWithinPartitions(order_col)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_start"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_part", "_start", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    return (numbered.withColumn(out_col, (F.col("_offset") + F.col("_row") - F.col("_start") + 1).cast("long"))
            .drop("_part", "_row", "_start", "_offset"))
