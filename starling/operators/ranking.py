"""Ranking without a global single-task window.

``rank() OVER (ORDER BY x)`` over a whole table moves every row into one
task. Here the distinct values are counted, split into ranges, and summed up
within each range; only the ranges' totals, one row each, are added up in one
task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.lineage import cut_lineage


def _value_ranks(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Each distinct non-null value with 1 + the number of rows above it."""
    largest_first = F.col(value_col).desc()
    counts = df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    ranged = cut_lineage(counts.repartitionByRange(largest_first).withColumn("_part", F.spark_partition_id()))
    parts_above = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part").agg(F.sum("_n").alias("_total"))
               .select("_part", F.coalesce(F.sum("_total").over(parts_above), F.lit(0)).alias("_offset")))
    above = Window.partitionBy("_part").orderBy(largest_first).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumn("_above", F.coalesce(F.sum("_n").over(above), F.lit(0)))
    return inside.join(offsets, "_part").select(
        value_col, (F.col("_offset") + F.col("_above") + 1).cast("int").alias(rank_col))


def rank_descending(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows with a strictly larger value
    (ties share a rank, gaps follow); null values get a null rank."""
    return df.join(_value_ranks(df, value_col, rank_col), value_col, "left")


def top_k_with_ties(df: DataFrame, value_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by ``value_col`` descending is at most ``k``, ties at
    the cut kept, with ``rank_col`` = 1 + rows with a strictly larger value.
    Rows with a null value are left out. ``k`` may be a share of all rows."""
    # Read twice: for the ranks, then for the rows that have them.
    rows = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranks = _value_ranks(rows, value_col, rank_col).where(F.col(rank_col) <= k)
    result = cut_lineage(rows.join(ranks, value_col))
    rows.unpersist()
    return result
