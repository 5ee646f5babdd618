"""Joins and numbering that spread frequent keys over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.keys import number_in_order

# A key is frequent when it holds more than this part of all rows, so fewer
# keys than its inverse can be.
FREQUENT = 1 / 1000


def join_by_frequency(rows: DataFrame, table: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per key and, in
    column ``count``, the number of ``rows`` with that key.

    The fewer than 1000 frequent keys are broadcast, so their rows stay where they
    are; only the others are shuffled. Null keys match nothing. ``count`` is dropped.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    often = F.col(count) > total * FREQUENT
    frequent, rare = table.where(often).drop(count), table.where(~often).drop(count)
    others = rows.join(F.broadcast(frequent.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(frequent), keys).unionByName(others.join(rare, keys))


def number_within(rows: DataFrame, key: str, order: list[str], out: str) -> DataFrame:
    """Add ``out``, the rows' numbers from 0 within ``key`` following ``order``
    (nulls first, equal rows in any order). Rows with a null key are left out.

    Rows are numbered over ranges of all keys, which also cut long keys, and then
    from their key's first number.
    """
    ordered = rows.where(F.col(key).isNotNull()).withColumn("_order", F.struct(key, *order))
    numbered = number_in_order(ordered, "_order", "_number").drop("_order")
    first = numbered.groupBy(key).agg(F.min("_number").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    return (join_by_frequency(numbered, first, [key], "_rows")
            .withColumn(out, F.col("_number") - F.col("_first")).drop("_number", "_first"))
