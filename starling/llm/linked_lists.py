"""Positions in a linked list that is spread over a cluster, and running totals
along positions.

Links between elements of one partition are followed there, which leaves one run
for each stretch of the list inside a partition. The runs form a shorter list,
which is ranked the same way until it fits one task; positions are then handed
back from runs to their elements.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.lineage import cut_lineage

# Elements that one task holds, about 100 bytes each.
PER_TASK = 1_000_000
# Rows whose running totals are made together.
BLOCK = 1 << 16
RUNS = ("a long, b long, next_a long, next_b long, size long, head_a long, head_b long, before long")


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each element the head of its run, and the size of the run before it.
    Only the last element of a run keeps its link.

    All elements jump along their predecessors at once, twice as far each time.
    """
    batches = list(batches)
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    a, b, size = (rows[c].to_numpy() for c in ("a", "b", "size"))
    linked = rows["next_a"].is_valid().to_numpy()
    next_a, next_b = (rows[c].fill_null(0).to_numpy() for c in ("next_a", "next_b"))
    keys, group = np.unique(a, return_inverse=True)
    least, width = b.min(), b.max() - b.min() + 1
    code = group * width + (b - least)
    order = np.argsort(code)
    at = np.minimum(np.searchsorted(keys, next_a), len(keys) - 1)
    wanted = np.where(linked & (keys[at] == next_a) & (next_b >= least) & (next_b < least + width),
                      at * width + (next_b - least), -1)
    place = order[np.minimum(np.searchsorted(code, wanted, sorter=order), len(code) - 1)]
    inside = code[place] == wanted
    head, before = np.arange(len(a)), np.zeros(len(a), np.int64)
    head[place[inside]] = np.flatnonzero(inside)
    before[place[inside]] = size[inside]
    while True:
        further = head[head]
        if (further == head).all():
            break
        before, head = before + before[head], further
    yield pa.RecordBatch.from_arrays(
        [pa.array(a), pa.array(b), pa.array(next_a, mask=inside | ~linked), pa.array(next_b, mask=inside | ~linked),
         pa.array(np.where(inside, -1, size)), pa.array(a[head]), pa.array(b[head]), pa.array(before)],
        names=[c.split()[0] for c in RUNS.split(", ")])


def rank_list(links: DataFrame, per_task: int = PER_TASK) -> DataFrame:
    """``a``, ``b`` and ``position`` (from 0) of every element of one linked list.

    ``links`` has an element's name (a, b) and that of the next (next_a, next_b;
    null for the last), all long. Elements are dealt by ranges of their names, so
    lists that mostly run along them get short at once. In later steps about a
    quarter of the runs or more join the run before them: by a coin for each run,
    a run with heads goes where its next one lies if that has tails.
    """
    links = links.select("a", "b", "next_a", "next_b", F.lit(1).cast("long").alias("size"))
    levels, count = [], links.count()
    dealt = links.repartitionByRange(max(1, count // per_task + 1), "a", "b")
    while True:
        level = cut_lineage(dealt.mapInArrow(_follow, RUNS))
        levels.append(level)
        runs = level.where("size >= 0").select(F.col("head_a").alias("a"), F.col("head_b").alias("b"), "next_a", "next_b",
                                               (F.col("before") + F.col("size")).alias("size"))
        count = runs.count()
        if count <= per_task:
            break
        heads, next_heads = (F.xxhash64(F.lit(len(levels)), *names) % 2 == 0 for names in (("a", "b"), ("next_a", "next_b")))
        joins = heads & F.coalesce(~next_heads, F.lit(False))
        dealt = runs.repartition(count // per_task + 1, F.when(joins, F.col("next_a")).otherwise(F.col("a")),
                                 F.when(joins, F.col("next_b")).otherwise(F.col("b")))
    positions = runs.repartition(1).mapInArrow(_follow, RUNS).select("a", "b", F.col("before").alias("position"))
    for level in reversed(levels):
        start = positions.select(F.col("a").alias("head_a"), F.col("b").alias("head_b"), "position")
        positions = level.join(start, ["head_a", "head_b"]).select(
            "a", "b", (F.col("position") + F.col("before")).alias("position"))
    return positions


def running(rows: DataFrame, keys: list[str], position: str, columns: list[str],
            total: Callable[[str], Column] = F.sum, add: Callable[[Column, Column], Column] = lambda x, y: x + y) -> DataFrame:
    """Replace ``columns`` by their running totals within ``keys`` along the whole,
    distinct numbers of ``position``.

    Totals are made within blocks of positions and carried on from block to block,
    so no task needs all rows of a key.
    """
    rows = rows.withColumn("_block", F.floor(F.col(position) / BLOCK))
    inside = Window.partitionBy(*keys, "_block").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(*keys, "_block").agg(*[total(c).alias(f"_{c}") for c in columns])
              .select(*keys, "_block", *[F.coalesce(total(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns]))
    summed = rows.withColumns({c: total(c).over(inside) for c in columns})
    return (summed.join(blocks, [*keys, "_block"]).withColumns({c: add(F.col(c), F.col(f"_{c}")) for c in columns})
            .drop("_block", *[f"_{c}" for c in columns]))
