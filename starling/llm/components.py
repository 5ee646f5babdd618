"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.lineage import cut_lineage


def _to_minimum(links: DataFrame) -> DataFrame:
    """Link each node's neighbours, and the node, to the smallest of them all."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node
    of ``links`` (a, b) but the roots themselves.

    Alternating star contraction: neighbours above a node, then those below it,
    are linked to the smallest neighbour, until nothing changes. That takes a
    logarithmic number of steps, each two shuffles of at most the links. Nodes
    with very many links are split by adaptive skew joins.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = cut_lineage(links), None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        above = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        links = cut_lineage(_to_minimum(above))
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
