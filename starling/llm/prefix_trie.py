"""Prefix trie of conversations: what conversations share from their first turn on.

A node is a distinct sequence of first turns. The trie is walked by its Euler
tour, one arc into and one out of each node. The tour is a linked list over all
nodes, ranked on the cluster; what a subtree holds is then the difference of two
running totals, at the arcs out of and into its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.hot_keys import join_by_frequency, number_within
from starling.llm.linked_lists import rank_list, running
from starling.operators.lineage import cut_lineage
from starling.operators.sequence import neighbor_within_key

NODE = ["depth", "x", "y"]
# Conversations of one node that are written into one string: ids with equal bits above these.
ID_BITS = 16


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each conversation's prefixes: depth, a 128-bit hash (x, y) of the turns with
    their places, that of the prefix one shorter, and the last text's length.

    Hashes of single turns are combined by exclusive or, so long conversations can
    be cut. Turns with equal numbers follow by role and text.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.select("conv_id", "turn", role.alias("role"), F.substring(text, 1, 64).alias("start"),
                          F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                          F.length(text).cast("long").alias("chars"))
    placed = number_within(hashed, "conv_id", ["turn", "role", "start", "digest"], "depth").withColumn("depth", F.col("depth") + 1)
    placed = placed.select("conv_id", "depth", "chars", F.xxhash64("depth", "digest").alias("own_x"),
                           F.xxhash64(F.lit(1), "depth", "digest").alias("own_y"))
    sums = running(placed.withColumns({"x": F.col("own_x"), "y": F.col("own_y")}), ["conv_id"], "depth", ["x", "y"],
                   F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    return sums.select("conv_id", *NODE, F.col("x").bitwiseXOR(F.col("own_x")).alias("parent_x"),
                       F.col("y").bitwiseXOR(F.col("own_y")).alias("parent_y"), "chars")


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its strings of ids, which come one after the other."""
    node, digest, done = None, None, []
    for batch in batches:
        for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if key != node:
                if digest:
                    done.append([*node, digest.hexdigest()])
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if len(done) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*NODE, "ends_sha256"])
            done = []
    if digest:
        done.append([*node, digest.hexdigest()])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*NODE, "ends_sha256"])


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the sorted, comma-joined ids of conversations that end there."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = ends.groupBy(*NODE, F.shiftright("conv_id", ID_BITS).alias("block")).agg(ids.alias("ids"))
    return (blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids")
            .mapInArrow(_hash_ids, "depth long, x long, y long, ends_sha256 string"))


def _nodes(prefixes: DataFrame, ids: DataFrame) -> DataFrame:
    """All nodes with their smallest conversation, members and children."""
    zero = F.lit(0).cast("long")
    members = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")]
    root = (ids.agg(*members).where("n_convs > 0")
            .select(zero.alias("depth"), zero.alias("x"), zero.alias("y"), "conv_id", "n_convs",
                    zero.alias("parent_x"), zero.alias("parent_y"), zero.alias("chars")))
    nodes = root.unionByName(prefixes.groupBy(*NODE).agg(
        *members, *[F.min(c).alias(c) for c in ("parent_x", "parent_y", "chars")]))
    nodes = cut_lineage(nodes)
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_x").alias("x"), F.col("parent_y").alias("y")).agg(
        F.count(F.lit(1)).alias("n_children"), F.min("conv_id").alias("first_child"))
    return nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))


def _with_relatives(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id and next_sibling, the sibling with the next larger conv_id."""
    parents = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("x").alias("parent_x"), F.col("y").alias("parent_y"),
        F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_rows"))
    below = join_by_frequency(nodes.where("depth > 0"), parents, ["depth", "parent_x", "parent_y"], "_rows")
    all_nodes = below.unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    siblings = all_nodes.withColumn("_parent", F.struct("depth", "parent_conv_id"))
    return (neighbor_within_key(siblings, "_parent", ["conv_id"], ["conv_id"], "_next", "next")
            .withColumn("next_sibling", F.col("_next.conv_id")).drop("_parent", "_next"))


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """n_leaves and saved_tokens of every node's subtree, by (conv_id, depth).

    Arc 2 * depth leads into the node, arc 2 * depth + 1 out of it.
    """
    into, out = 2 * F.col("depth"), 2 * F.col("depth") + 1
    child, sibling = F.col("first_child"), F.col("next_sibling")
    links = nodes.select(F.col("conv_id").alias("a"), F.explode(F.array(
        F.struct(into.alias("b"), F.coalesce(child, "conv_id").alias("next_a"),
                 F.when(child.isNull(), out).otherwise(into + 2).alias("next_b")),
        F.struct(out.alias("b"), F.coalesce(sibling, "parent_conv_id").alias("next_a"),
                 F.when(sibling.isNotNull(), into).when(F.col("depth") > 0, out - 2).alias("next_b")))).alias("arc")
    ).select("a", "arc.*")
    own = nodes.select(F.col("conv_id").alias("a"), into.alias("b"), (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    zero = F.lit(0).cast("long")
    arcs = rank_list(links).join(own, ["a", "b"], "left").select(
        F.lit(0).alias("tour"), "a", "b", "position", F.coalesce("leaves", zero).alias("leaves"), F.coalesce("saved", zero).alias("saved"))
    totals = running(arcs.withColumns({"own_leaves": F.col("leaves"), "own_saved": F.col("saved")}), ["tour"], "position",
                     ["leaves", "saved"])

    def within(column: str) -> Column:
        return F.sum(F.when(F.col("b") % 2 == 1, F.col(column)).otherwise(F.col(f"own_{column}") - F.col(column)))

    return totals.groupBy(F.col("a").alias("conv_id"), F.floor(F.col("b") / 2).alias("depth")).agg(
        within("leaves").alias("n_leaves"), within("saved").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``turns``
    (conv_id, turn, role, text).

    Columns: conv_id (the smallest that starts so), depth (0 for the root, of which
    all are members), parent_conv_id (null for the root), n_convs, n_children,
    n_leaves (childless nodes in the subtree), saved_tokens (characters that the
    subtree's shared turns save when each is kept once) and ends_sha256 (over the
    ids of conversations that end at the node).

    ``conversations`` (conv_id) adds conversations without turns, which end at the
    root. Turns follow by number, nulls first. A null role or text counts as empty;
    rows with a null conv_id are left out. Without conversations there is no node.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where(F.col("conv_id").isNotNull())
    prefixes = cut_lineage(_prefixes(turns))
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.unionAll(conversations.select("conv_id").where(F.col("conv_id").isNotNull()))
    ids = ids.distinct()
    nodes = cut_lineage(_with_relatives(_nodes(prefixes, ids)))
    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct("x", "y"), "depth").alias("end"), F.max("depth").alias("depth"))
    zero = F.lit(0).cast("long")
    ends = ids.join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("depth", zero).alias("depth"), F.coalesce("end.x", zero).alias("x"), F.coalesce("end.y", zero).alias("y"))
    return (nodes.join(_subtree_totals(nodes), ["conv_id", "depth"]).join(_end_digests(ends), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
