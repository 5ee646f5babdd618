"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, without
a ring table. When one more shard is appended, the only rows that move are
those the new shard takes, a 1/(n+1) share of each old one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.lineage import cut_lineage

# Rows are numbered within (shard, bucket) groups of about this many rows.
ROWS_PER_GROUP = 5_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each unsigned 64-bit key, by Lamping
    and Veach's jump consistent hash, for all keys at once."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while moving.size:
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        spread = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        jump = ((shard[moving] + 1) * (float(1 << 31) / spread)).astype(np.int64)
        moving, jump = moving[jump < shards], jump[jump < shards]
        shard[moving] = jump
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of ``key``, a column of any plain type. Equal keys share a
    shard, and all null keys do."""

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64).view(np.uint64), shards))

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, payload: str, shards: int) -> DataFrame:
    """Deal every row to a shard by its ``key`` and number the rows of each
    shard without gaps.

    Returns the key column and ``size`` (UTF-8 bytes of the payload plus 8),
    ``text_crc32`` (of the payload's UTF-8 bytes, unsigned), ``law`` (always
    'key'), ``shard``, ``slot`` (0, 1, ... within the shard) and ``grown_shard``
    (the shard if there were one more). A null payload has no bytes. Repeated
    keys are separate rows of the same shard. An empty table gives an empty
    result.

    A shard holds 1/``shards`` of the input, and a frequent key may hold more:
    too much for one task. Slots are therefore counted in two steps: rows within
    random (shard, bucket) groups of a few thousand, fixed by a checkpoint, plus
    the sizes of the shard's earlier buckets.
    """
    buckets = max(1, rows.count() // (shards * ROWS_PER_GROUP))
    text = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    dealt = cut_lineage(rows.select(
        F.col(key).alias("key"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), shards).alias("shard"),
        shard_of(F.col(key), shards + 1).alias("grown_shard"),
        F.floor(F.rand(0) * buckets).alias("bucket")))
    sizes = dealt.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "bucket").orderBy("key")
    return (dealt.withColumn("place", F.row_number().over(within) - 1)
            .join(starts, ["shard", "bucket"])
            .select(F.col("key").alias(key), "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("place")).cast("long").alias("slot"), "grown_shard"))
