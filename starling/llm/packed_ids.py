"""Packed token-id matrices for training.

Documents are cut into pieces no longer than a sequence, packed
best-fit-decreasing, and written as one row per sequence: the padded ids, the
cumulative segment lengths and the positions, which restart at every segment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.tokens import token_pieces

# Text bytes packed together in one task.
BYTES_PER_GROUP = 8_000_000
SEQUENCE = ("sequence_id long, doc_ids array<{key}>, pieces array<int>, cu_seqlens array<int>, n_tokens int, "
            "input_ids binary, position_ids binary")


class RoomTree:
    """Segment tree over sequences that finds, among those opened, the one with
    the least room that still takes a piece.

    Leaf r counts the open sequences with r free places; an inner node counts
    its leaves' sequences. The best fit for a length is the first non-empty leaf
    from that length on.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, sequence: int, room: int) -> None:
        self._open[room].append(sequence)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the best-fitting sequence and its room."""
        node = length + self._leaves
        while not self._count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return self._open[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """The pieces of each sequence, as positions in ``lengths``."""
    tree, sequences = RoomTree(capacity), []
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found = len(sequences), capacity
            sequences.append([])
        sequences[found[0]].append(int(i))
        if found[1] > length:
            tree.put(found[0], found[1] - length)
    return sequences


def pack_token_ids(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", folder: str | None = None,
                   max_tokens: int = 4096, end_id: int = 1, pad_id: int = 0) -> DataFrame:
    """One row per packed sequence.

    Columns: sequence_id; doc_ids and pieces, the document and piece number of
    each segment; cu_seqlens, from 0 to n_tokens, the segments' bounds;
    input_ids, ``max_tokens`` little-endian unsigned 16-bit ids, padded with
    ``pad_id``; position_ids, likewise, 0 at each segment's start and in the
    padding. Joining a document's pieces in order gives all of its ids and then
    ``end_id``. A null text has the end id alone; an empty table has no
    sequences. The tokenizer's ids must fit 16 bits.

    Ids are made where the text is read, and shuffled once, in random groups of
    about BYTES_PER_GROUP of text.
    """
    if max_tokens > 1 << 16:
        raise ValueError("positions must fit 16 bits")
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0] or 0
    groups = max(1, round(total / BYTES_PER_GROUP))
    schema = SEQUENCE.format(key=docs.schema["doc_id"].dataType.simpleString())
    names = [column.split()[0] for column in schema.split(", ")]

    def assemble(rows: pa.Table) -> pa.Table:
        ids = [np.frombuffer(x, "<u2") for x in rows["ids"].to_pylist()]
        documents, pieces = rows["doc_id"].to_pylist(), rows["piece"].to_pylist()
        first, packed = rows["group"][0].as_py() << 32, []
        for number, members in enumerate(best_fit_decreasing(np.array([len(x) for x in ids]), max_tokens)):
            bounds = np.cumsum([0, *(len(ids[i]) for i in members)])
            matrix_row = np.full(max_tokens, pad_id, "<u2")
            matrix_row[:bounds[-1]] = np.concatenate([ids[i] for i in members])
            positions = np.zeros(max_tokens, "<u2")
            for start, end in zip(bounds, bounds[1:]):
                positions[start:end] = np.arange(end - start)
            packed.append((first + number, [documents[i] for i in members], [pieces[i] for i in members],
                           bounds.tolist(), int(bounds[-1]), matrix_row.tobytes(), positions.tobytes()))
        types = [pa.int64(), pa.list_(rows.schema.field("doc_id").type), pa.list_(pa.int32()), pa.list_(pa.int32()),
                 pa.int32(), pa.binary(), pa.binary()]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*packed), types)], names=names)

    return (token_pieces(docs, max_tokens, end_id, tokenizer, folder, id_bytes=2)
            .withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids"), F.lit(groups))).drop("start")
            .groupBy("group").applyInArrow(assemble, schema))


def write_packed(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet, one packed matrix row per record."""
    sequences.write.parquet(path)
