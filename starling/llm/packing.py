"""Best-fit packing of documents into training sequences.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared document lengths). Pieces are placed longest first; of the
sequences that can take a piece under every capacity, the one is chosen whose
remaining room fits it best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.tokens import REMEMBERED_WORDS, TEXT_BYTES, token_pieces
from starling.operators.lineage import cut_lineage

# Pieces packed together in one task.
PIECES_PER_GROUP = 8_192


def best_fit(lengths: np.ndarray, max_tokens: int, max_documents: int, max_attention: float,
             choose: str = "residual", weights: tuple[float, float, float] = (1.0, 0.05, 0.05)
             ) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    Room and demand are vectors of (tokens, documents, attention), each a share
    of its capacity. ``choose`` = 'residual' takes the sequence whose weighted
    room left after placing is smallest, 'dot' the one whose room has the largest
    weighted dot product with the demand. A piece that alone exceeds a capacity
    is an error.
    """
    capacity = np.array([max_tokens, max_documents, max_attention], float)
    demands = np.stack([lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)]) / capacity[:, None]
    if len(lengths) and demands.max() > 1:
        raise ValueError("a piece is larger than a sequence")
    w = np.array(weights)[:, None]
    room = np.ones((3, len(lengths)))
    used = np.zeros(len(lengths), np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    live, opened = np.zeros(0, np.int64), 0
    shortest = demands[0].min(initial=1.0)
    for i in np.argsort(-lengths, kind="stable"):
        demand = demands[:, i:i + 1]
        left = room[:, live] - demand
        fits = np.flatnonzero((left >= -1e-12).all(axis=0))
        if fits.size:
            if choose == "dot":
                pick = fits[np.argmax((w * room[:, live[fits]] * demand).sum(axis=0))]
            else:
                pick = fits[np.argmin((w * np.square(left[:, fits])).sum(axis=0))]
            target = live[pick]
        else:
            target, opened = opened, opened + 1
            live = np.append(live, target)
        room[:, target] -= demand[:, 0]
        sequence[i], offset[i] = target, used[target]
        used[target] += lengths[i]
        if room[0, target] < shortest - 1e-12 or room[1, target] < 1 / max_documents - 1e-12:
            live = live[live != target]
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", folder: str | None = None,
                   max_tokens: int = 4096, max_documents: int = 4096, max_attention: float = 4096.0**2,
                   end_id: int = 1, choose: str = "residual", remembered_words: int = REMEMBERED_WORDS,
                   text_bytes: int = TEXT_BYTES, with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``max_tokens`` ids.

    Returns per piece: doc_id, piece (from 0), start (the document's ids before
    it), length, ids_crc32, sequence_id and offset (ids before it in its
    sequence). ``with_ids`` gives the ids themselves, little-endian unsigned 16-bit
    numbers, in place of their checksum. Only documents longer than a sequence are cut. Pieces are dealt
    at random to groups of PIECES_PER_GROUP that are packed on their own, so the
    waste is at most about one sequence a group. Repeated doc_ids are separate
    documents. An empty table gives an empty result.
    """
    width = 2 if with_ids else 4
    ids = token_pieces(docs, max_tokens, end_id, tokenizer, folder, width, remembered_words, text_bytes)
    content = F.col("ids") if with_ids else F.crc32("ids").alias("ids_crc32")
    pieces = cut_lineage(ids.select("doc_id", "piece", "start", (F.octet_length("ids") / width).cast("long").alias("length"),
                                    content, F.rand(0).alias("r")))
    groups = max(1, round(pieces.count() / PIECES_PER_GROUP))

    def pack(rows: pa.Table) -> pa.Table:
        sequence, offset = best_fit(rows["length"].to_numpy(), max_tokens, max_documents, max_attention, choose)
        first = rows["group"][0].as_py() << 32
        return (rows.drop_columns("group").append_column("sequence_id", pa.array(first + sequence))
                .append_column("offset", pa.array(offset)))

    schema = pieces.drop("r").schema.add("sequence_id", "long").add("offset", "long")
    return (pieces.withColumn("group", F.floor(F.col("r") * groups)).drop("r")
            .groupBy("group").applyInArrow(pack, schema))
