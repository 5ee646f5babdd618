"""Benchmark decontamination: documents that contain a benchmark passage, up to
a number of edits.

By the q-gram lemma, k edits spoil at most k of a passage's disjoint q-grams.
Those that are left lie on nearby diagonals (position in the text less position
in the passage). So shared q-grams are counted in overlapping diagonal bands,
and only bands with enough of them are aligned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.batches import by_size

Q = 8
# Shorter passages have too few q-grams to allow for edits; they are found verbatim.
MIN_EDITED_BYTES = 40
# Benchmark text handled in one pass over the documents.
BLOCK_BYTES = 4_000_000
FILTER_BITS = 18
SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Letter case and kinds of white space don't count as edits.
PLAIN = bytes(32 if b in b"\t\n\r\x0b\x0c" else b + 32 if 65 <= b <= 90 else b for b in range(256))
COST = 1 << 32


class Passages:
    """The disjoint q-grams of a set of passages, searchable by value, and the
    short passages, searchable as they are."""

    def __init__(self, texts: list[bytes], edit_rate: float):
        self.texts = [np.frombuffer(t.strip().translate(PLAIN), np.uint8) for t in texts]
        self.length = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.where(self.length < MIN_EDITED_BYTES, 0, self.length * edit_rate).astype(np.int64)
        self.needed = np.maximum(1, self.length // Q - self.edits)
        self.band = int(self.edits.max(initial=0)) + 1
        grams = [np.frombuffer(t.tobytes(), "<u8", len(t) // Q) if len(t) >= MIN_EDITED_BYTES else np.zeros(0, "<u8")
                 for t in self.texts]
        self.short: dict[str, list[int]] = {}
        for item, t in enumerate(self.texts):
            if 0 < len(t) < MIN_EDITED_BYTES:
                self.short.setdefault(t.tobytes().decode("latin-1"), []).append(item)
        self.verbatim = ahocorasick.Automaton()
        for word in self.short:
            self.verbatim.add_word(word, word)
        self.verbatim.make_automaton()
        gram = np.concatenate(grams) if grams else np.zeros(0, "<u8")
        order = np.argsort(gram, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) * Q for g in grams] or [np.zeros(0, np.int64)])[order]
        self.gram, self.first, self.count = np.unique(gram[order], return_index=True, return_counts=True)
        self.present = np.zeros(1 << FILTER_BITS, bool)
        self.present[self.gram * SPREAD >> np.uint64(64 - FILTER_BITS)] = True

    def shared(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every q-gram that the text shares with a passage: position in the
        text, passage, and position in the passage."""
        at = []
        for shift in range(min(Q, max(0, len(text) - Q + 1))):
            gram = np.frombuffer(text, "<u8", (len(text) - shift) // Q, shift)
            at.append(np.flatnonzero(self.present[gram * SPREAD >> np.uint64(64 - FILTER_BITS)]) * Q + shift)
        at = np.concatenate(at or [np.zeros(0, np.int64)])
        window = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), Q)[at] if len(at) else np.zeros((0, Q), np.uint8)
        gram = np.ascontiguousarray(window).view("<u8").ravel()
        found = np.minimum(np.searchsorted(self.gram, gram), max(0, len(self.gram) - 1))
        real = self.gram[found] == gram
        at, found = at[real], found[real]
        count = self.count[found]
        entry = np.repeat(self.first[found] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(at, count), self.item[entry], self.place[entry]

    def candidates(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """(passage, first diagonal) of the bands with enough shared q-grams.

        Bands are twice as wide as the largest number of edits and overlap by
        half, so that one of them holds all diagonals of an alignment.
        """
        at, item, place = self.shared(text)
        band = (at - place + len(text)) // self.band
        width = (2 * len(text)) // self.band + 2
        cell = np.concatenate([item * width + band, item * width + band - 1])
        # A q-gram of the passage counts once in a band, however often the text repeats it.
        once = np.unique(cell * (int(self.length.max(initial=0)) // Q + 1) + np.tile(place, 2) // Q)
        cell, hits = np.unique(once // (int(self.length.max(initial=0)) // Q + 1), return_counts=True)
        item, band = np.divmod(cell, width)
        enough = hits >= self.needed[item]
        return item[enough], band[enough] * self.band - len(text)

    def align(self, text: np.ndarray, item: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, ...]:
        """Fewest edits between each passage and any part of the text that
        starts and ends within the band, with that part's start and end.

        All candidates are aligned at once, one passage character at a time.
        A cell holds edits * COST + start, so the minimum carries the start along.
        """
        width = 4 * self.band + 1
        low = diagonal - self.band
        step = np.arange(width) * COST
        start = low[:, None] + np.arange(width)
        outside = (start < 0) | (start > len(text))
        cells = np.where(outside, 1 << 60, np.maximum(start, 0))
        final = np.zeros_like(cells)
        rows = max(self.length[item], default=0)
        letters = np.zeros((len(item), rows), np.uint8)
        for k, i in enumerate(item):
            letters[k, :self.length[i]] = self.texts[i]
        for row in range(rows):
            at = start + row
            inside = (at >= 0) & (at < len(text))
            same = inside & (text[np.clip(at, 0, max(0, len(text) - 1))] == letters[:, row:row + 1])
            match = cells + np.where(same, 0, np.where(inside, COST, 1 << 60))
            match[:, :-1] = np.minimum(match[:, :-1], cells[:, 1:] + COST)
            cells = np.minimum.accumulate(match - step, axis=1) + step
            np.minimum(cells, 1 << 60, out=cells)
            done = self.length[item] == row + 1
            final[done] = cells[done]
        # Ends beyond the text are padding.
        ends = start + self.length[item][:, None]
        final[(ends < 0) | (ends > len(text))] = 1 << 60
        best = final.argmin(axis=1)
        value = final[np.arange(len(item)), best]
        return value // COST, value % COST, ends[np.arange(len(item)), best]

    def find_short(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """(passage, start, end, 0) of the short passages that stand in the text as
        whole words; of occurrences that overlap, the first."""
        found, done = [], dict.fromkeys(self.short, 0)
        for last, word in self.verbatim.iter(text.decode("latin-1")) if self.short else ():
            start, end = last + 1 - len(word), last + 1
            before = text[max(0, start - 4):start].decode("utf-8", "ignore")[-1:]
            after = text[end:end + 4].decode("utf-8", "ignore")[:1]
            if start >= done[word] and not before.isalnum() and not after.isalnum():
                done[word] = end
                found += [(item, start, end, 0) for item in self.short[word]]
        return found

    def find(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """(passage, start, end, edits) of every occurrence within its budget;
        of overlapping ones of a passage, that with the fewest edits."""
        plain = text.translate(PLAIN)
        item, diagonal = self.candidates(plain)
        found: list[tuple[int, int, int, int]] = []
        for part in range(0, len(item), 256):
            i = item[part:part + 256]
            edits, start, end = self.align(np.frombuffer(plain, np.uint8), i, diagonal[part:part + 256])
            found += [tuple(map(int, x)) for x in zip(i, start, end, edits) if x[3] <= self.edits[x[0]]]
        kept: list[tuple[int, int, int, int]] = []
        for one in sorted(found, key=lambda x: (x[0], x[3], x[1])):
            if not any(one[0] == k[0] and one[1] < k[2] and k[1] < one[2] for k in kept):
                kept.append(one)
        return kept + self.find_short(plain)


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1) -> DataFrame:
    """Benchmark passages in documents: doc_id, item_id, start, end, edits.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. A passage is
    found where the text equals all of it up to ``edit_rate`` edits per byte;
    letter case A-Z and the kind of white space don't matter. start and end are
    code points, the end exclusive. Passages under MIN_EDITED_BYTES are found only
    without edits and as whole words. Null and empty texts hold no passage; null and
    blank passages are not searched for. Equal passages under several item_ids are
    all reported.

    The documents are read once per BLOCK_BYTES of benchmark text and never
    shuffled.
    """
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, start long, end long, edits int"
    found = None
    for items in _blocks(benchmark):
        leaks = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
            _searcher(items, edit_rate), schema)
        found = leaks if found is None else found.unionAll(leaks)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, min_words: int = 4) -> DataFrame:
    """The documents, with all their columns, in which find_leaks finds nothing.

    Passages under MIN_EDITED_BYTES count if they have ``min_words`` words: an
    answer such as "yes" or "in 1914" stands in many texts that leak nothing."""
    telling = (F.octet_length(F.trim("text")) >= MIN_EDITED_BYTES) | (F.size(F.split(F.trim("text"), r"\s+")) >= min_words)
    for items in _blocks(benchmark.where(telling)):
        texts = items["text"].to_pylist()

        @F.pandas_udf("boolean")
        def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            passages = Passages(texts, edit_rate)
            for batch in batches:
                yield pd.Series([not (text and texts and passages.find(text)) for text in batch], dtype=bool)

        docs = docs.where(clean(F.col("text").cast("binary")))
    return docs


def _blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """The passages to search for, in tables of about BLOCK_BYTES of text."""
    passages = benchmark.select("item_id", F.trim(F.col("text").cast("string")).cast("binary").alias("text")).where(
        F.octet_length("text") > 0)
    total = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    for block in range(blocks):
        yield passages.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()


def _searcher(items: pa.Table, edit_rate: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(items["text"].to_pylist(), edit_rate)
        names = items["item_id"].combine_chunks()
        for batch in batches:
            for part in by_size(batch, 1):
                rows = []
                for row, text in enumerate(part.column(1).to_pylist()):
                    for item, start, end, edits in passages.find(text) if text and len(items) else ():
                        before = len(text[:start].decode("utf-8", "ignore"))
                        rows.append((row, item, before, before + len(text[start:end].decode("utf-8", "ignore")), edits))
                row, item, start, end, edits = zip(*rows) if rows else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int64())), names.take(pa.array(item, pa.int64())),
                     pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(edits, pa.int32())],
                    names=["doc_id", "item_id", "start", "end", "edits"])

    return search
