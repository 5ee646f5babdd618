"""Language of texts by word-piece probabilities, summed over all segmentations.

The vocabulary is that of a public tokenizer. Each language has a probability for
every piece. A word's probability is the sum over all ways to cut it into pieces,
found by the forward algorithm; a text's is the product over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starling.llm.batches import by_size
from starling.llm.tokens import read_tokenizer_file
from starling.operators.lineage import cut_lineage

# Runs of letters; other numerals that the pattern lets through are sorted out later.
WORD = re.compile(r"[^\W\d_]+")
WORD_START = "▁"
UNKNOWN_LANGUAGE = "und"
# Chance of a character that is no piece of its own.
UNKNOWN = 1e-7
LEARNING_TASKS = 32
# Distinct words whose probabilities a task keeps.
REMEMBERED_WORDS = 300_000
# Longer words don't teach, and their probabilities can be too small for a double.
LONG = 30


def read_pieces(tokenizer: str = "piece_bpe_32k.model", folder: str | None = None) -> list[str]:
    """The tokenizer's pieces of lower-case text."""
    model = SentencePieceProcessor(model_proto=read_tokenizer_file(tokenizer, folder))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [p for p in pieces if p == p.lower() and p.strip(WORD_START).isalpha()]


class PieceTrie:
    """Steps from the beginnings of pieces, by node and next character, to longer ones."""

    def __init__(self, pieces: list[str]):
        nodes = {"": 0}
        for piece in pieces:
            for k in range(1, len(piece) + 1):
                nodes.setdefault(piece[:k], len(nodes))
        steps = sorted((nodes[text[:-1]] << 21 | ord(text[-1]), node) for text, node in nodes.items() if text)
        self._steps, self._next = np.array(steps, np.int64).reshape(-1, 2).T.copy()
        self.piece = np.full(len(nodes), -1)
        self.piece[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def find(self, text: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Places and numbers of all pieces in the characters ``text``, by length."""
        place, node, length = np.arange(len(text)), np.zeros(len(text), np.int64), 0
        while len(place) and len(self._steps):
            inside = place + length < len(text)
            place, node = place[inside], node[inside]
            step = node << 21 | text[place + length]
            at = np.minimum(np.searchsorted(self._steps, step), len(self._steps) - 1)
            known = self._steps[at] == step
            place, node, length = place[known], self._next[at[known]], length + 1
            whole = self.piece[node] >= 0
            yield length, place[whole], self.piece[node[whole]]


class Lattice:
    """All ways to cut some words into pieces, as edges between places in the words.

    Edges are grouped by where they start and how long they are, and the groups
    ordered so that a place's sum is complete before edges leave it. A group's edges
    belong to different words, so each group is one array operation. Any character
    may also stand for itself, as piece number ``len(pieces)``.
    """

    def __init__(self, words: list[str], trie: PieceTrie, unknown: int):
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.first = np.cumsum(sizes + 1) - sizes - 1
        self.last = self.first + sizes
        # Words lie one after the other, each followed by a character of no piece.
        text = np.frombuffer("".join(f"{word}\0" for word in words).encode("utf-32-le"), np.uint32).astype(np.int64)
        singles = np.delete(np.arange(len(text)), self.last)
        found = [(0, singles, np.full(len(singles), unknown)), *trie.find(text)]
        steps = np.concatenate([np.full(len(place), length) for length, place, _ in found])
        source, piece = (np.concatenate([edges[i] for edges in found]) for i in (1, 2))
        self.word = np.repeat(np.arange(len(words)), sizes + 1)[source]
        start = source - self.first[self.word]
        order = np.argsort(start * (steps.max() + 1) + steps, kind="stable")
        self.source, self.piece, self.word = source[order], piece[order], self.word[order]
        self.target = self.source + np.maximum(steps[order], 1)
        changes = np.flatnonzero(np.diff(start[order]) | np.diff(steps[order])) + 1
        self.groups = list(zip([0, *changes], [*changes, len(order)]))

    def sums(self, chances: Callable[[int, int], np.ndarray], languages: int, logs: bool = False, backward: bool = False
             ) -> np.ndarray:
        """Summed probability of all paths from a word's start to each place, or from
        there to its end. ``chances`` gives the edges' probabilities. With ``logs`` all
        are logarithms, for words so long that their probability would become 0."""
        add, times = (np.logaddexp, np.add) if logs else (np.add, np.multiply)
        come, go = (self.target, self.source) if backward else (self.source, self.target)
        total = np.full((self.last[-1] + 1, languages), -np.inf if logs else 0.0)
        total[self.last if backward else self.first] = 0 if logs else 1
        for a, b in reversed(self.groups) if backward else self.groups:
            total[go[a:b]] = add(total[go[a:b]], times(total[come[a:b]], chances(a, b)))
        return total


def _in_parts(words: list[str], size: int = 200_000) -> Iterator[list[str]]:
    """The words in lists of about ``size`` characters."""
    part, chars = [], 0
    for word in words:
        part.append(word)
        chars += len(word) + 1
        if chars > size:
            yield part
            part, chars = [], 0
    if part:
        yield part


def word_scores(words: list[str], trie: PieceTrie, chances: np.ndarray) -> np.ndarray:
    """Logarithm of each word's probability (word, language), given the pieces'
    probabilities."""
    scores, log_chances = np.zeros((len(words), chances.shape[1])), np.log(chances)
    long = np.fromiter(map(len, words), np.int64, len(words)) > LONG
    for logs, of_size in ((False, np.flatnonzero(~long)), (True, np.flatnonzero(long))):
        done = 0
        for part in _in_parts([WORD_START + words[i] for i in of_size]):
            lattice, table = Lattice(part, trie, len(chances) - 1), log_chances if logs else chances
            total = lattice.sums(lambda a, b: table[lattice.piece[a:b]], chances.shape[1], logs)[lattice.last]
            scores[of_size[done:done + len(part)]] = total if logs else np.log(total)
            done += len(part)
    return scores


def expected_pieces(words: list[str], columns: np.ndarray, counts: np.ndarray, trie: PieceTrie,
                    chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected (piece, language) when each of the words, none
    of them long, is seen ``counts`` times in the language ``columns`` names."""
    lattice = Lattice([WORD_START + word for word in words], trie, len(chances) - 1)
    edges = chances[lattice.piece, columns[lattice.word]][:, None]
    ahead = lattice.sums(lambda a, b: edges[a:b], 1)
    behind = lattice.sums(lambda a, b: edges[a:b], 1, backward=True)
    share = (ahead[lattice.source] * edges * behind[lattice.target] / ahead[lattice.last][lattice.word])[:, 0]
    total = np.zeros(chances.shape)
    np.add.at(total, (lattice.piece, columns[lattice.word]), share * counts[lattice.word])
    return total


def _words(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts.update((lang, word) for word in _words(text) if len(word) <= LONG)
        lang, word = zip(*counts) if counts else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(word, pa.string()),
                                          pa.array(counts.values(), pa.int64())], names=["lang", "word", "n"])


def learn_chances(texts: DataFrame, pieces: list[str], texts_per_language: int = 500, steps: int = 3
                  ) -> tuple[list[str], np.ndarray]:
    """The languages in order and each piece's chance in them (piece, language); the
    last row is for characters that are no piece.

    About ``texts_per_language`` texts of each language are drawn from ``texts``
    (lang, text). Chances start equal and take ``steps`` steps of expectation
    maximisation over the counts of their distinct words.
    """
    texts = texts.where("lang is not null and text is not null")
    shares = texts.groupBy("lang").agg((F.lit(float(texts_per_language)) / F.count(F.lit(1))).alias("share"))
    drawn = texts.join(F.broadcast(shares), "lang").where(F.rand(7) < F.col("share")).select("lang", "text")
    words = drawn.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = cut_lineage(words.repartition(LEARNING_TASKS, "word"))
    languages = [r["lang"] for r in words.select("lang").distinct().sort("lang").collect()]
    chances, trie = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces)), PieceTrie(pieces)
    chances[-1] = UNKNOWN

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(chances.shape)
        for batch in batches:
            columns = np.array([languages.index(lang) for lang in batch.column(0).to_pylist()])
            total += expected_pieces(batch.column(1).to_pylist(), columns, batch.column(2).to_numpy(), trie, chances)
        piece, column = np.nonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(column), pa.array(total[piece, column])],
                                         names=["piece", "language", "expected"])

    for _ in range(steps if languages else 0):
        found = (words.mapInArrow(expect, "piece long, language long, expected double")
                 .groupBy("piece", "language").agg(F.sum("expected").alias("expected")).toPandas())
        counts = np.full((len(pieces), len(languages)), 0.01)
        counts[found["piece"], found["language"]] += found["expected"]
        chances[:-1] = counts / counts.sum(axis=0)
    return languages, chances


def predict_language(docs: DataFrame, learn_from: Column, tokenizer: str = "piece_bpe_32k.model", folder: str | None = None,
                     texts_per_language: int = 500) -> DataFrame:
    """Language of every whole text of ``docs`` (doc_id, text, lang), learned from
    the rows where ``learn_from`` holds and lang is not null.

    Returns doc_id, lang_pred and score, its probability when all languages are
    equally likely beforehand; on a tie the first in order. Texts without a letter,
    null ones included, get 'und' and 0, as do all when nothing could be learned.
    """
    pieces = read_pieces(tokenizer, folder)
    languages, chances = learn_chances(docs.where(learn_from).select("lang", "text"), pieces, texts_per_language)
    key = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PieceTrie(pieces)
        # Row 0 stands for what has no letter.
        known, scores = {}, np.zeros((1, len(languages)))
        for batch in batches:
            for part in by_size(batch, 1):
                split = [_words(t.decode("utf-8") if t else None) for t in part.column(1).to_pylist()]
                new = set().union(*split)
                if len(known) + len(new.difference(known)) > REMEMBERED_WORDS:
                    known, scores = {}, scores[:1]
                new = sorted(new.difference(known))
                letters = [w for w in new if any(map(str.isalpha, w))]
                known.update(dict.fromkeys(new, 0) | {w: len(scores) + i for i, w in enumerate(letters)})
                scores = np.concatenate([scores, word_scores(letters, trie, chances)])
                predicted, sure = [], []
                for words in split:
                    rows = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                    if languages and rows.any():
                        total = scores[rows].sum(axis=0)
                        best = int(total.argmax())
                        predicted.append(languages[best])
                        sure.append(float(1 / np.exp(total - total[best]).sum()))
                    else:
                        predicted.append(UNKNOWN_LANGUAGE)
                        sure.append(0.0)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(predicted, pa.string()), pa.array(sure, pa.float64())],
                                                 names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        predict, f"doc_id {key}, lang_pred string, score double")
