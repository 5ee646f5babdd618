"""Quality classifier: logistic regression on hashed word n-grams, trained by
follow-the-regularised-leader updates and scored as a sparse dot product."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT_BITS = 18
# Runs of letters and digits (and any non-ASCII characters), and runs of punctuation.
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[!-/:-@\[-`{-~]+")
BIGRAM = np.uint64(0x9E3779B97F4A7C15)
REPETITION = np.uint64(0x5851F42D4C957F2D)


def hashed_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct weight positions of a text's words and word pairs, and their
    counts scaled to length 1. All pairs of equal words are one feature, so
    that stuttering texts are alike whatever word they repeat."""
    tokens = TOKEN.findall(text)
    words = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    pairs = np.where(words[1:] == words[:-1], REPETITION, words[:-1] * BIGRAM + words[1:] + np.uint64(1))
    mixed = np.concatenate([words, pairs]) * BIGRAM
    position, count = np.unique(mixed >> np.uint64(64 - WEIGHT_BITS), return_counts=True)
    return position.astype(np.int64), count / max(1.0, np.sqrt(np.square(count, dtype=float).sum()))


def probability(margin: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(margin, -35.0, 35.0))))


class FollowTheLeader:
    """Per-coordinate FTRL-proximal state; the last position is the bias."""

    def __init__(self, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((1 << WEIGHT_BITS) + 1)
        self.n = np.zeros((1 << WEIGHT_BITS) + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, position: np.ndarray, value: np.ndarray, label: int) -> None:
        at, x = np.append(position, 1 << WEIGHT_BITS), np.append(value, 1.0)
        w = self.weights(at)
        gradient = (probability(w @ x) - label) * x
        grown = self.n[at] + gradient**2
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] = grown


def train(examples: DataFrame, rows_per_part: int = 3_000, passes: int = 5) -> np.ndarray:
    """Weights learned from columns ``text`` (binary) and ``label`` (0 or 1).

    The examples are dealt to parts of about ``rows_per_part``. Each part trains
    a model of its own, several times over its rows in a fixed order, and the
    models are averaged. No examples: all weights are 0 and every score is 0.5.
    """
    parts = max(1, round(examples.count() / rows_per_part))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("order", kind="stable")
        seen = [(*hashed_ngrams(text), label) for text, label in zip(rows["text"], rows["label"])]
        model = FollowTheLeader()
        for _ in range(passes):
            for position, value, label in seen:
                model.learn(position, value, label)
        return pd.DataFrame({"weights": [model.weights(slice(None)).astype("<f4").tobytes()]})

    keyed = examples.select("text", "label", F.xxhash64("text", "label").alias("order"))
    fitted = keyed.groupBy(F.pmod("order", F.lit(parts)).alias("part")).applyInPandas(fit, "weights binary").collect()
    if not fitted:
        return np.zeros((1 << WEIGHT_BITS) + 1, "<f4")
    return np.mean([np.frombuffer(row["weights"], "<f4") for row in fitted], axis=0).astype("<f4")


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is good; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = np.empty(len(texts))
            for i, text in enumerate(texts):
                position, value = hashed_ngrams(text or b"")
                out[i] = probability(float(weights[position] @ value) + float(weights[-1]))
            yield pd.Series(out)

    return score(text.cast("binary"))


def learning_rows(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, folds: int = 3,
                  held_out: int = 1) -> DataFrame:
    """Labelled texts to learn from: at most ``max_rows``, those with the lowest
    hash of doc_id among labelled documents outside the held-out fold. Rows whose
    quality is neither 0 nor 1 are not labels."""
    marked = (labels.where(F.col("quality").isin(0, 1) & (fold_of(F.col("doc_id"), folds) != held_out))
              .select("doc_id", F.col("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    return (docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
            .join(F.broadcast(marked), "doc_id").select("text", "label"))


def fold_of(key: Column, folds: int) -> Column:
    """Fold of a row: CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def good_documents(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> DataFrame:
    """The documents, with all their columns, that score 0.5 or more."""
    weights = train(learning_rows(docs, labels, max_rows))
    return docs.where(quality_score(F.col("text"), weights) >= 0.5)


def score_documents(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> DataFrame:
    """Quality of every document by a model that has not seen the held-out third.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality. Returns doc_id,
    held_out (never learned from), score (0 to 1, higher is better) and
    predicted (1 from 0.5 on). A null doc_id is in no fold and not held out.
    """
    weights = train(learning_rows(docs, labels, max_rows))
    score = quality_score(F.col("text"), weights)
    return (docs.select("doc_id", F.coalesce(fold_of(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"),
                        score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
