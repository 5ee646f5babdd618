"""Quality rules: text statistics and a decision list learned from labels.

Sequential covering learns one rule at a time: a conjunction of thresholds is
grown on part of the labelled rows, pruned on the rest, and the rows it covers
are set aside. The rules become one ordered Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.lineage import cut_lineage

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
UPPER_CASE = bytes(range(65, 91))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")
# What rules may test; each is defined for every text.
MEASURES = {
    "n_words": lambda c: c["n_words"] * 1.0,
    "mean_word_chars": lambda c: c["word_chars"] / (c["n_words"] + 1.0),
    "symbol_share": lambda c: c["n_symbols"] / (c["word_chars"] + 1.0),
    "upper_share": lambda c: c["n_upper"] / (c["word_chars"] + 1.0),
    "dup_line_share": lambda c: c["n_dup_lines"] / (c["n_lines"] + 1.0),
    "repeat_share": lambda c: c["n_repeat_words"] / (c["n_words"] + 1.0),
}


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    if len(words) <= width:
        return 0
    ids: dict[bytes, int] = {}
    word = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    if len(ids) == len(words):
        return 0
    count = len(words) - width + 1
    window = word[:count]
    for k in range(1, width):
        window = np.unique(window * len(words) + word[k:k + count], return_inverse=True)[1]
    repeated = np.bincount(window)[window] > 1
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k:k + count] |= repeated
    return int(covered.sum())


def text_statistics(text: bytes) -> tuple[int, ...]:
    """The STATISTICS of a UTF-8 text. Words are runs of anything but ASCII
    white space; only lines with a word count as lines."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return (len(words), len(b"".join(words).decode("utf-8")), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_window_words(words), len(lines),
            len(text) - len(text.translate(None, UPPER_CASE)))


def statistics_of(text: Column) -> Column:
    """Struct of a text's STATISTICS; a null text has none of anything."""

    @F.pandas_udf(", ".join(f"{s} long" for s in STATISTICS))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_statistics(t or b"") for t in texts], columns=list(STATISTICS), dtype="int64")

    return measure(text.cast("binary"))


@dataclass(frozen=True)
class Condition:
    measure: str
    at_least: bool
    threshold: float

    def holds(self, values: dict) -> np.ndarray | Column:
        value = values[self.measure]
        return value >= self.threshold if self.at_least else value < self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    mask = np.ones(n, bool)
    for condition in rule:
        mask &= condition.holds(values)
    return mask


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, max_conditions: int) -> Rule:
    """Add the condition with the highest information gain until the rule
    covers bad rows only or nothing improves."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < max_conditions and bad[inside].any() and not bad[inside].all():
        p0, n0 = bad[inside].sum(), inside.sum()
        best = (1e-9, None)
        for name, column in values.items():
            for cut in np.unique(np.quantile(column[inside], np.linspace(0.01, 0.99, 99))):
                for at_least in (True, False):
                    hit = inside & ((column >= cut) if at_least else (column < cut))
                    p1, n1 = bad[hit].sum(), hit.sum()
                    if p1 and n1 < n0:
                        gain = p1 * (np.log2(p1 / n1) - np.log2(p0 / n0))
                        if gain > best[0]:
                            best = (gain, Condition(name, at_least, float(cut)))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(values)
    return rule


def _worth(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> float:
    hit = _covered(rule, values, len(bad))
    return (bad[hit].sum() - (~bad[hit]).sum()) / max(1, hit.sum())


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12, max_conditions: int = 3,
                min_precision: float = 0.9, min_rows: int = 5) -> list[Rule]:
    """Ordered rules that mark bad rows. A third of the rows prunes the rules
    grown on the others. Learning ends at the first rule that is right on less
    than ``min_precision`` of the rows it covers, or covers under ``min_rows``."""
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    prune_part = np.arange(len(bad)) % 3 == 2
    while len(rules) < max_rules and bad[left].any():
        grow, prune = left & ~prune_part, left & prune_part
        pick = lambda mask: ({k: v[mask] for k, v in values.items()}, bad[mask])
        rule = _grow(*pick(grow), max_conditions)
        while len(rule) > 1 and _worth(rule[:-1], *pick(prune)) >= _worth(rule, *pick(prune)):
            rule = rule[:-1]
        hit = left & _covered(rule, values, len(bad))
        if not rule or hit.sum() < min_rows or bad[hit].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def passes(rules: list[Rule], columns: dict[str, Column]) -> Column:
    """The decision list as a Spark expression: false at the first rule that
    holds, true if none does."""
    measures = {name: of(columns) for name, of in MEASURES.items()}
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        holds = reduce(and_, (condition.holds(measures) for condition in rule))
        verdict = verdict.when(holds, F.lit(False))
    return verdict.otherwise(F.lit(True))


def judge_quality(docs: DataFrame, labels: DataFrame, max_labelled_rows: int = 30_000) -> DataFrame:
    """Statistics and a verdict for every document.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (0 or 1;
    other rows are ignored). The rules are learned from at most
    ``max_labelled_rows`` labelled documents, those with the lowest hash of
    doc_id, as far as they are not base_failed. Returns doc_id, the STATISTICS, base_failed (under 50 words, or more
    than half of the words in repeated three-word windows) and kept (neither
    base_failed nor marked by a rule). Without labels there are no rules.
    """
    measured = docs.select("doc_id", statistics_of(F.col("text")).alias("s")).select("doc_id", "s.*")
    measured = cut_lineage(measured)
    marked = (labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled_rows))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    sample = (measured.where(~base_failed).join(F.broadcast(marked), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", *STATISTICS)
              .limit(max_labelled_rows).toPandas())
    values = {name: of({s: sample[s].to_numpy(float) for s in STATISTICS}) for name, of in MEASURES.items()}
    rules = learn_rules(values, sample["quality"].to_numpy() == 0)
    return (measured.withColumn("base_failed", base_failed)
            .withColumn("kept", ~base_failed & passes(rules, {s: F.col(s) for s in STATISTICS})))
