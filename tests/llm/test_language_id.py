"""Language identification: sums over segmentations against enumeration, and
accuracy on invented words of made-up languages."""

import random
from math import exp

import numpy as np
from pyspark.sql import functions as F

from starling.llm import language_id
from starling.llm.language_id import PieceTrie, expected_pieces, predict_language, word_scores

PIECES = ["▁", "▁a", "a", "b", "ab", "aba", "ba", "bab"]
CHANCES = np.array([[0.3, 0.1], [0.1, 0.2], [0.1, 0.1], [0.1, 0.2], [0.1, 0.1], [0.1, 0.1], [0.1, 0.1], [0.1, 0.1],
                    [language_id.UNKNOWN] * 2])


def _segmentations(text):
    """All ways to cut the text into pieces or single characters, as piece numbers."""
    if not text:
        return [[]]
    ways = [[len(PIECES), *rest] for rest in _segmentations(text[1:])]
    for number, piece in enumerate(PIECES):
        if text.startswith(piece):
            ways += [[number, *rest] for rest in _segmentations(text[len(piece):])]
    return ways


def test_word_scores_sum_all_segmentations(monkeypatch):
    words = ["ababa", "b", "abxba", "aaaaaaa"]
    for long in (30, 3):
        monkeypatch.setattr(language_id, "LONG", long)
        scores = word_scores(words, PieceTrie(PIECES), CHANCES)
        for word, score in zip(words, scores):
            for language in (0, 1):
                total = sum(np.prod(CHANCES[way, language]) for way in _segmentations("▁" + word))
                assert np.isclose(exp(score[language]), total)


def test_expected_pieces_match_enumeration():
    words, columns, counts = ["ababa", "abxba"], np.array([0, 1]), np.array([2, 3])
    expected = np.zeros(CHANCES.shape)
    for word, language, count in zip(words, columns, counts):
        ways = _segmentations("▁" + word)
        chance = np.array([np.prod(CHANCES[way, language]) for way in ways])
        for way, share in zip(ways, chance / chance.sum()):
            np.add.at(expected, (way, language), count * share)
    assert np.allclose(expected_pieces(words, columns, counts, PieceTrie(PIECES), CHANCES), expected)


def _texts(syllables, draw, n):
    return [" ".join("".join(draw.choices(syllables, k=3)).title() for _ in range(25)) for _ in range(n)]


def test_held_out_texts_get_their_language(spark):
    draw = random.Random(2)
    rows = [(lang, text) for lang, syllables in (("xa", ["ka", "lo", "mi", "re"]), ("xb", ["sch", "en", "lo", "ung"]))
            for text in _texts(syllables, draw, 60)]
    odd = [None, "", "12 ² ½ !", "_", "кот", "lo" * 50_000]
    docs = spark.createDataFrame([(i, text, lang, "x") for i, (lang, text) in enumerate(rows + [(None, t) for t in odd])],
                                 "doc_id long, text string, lang string, score string")
    got = {r["doc_id"]: r for r in predict_language(docs, F.col("doc_id") % 3 != 1).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i]["lang_pred"] == lang and 0.5 < got[i]["score"] <= 1 for i, (lang, _) in enumerate(rows))
    assert [got[len(rows) + i]["lang_pred"] == "und" for i in range(len(odd))] == [True, True, True, True, False, False]
    nothing = predict_language(docs, F.lit(False))
    assert {(r["lang_pred"], r["score"]) for r in nothing.collect()} == {("und", 0.0)}
    assert predict_language(docs.limit(0), F.lit(True)).count() == 0
