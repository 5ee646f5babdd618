"""Whitening compared with plain matrix algebra over the distinct vectors."""

import numpy as np
import pytest

from starling.llm.whitening import on_grid, whiten


def _white(spark, vectors, **options):
    rows = spark.createDataFrame([(i, v, 1.0, "x") for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<float>, whitened double, n string")
    return whiten(rows.select("vec_id", on_grid("embedding").alias("x")), "x", **options).collect()


@pytest.mark.parametrize("weights", ["one", "copies"])
def test_whitened_vectors_match_matrix_algebra(spark, weights):
    vectors = np.random.default_rng(1).normal(size=(60, 5)).astype(np.float32)
    copied = [*vectors.tolist(), *[vectors[0].tolist()] * 30, None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5]
    got = _white(spark, copied, weights=weights)
    assert sorted(r["vec_id"] for r in got) == list(range(90))
    x = np.floor(vectors.astype(float) * 256).astype(int)
    weight = np.ones(60, int)
    weight[0] = 31 if weights == "copies" else 1
    n, sums = weight.sum(), (x * weight[:, None]).sum(axis=0)
    centred = x - sums / n
    covariance = (centred * weight[:, None]).T @ centred / n
    variance, axes = np.linalg.eigh(covariance)
    for r in got:
        row = r["vec_id"] if r["vec_id"] < 60 else 0
        expected = (centred[row] @ axes / np.sqrt(variance))[::-1][:4]
        assert np.allclose(np.abs(r["whitened"]), np.abs(expected), atol=1e-9)
        assert r["n"] == n and r["deviation"] == ((n * x[row] - sums) ** 2).sum()
        assert np.allclose(r["explained"], (variance / variance.sum())[::-1][:4])
        assert r["identity_error"] < 1e-9


def test_vectors_without_variance_and_of_unequal_length(spark):
    assert _white(spark, []) == [] and _white(spark, [None]) == []
    alone = _white(spark, [[1.0, 2.0]] * 3)
    assert [r["whitened"] for r in alone] == [[None, None]] * 3 and alone[0]["identity_error"] is None
    short = _white(spark, [[1.0], [1.0, 2.0], []])
    assert len(short) == 3 and all(r["whitened"][1] is not None for r in short)


def test_a_deviation_beyond_64_bits_is_an_error(spark):
    rows = spark.createDataFrame([([10**12],), ([-10**12],)], "x array<long>")
    with pytest.raises(Exception, match="64 bits"):
        whiten(rows, "x").count()


def test_grid_rounds_down(spark):
    rows = spark.createDataFrame([([-0.001, 0.5, 1.0],)], "v array<double>")
    assert rows.select(on_grid("v").alias("x")).first()["x"] == [-1, 128, 256]
