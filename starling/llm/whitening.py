"""Whitening of embeddings: each distinct vector is fitted and transformed once.

Equal vectors are grouped first. The covariance is a sum of centred matrix
products over the distinct vectors, weighted by one or by their number of copies;
only matrices of the vectors' dimension reach the driver. The whitened vectors
are then joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.hot_keys import join_by_frequency
from starling.operators.lineage import cut_lineage


def on_grid(vector: str, steps: int = 256) -> Column:
    """The vector's entries as whole numbers of ``steps`` to one, rounded down;
    null if the vector is null or has a null or non-finite entry."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")) & ~F.isnan(c))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dims)


def _sum_rows(vectors: DataFrame, column: str, dims: int, mean: np.ndarray | None = None) -> np.ndarray:
    """Weighted sum of the vectors or, given their mean, of their centred outer
    products. ``vectors`` has ``column`` and ``weight``. One matrix a partition is
    shuffled, a row at a time."""
    kind = "long" if mean is None and "bigint" in vectors.schema[column].dataType.simpleString() else "double"

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 if mean is None else dims, dims), np.int64 if kind == "long" else float)
        for batch in batches:
            x, weight = _matrix(batch.column(0), dims), batch.column(1).to_numpy()[:, None]
            if mean is None:
                total += (x * weight).sum(axis=0)
            else:
                total += ((x - mean) * weight).T @ (x - mean)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], ["i", "row"])

    def add(rows: pa.Table) -> pa.Table:
        total = _matrix(rows["row"].combine_chunks(), dims).sum(axis=0)
        return pa.table({"i": rows["i"][:1], "row": pa.array([total.tolist()])})

    schema = f"i int, row array<{kind}>"
    summed = vectors.select(column, "weight").mapInArrow(partial, schema).groupBy("i").applyInArrow(add, schema)
    return np.array([r["row"] for r in sorted(summed.collect())])


def whiten(rows: DataFrame, vector: str, components: int = 4, weights: str = "one") -> DataFrame:
    """Project integer vectors on the first principal components, each scaled to
    variance one.

    ``weights`` = 'one' fits every distinct vector once, 'copies' as often as it
    occurs. Adds to ``rows``, without ``vector``: n (total weight), deviation (the
    exact squared distance of n times the vector from the sum of all), whitened and
    explained (arrays by component, largest variance first) and identity_error (the
    largest absolute entry of the whitened vectors' covariance less the identity).

    Rows with a null vector are left out. Shorter vectors count as filled up with
    zeros. A component without variance has null whitened values and explains 0. An
    empty table gives an empty result; a deviation beyond 64 bits is an error.
    """
    if weights not in ("one", "copies"):
        raise ValueError("weights must be 'one' or 'copies'")
    rows = rows.where(F.col(vector).isNotNull())
    dims = rows.agg(F.max(F.size(vector))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size(vector))
    rows = rows.withColumn("_x", F.concat(vector, zeros)).drop(vector)
    distinct = cut_lineage(rows.groupBy("_x").agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "weight", F.lit(1).cast("long") if weights == "one" else F.col("copies")))
    n = distinct.agg(F.sum("weight")).first()[0] or 0
    sums = _sum_rows(distinct, "_x", dims)[0] if n else np.zeros(dims, np.int64)
    mean = sums / max(n, 1)
    covariance = _sum_rows(distinct, "_x", dims, mean) / n if n else np.zeros((dims, dims))
    variance, axes = np.linalg.eigh(covariance)
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    varies = variance > np.abs(variance).max(initial=0) * dims * np.finfo(float).eps
    scaled_axes = np.divide(axes, np.sqrt(np.where(varies, variance, 1)))
    explained = np.where(varies, variance, 0) / (np.trace(covariance) or 1)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0), dims)
            if np.square(n * x.astype(float) - sums).sum(axis=1).max(initial=0) > 2.0**62:
                raise OverflowError("a deviation does not fit 64 bits")
            deviation = np.square(n * x - sums).sum(axis=1)
            white = (x - mean) @ scaled_axes
            added = [pa.array(deviation), pa.array(white.tolist(), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "deviation", "white"])

    white = cut_lineage(distinct.mapInArrow(
        transform, "_x array<long>, copies long, weight long, deviation long, white array<double>"))
    error = None
    if n and varies.any():
        center = _sum_rows(white, "white", len(variance))[0] / n
        spread = (_sum_rows(white, "white", len(variance), center) / n)[np.ix_(varies, varies)]
        error = float(np.abs(spread - np.eye(len(spread))).max())
    null = F.lit(None).cast("double")
    values = F.array(*[F.col("white")[i] if ok else null for i, ok in enumerate(varies)]).cast("array<double>")
    result = white.select("_x", "copies", F.lit(n).cast("long").alias("n"), "deviation", values.alias("whitened"),
                          F.array(*map(F.lit, explained.tolist())).cast("array<double>").alias("explained"),
                          F.lit(error).cast("double").alias("identity_error"))
    return join_by_frequency(rows, result, ["_x"], "copies").drop("_x")
