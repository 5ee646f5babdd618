"""Customer segments: k-means over tenure and spending, each scaled alike."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.lineage import cut_lineage
from starling.operators.spread import spread_rows
from starling.schema import NUMERIC_FEATURES

# Above so many different customers, starting centres are compared on cells of alike
# customers, this wide in standard deviations, unless that leaves too few cells.
MANY_POINTS = 200_000
CELL_WIDTH = 0.05
FEWEST_CELLS = 5_000


def _distance(centre) -> Column:
    return F.sqrt(sum(((F.col("point")[i] - float(x)) ** 2 for i, x in enumerate(centre)), F.lit(0.0)))


def _nearest(centres) -> Column:
    return F.array_min(F.array(*[F.struct(_distance(centre).alias("distance"), F.lit(i).alias("i"))
                                 for i, centre in enumerate(centres)]))["i"]


def _weighted_means(size: int) -> list[Column]:
    return [F.sum(F.col("point")[i] * F.col("weight")) / F.sum("weight") for i in range(size)]


def _cells(points: DataFrame, size: int) -> DataFrame:
    """Points that lie in one cell of a grid as their mean, with their summed weight."""
    cell = [F.floor(F.col("point")[i] / CELL_WIDTH).alias(f"c{i}") for i in range(size)]
    return points.groupBy(*cell).agg(F.array(*_weighted_means(size)).alias("point"), F.sum("weight").alias("weight"))


def _best_start(points: DataFrame, k: int, starts: int) -> list[list[float]]:
    """Centres of the run with the smallest squared distances, of ``starts`` runs from
    random points."""
    rows = points.select(array_to_vector("point").alias("features"), "weight").persist()
    runs = [KMeans(k=k, initMode="random", seed=seed, maxIter=200, tol=1e-5, weightCol="weight").fit(rows)
            for seed in range(starts)]
    rows.unpersist()
    return [[float(x) for x in c] for c in min(runs, key=lambda run: run.summary.trainingCost).clusterCenters()]


def _settle(points: DataFrame, centres: list[list[float]], rounds: int = 200, tolerance: float = 1e-5) -> list[list[float]]:
    """Move each centre to the mean of the points nearest to it until none moves on."""
    size = len(centres[0])
    for _ in range(rounds):
        means = points.groupBy(_nearest(centres).alias("nearest")).agg(F.array(*_weighted_means(size)).alias("mean")).collect()
        moved = dict(enumerate(centres)) | {r["nearest"]: r["mean"] for r in means}
        shift = max(math.dist(centre, moved[i]) for i, centre in enumerate(centres))
        centres = [moved[i] for i in range(len(centres))]
        if shift <= tolerance:
            break
    return centres


def customer_segments(features: DataFrame, k: int = 5, starts: int = 10) -> DataFrame:
    """The segment of every customer and the distance to its centre, in standard
    deviations: customer_id, segment, distance.

    Segments are numbered from 1 by rising mean monthly charge. Of ``starts`` runs
    from random customers, the one with the smallest squared distances counts. With
    many customers these runs are over cells of alike customers, and the best one's
    centres then settle over all of them.
    Customers with a null or infinite feature belong to no segment. With fewer than
    ``k`` different customers there are as many segments as those.
    """
    values = {c: F.col(c).cast("double") for c in NUMERIC_FEATURES}
    used = F.lit(True)
    for value in values.values():
        used &= F.coalesce(F.abs(value) < math.inf, F.lit(False))
    rows = cut_lineage(features.select("customer_id", used.alias("used"), *[v.alias(c) for c, v in values.items()]))
    stats = rows.where("used").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in values for f in (F.avg, F.stddev_pop)]).first()

    def scaled(column: str):
        mean, deviation = stats[f"avg_{column}"], stats[f"stddev_pop_{column}"]
        return (F.col(column) - mean) / deviation if deviation else F.lit(0.0)

    points = rows.withColumn("point", F.when(F.col("used"), F.array(*map(scaled, values))))
    # Equal customers count as one with a weight, so that no two centres start alike.
    distinct = spread_rows(points.where("used").groupBy("point").agg(F.count(F.lit(1)).cast("double").alias("weight"))).persist()
    n = distinct.count()
    k = min(k, n)
    if k > 1:
        cells = _cells(distinct, len(values)).persist() if n > MANY_POINTS else distinct
        n_cells = cells.count()
        if cells is not distinct and n_cells >= FEWEST_CELLS:
            # Many tiny tasks would take longer than the work in them.
            centres = _settle(distinct, _best_start(cells.coalesce(math.ceil(n_cells / 20_000)), k, starts))
        else:
            centres = _best_start(distinct, k, starts)
        if cells is not distinct:
            cells.unpersist()
    else:
        centres = [[0.0] * len(values)]
    distinct.unpersist()

    placed = points.withColumn("nearest", _nearest(centres))
    means = placed.where("used").groupBy("nearest").agg(
        F.avg("monthly_charges").alias("charge"), *[F.avg(F.col("point")[i]).alias(f"x{i}") for i in range(len(values))]).collect()
    segment, own = F.lit(None), F.lit(None)
    for number, mean in enumerate(sorted(means, key=lambda r: (r["charge"], r["nearest"])), 1):
        here = F.col("used") & (F.col("nearest") == mean["nearest"])
        segment = F.when(here, number).otherwise(segment)
        own = F.when(here, _distance([mean[f"x{i}"] for i in range(len(values))])).otherwise(own)
    return placed.select("customer_id", segment.cast("int").alias("segment"), own.cast("double").alias("distance"))
