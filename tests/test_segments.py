"""Customer segments, compared with k-means in numpy. Rows are made up for the tests."""

import numpy as np

from starling import queries
from starling.plans import segments
from starling.plans.segments import customer_segments
from starling.schema import NUMERIC_FEATURES
from starling_testing import data_dir

SCHEMA = "customer_id string, tenure int, monthly_charges double, total_charges double"


def _lowest_cost(points, k, starts=60):
    rng = np.random.default_rng(0)
    best = np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(60):
            nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(k)])
        best = min(best, ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())
    return best


def test_segments_are_close_to_the_best(spark):
    folder = data_dir("sf0.01")
    features = queries.feature_view(spark, folder).select("customer_id", *NUMERIC_FEATURES).toPandas()
    rows = queries.customer_segments(spark, folder).toPandas()
    assert sorted(rows["customer_id"]) == sorted(features["customer_id"])
    both = features.merge(rows, on="customer_id")
    values = both[list(NUMERIC_FEATURES)].astype(float)
    used = np.isfinite(values).all(axis=1)
    assert both[~used][["segment", "distance"]].isna().all(axis=None)
    both, values = both[used], values[used]
    points = ((values - values.mean()) / values.std(ddof=0)).to_numpy()
    segment = both["segment"].astype(int).to_numpy()
    centres = np.array([points[segment == s].mean(axis=0) for s in range(1, 6)])
    far = np.sqrt(((points[:, None] - centres) ** 2).sum(axis=2))
    own = far[np.arange(len(points)), segment - 1]
    assert np.allclose(own, both["distance"])
    assert (own <= far.min(axis=1) + 0.001).mean() >= 0.999
    assert (own ** 2).sum() <= 1.05 * _lowest_cost(points, 5)
    assert both.groupby("segment")["monthly_charges"].mean().is_monotonic_increasing


def test_segments_of_few_and_odd_customers(spark):
    rows = [("a", 1, 10.0, 10.0)] * 30 + [("b", 2, 20.0, 10.0), ("c", 3, 30.0, 10.0), ("d", 4, 40.0, 10.0), ("e", 50, 50.0, 10.0)]
    odd = [("x", None, 1.0, 1.0), ("y", 1, float("inf"), 1.0), ("z", 1, 1.0, float("nan"))]
    found = {r["customer_id"]: (r["segment"], r["distance"]) for r in customer_segments(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert [found[c][0] for c in "abcde"] == [1, 2, 3, 4, 5] and max(found[c][1] for c in "abcde") < 1e-9
    assert all(found[c] == (None, None) for c in "xyz")
    alike = customer_segments(spark.createDataFrame(rows[:3], SCHEMA)).collect()
    assert [(r["segment"], r["distance"]) for r in alike] == [(1, 0.0)] * 3
    assert [r["segment"] for r in customer_segments(spark.createDataFrame(odd, SCHEMA)).collect()] == [None] * 3
    assert customer_segments(spark.createDataFrame([], SCHEMA)).count() == 0


def test_segments_of_many_customers_start_from_cells(spark, monkeypatch):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(m, 4, (400, 3)) for m in (10, 30, 50, 70, 95)]).round(2)
    rows = [(str(i), int(t), float(m), float(c)) for i, (t, m, c) in enumerate(values)]
    fitted = []
    best_start = segments._best_start
    monkeypatch.setattr(segments, "_best_start", lambda points, *rest: fitted.append(points.count()) or best_start(points, *rest))
    monkeypatch.setattr(segments, "CELL_WIDTH", 0.2)
    monkeypatch.setattr(segments, "MANY_POINTS", 1000)
    monkeypatch.setattr(segments, "FEWEST_CELLS", 100)
    found = customer_segments(spark.createDataFrame(rows, SCHEMA)).toPandas()
    points = np.array([r[1:] for r in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert fitted[0] < 1000 and sorted(found["segment"].unique()) == [1, 2, 3, 4, 5]
    assert (found["distance"] ** 2).sum() <= 1.05 * _lowest_cost(points, 5)
