import pytest

from starling_testing import assert_same_rows, data_dir, run_duckdb, to_pandas
from starling import queries
from starling.plans import snapshots

CASES = {
    "snapshot_row_counts": (queries.snapshot_row_counts, snapshots.SNAPSHOT_ROW_COUNTS_SQL),
    "churn_rate_trend": (queries.churn_rate_trend, snapshots.CHURN_RATE_TREND_SQL),
    "snapshot_customer_diff": (queries.snapshot_customer_diff, snapshots.SNAPSHOT_CUSTOMER_DIFF_SQL),
    "snapshot_feature_drift": (queries.snapshot_feature_drift, snapshots.SNAPSHOT_FEATURE_DRIFT_SQL),
    "population_stability_index": (queries.population_stability_index,
                                   snapshots.POPULATION_STABILITY_INDEX_SQL),
    "customer_churn_history": (queries.customer_churn_history, snapshots.CUSTOMER_CHURN_HISTORY_SQL),
    "point_in_time_features": (queries.point_in_time_features, snapshots.POINT_IN_TIME_FEATURES_SQL),
    "cohort_retention": (queries.cohort_retention, snapshots.COHORT_RETENTION_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_its_sql(spark, name, scale):
    folder = data_dir(scale)
    fn, sql = CASES[name]
    assert_same_rows(to_pandas(fn(spark, folder)), run_duckdb(folder, sql))
