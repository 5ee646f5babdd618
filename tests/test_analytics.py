import math

import pytest
from pyspark.sql import functions as F

from starling_testing import assert_same_rows, data_dir, run_duckdb, to_pandas
from starling import queries
from starling.plans import analytics, retention

CASES = {
    "churn_rate_by_contract": (queries.churn_rate_by_contract, analytics.CHURN_RATE_BY_CONTRACT_SQL),
    "churn_rate_by_payment_method": (queries.churn_rate_by_payment_method,
                                     analytics.CHURN_RATE_BY_PAYMENT_METHOD_SQL),
    "churn_rate_by_internet_service": (queries.churn_rate_by_internet_service,
                                       analytics.CHURN_RATE_BY_INTERNET_SERVICE_SQL),
    "churn_rate_by_tenure_year": (queries.churn_rate_by_tenure_year, analytics.CHURN_RATE_BY_TENURE_YEAR_SQL),
    "churn_cube": (queries.churn_cube, analytics.CHURN_CUBE_SQL),
    "revenue_at_risk_by_contract": (queries.revenue_at_risk_by_contract,
                                    analytics.REVENUE_AT_RISK_BY_CONTRACT_SQL),
    "bundle_popularity_rank": (queries.bundle_popularity_rank, analytics.BUNDLE_POPULARITY_RANK_SQL),
    "top_customers_by_total_charges": (queries.top_customers_by_total_charges,
                                       analytics.TOP_CUSTOMERS_BY_TOTAL_CHARGES_SQL),
    "monthly_charge_percentiles": (queries.monthly_charge_percentiles,
                                   analytics.MONTHLY_CHARGE_PERCENTILES_SQL),
    "service_adoption_rates": (queries.service_adoption_rates, analytics.SERVICE_ADOPTION_RATES_SQL),
    "retention_curve_by_contract": (queries.retention_curve_by_contract, retention.RETENTION_CURVE_BY_CONTRACT_SQL),
    "expected_revenue_next_year": (queries.expected_revenue_next_year, retention.EXPECTED_REVENUE_NEXT_YEAR_SQL),
    "churn_lift_by_service": (queries.churn_lift_by_service, analytics.CHURN_LIFT_BY_SERVICE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_its_sql(spark, name):
    folder = data_dir("sf0.01")
    fn, sql = CASES[name]
    assert_same_rows(to_pandas(fn(spark, folder)), run_duckdb(folder, sql))


def test_top_k_keeps_ties_at_the_cut(spark):
    rows = [("a", 10.0), ("b", 9.0), ("c", 9.0), ("d", 8.0), ("e", None), ("f", 7.0)]
    df = spark.createDataFrame(rows, "customer_id string, total_charges double") \
        .withColumn("contract", F.lit("x")).withColumn("churn", F.lit(0))
    got = {r["customer_id"]: r["rank"] for r in analytics.top_customers_by_total_charges(df, k=2).collect()}
    assert got == {"a": 1, "b": 2, "c": 2}
    got = {r["customer_id"]: r["rank"] for r in analytics.top_customers_by_total_charges(df, k=4).collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 4}


def test_approx_quantiles_are_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    features = queries.feature_view(spark, folder)
    approx = {r["contract"]: r for r in queries.approx_monthly_charge_quantiles(spark, folder).collect()}
    for contract, vals in to_pandas(features.where("monthly_charges IS NOT NULL")).groupby("contract"):
        values = sorted(vals["monthly_charges"])
        n = len(values)
        assert approx[contract]["n_values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = approx[contract][col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_retention_of_a_few_customers(spark):
    # Two contracts, one with a single customer; ties of leaving and staying customers.
    rows = [("a", 1, 1), ("a", 1, 0), ("a", 3, 1), ("a", 3, 1), ("a", 5, 0), ("b", 2, 1), ("b", None, 1)]
    features = spark.createDataFrame(rows, "contract string, tenure int, churn int").withColumns(
        {"customer_id": F.lit("c"), "monthly_charges": F.lit(10.0)})
    curve = {(r["contract"], r["tenure"]): tuple(r)[2:] for r in retention.retention_curve(features).collect()}
    assert curve == {("a", 1): (5, 1, 0.8), ("a", 3): (3, 2, pytest.approx(0.8 / 3)), ("a", 5): (1, 0, pytest.approx(0.8 / 3)),
                     ("b", 2): (1, 1, 0.0)}
    months = sorted(r["expected_months"] for r in retention.expected_revenue(features).collect())
    assert months == pytest.approx([1 + 11 / 3, 12.0])
