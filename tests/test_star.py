import pytest

from starling_testing import assert_same_rows, data_dir, run_duckdb, to_pandas
from starling import queries
from starling.plans import cleaning, star

CASES = {
    "clean_subscribers": (queries.clean_subscribers, cleaning.CLEAN_SUBSCRIBERS_SQL),
    "total_charges_repairs": (queries.total_charges_repairs, cleaning.TOTAL_CHARGES_REPAIRS_SQL),
    "dim_customer": (queries.dim_customer, star.DIM_CUSTOMER_SQL),
    "dim_contract": (queries.dim_contract, star.DIM_CONTRACT_SQL),
    "dim_payment_method": (queries.dim_payment_method, star.DIM_PAYMENT_METHOD_SQL),
    "dim_internet_service": (queries.dim_internet_service, star.DIM_INTERNET_SERVICE_SQL),
    "dim_service_bundle": (queries.dim_service_bundle, star.DIM_SERVICE_BUNDLE_SQL),
    "fact_customer_churn": (queries.fact_customer_churn, star.FACT_CUSTOMER_CHURN_SQL),
    "feature_view": (queries.feature_view, star.FEATURE_VIEW_SQL),
    "unmapped_rows": (queries.unmapped_rows, star.UNMAPPED_ROWS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_its_sql(spark, name):
    folder = data_dir("sf0.01")
    fn, sql = CASES[name]
    assert_same_rows(to_pandas(fn(spark, folder)), run_duckdb(folder, sql))


def test_feature_view_equals_clean_rows(spark):
    """Splitting into a star and joining back returns the cleaned input."""
    folder = data_dir("sf0.001")
    clean = queries.clean_subscribers(spark, folder).drop("src_file", "src_line")
    wide = queries.feature_view(spark, folder)
    cols = wide.columns
    clean = clean.withColumn("churn", clean["churn"].cast("int")).select(*cols)
    assert clean.exceptAll(wide).count() == 0
    assert wide.exceptAll(clean).count() == 0
