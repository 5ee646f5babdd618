from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starling_testing import assert_same_rows, data_dir, run_duckdb, to_pandas
from starling import queries
from starling.plans import validation
from starling.plans.cleaning import clean_subscribers
from starling.plans.star import build_star
from starling.sources.tables import read_extract

CASES = {
    "check_key_mapping": (queries.check_key_mapping, validation.CHECK_KEY_MAPPING_SQL),
    "check_primary_key": (queries.check_primary_key, validation.CHECK_PRIMARY_KEY_SQL),
    "check_unique": (queries.check_unique, validation.CHECK_UNIQUE_SQL),
    "check_not_null": (queries.check_not_null, validation.CHECK_NOT_NULL_SQL),
    "check_foreign_key": (queries.check_foreign_key, validation.CHECK_FOREIGN_KEY_SQL),
    "check_domain": (queries.check_domain, validation.CHECK_DOMAIN_SQL),
    "conform_types": (queries.conform_types, validation.CONFORM_TYPES_SQL),
    "raw_quality_profile": (queries.raw_quality_profile, validation.RAW_QUALITY_PROFILE_SQL),
    "change_record_violations": (queries.change_record_violations, validation.CHANGE_RECORD_VIOLATIONS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_its_sql(spark, name, scale):
    folder = data_dir(scale)
    fn, sql = CASES[name]
    assert_same_rows(to_pandas(fn(spark, folder)), run_duckdb(folder, sql))


# The tests below break good tables on purpose.

@pytest.fixture(scope="module")
def good_star(spark):
    return build_star(clean_subscribers(read_extract(spark, data_dir("sf0.001"))))


def test_repeated_natural_keys_are_found(good_star):
    assert validation.check_unique(good_star).count() == 0
    dim = good_star.dimensions["dim_payment_method"]
    again = dim.where("payment_method_sk = 1").withColumn("payment_method_sk", F.lit(99).cast("long"))
    broken = replace(good_star, dimensions={**good_star.dimensions, "dim_payment_method": dim.unionAll(again)})
    name = again.first()["payment_method"]
    assert [tuple(r) for r in validation.check_unique(broken).collect()] == [("dim_payment_method", name, 2)]


def test_facts_without_a_dimension_row_are_found(good_star):
    assert validation.check_foreign_key(good_star).count() == 0
    dim = good_star.dimensions["dim_contract"].where("contract_sk != 1")
    gone = good_star.fact.orderBy("customer_id").first()["customer_id"]
    broken = replace(good_star, dimensions={**good_star.dimensions, "dim_contract": dim},
                     dim_customer=good_star.dim_customer.where(F.col("customer_id") != gone))
    want = {(r["customer_id"], "contract_sk", "1") for r in good_star.fact.where("contract_sk = 1").collect()}
    got = [tuple(r) for r in validation.check_foreign_key(broken).collect()]
    assert sorted(got) == sorted(want | {(gone, "customer_id", gone)})


def test_labels_outside_zero_and_one_are_found(good_star):
    one = good_star.fact.orderBy("customer_id").first()["customer_id"]
    bad = good_star.fact.withColumn("churn", F.when(F.col("customer_id") == one, 7).otherwise(F.col("churn")))
    assert [tuple(r) for r in validation.check_domain(bad, None).collect()] == [("fact_customer_churn", None, one, 7)]


def test_values_that_do_not_fit_their_type_are_found(spark):
    raw = read_extract(spark, data_dir("sf0.001"))
    place = raw.orderBy("src_file", "src_line").select("src_file", "src_line").first()
    here = (F.col("src_file") == place["src_file"]) & (F.col("src_line") == place["src_line"])
    bad = (raw.withColumn("tenure", F.when(here, "ten").otherwise(F.col("tenure")))
           .withColumn("MonthlyCharges", F.when(here, "12,5").otherwise(F.col("MonthlyCharges"))))
    got = sorted(tuple(r) for r in validation.conform_types(bad).collect())
    assert got == [(*place, "MonthlyCharges", "12,5"), (*place, "tenure", "ten")]
