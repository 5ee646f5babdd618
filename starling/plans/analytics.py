"""Churn analytics over the feature rows (one wide row per customer).

Every report is one aggregation pass with map-side partial aggregation;
reports over several columns compute all of them in the same pass and
unpivot the single result row, instead of scanning once per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.ranking import rank_descending, top_k_with_ties
from starling.plans import sqlparts
from starling.schema import SERVICE_FLAGS


def _churned() -> Column:
    return F.col("churn") == 1


def _rate(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def churn_rate_by(features: DataFrame, column: str) -> DataFrame:
    """Customers, churners and churn rate per exact value of ``column``."""
    return (features.groupBy(column)
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if(_churned()).alias("churners"))
            .select(column, "customers", "churners",
                    _rate(F.col("churners"), F.col("customers")).cast("double").alias("churn_rate")))


def churn_rate_by_tenure_year(features: DataFrame) -> DataFrame:
    year = F.floor(F.col("tenure") / 12).cast("int").alias("tenure_year")
    return (features.groupBy(year)
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if(_churned()).alias("churners"),
                 F.avg("monthly_charges").alias("avg_monthly_charges"))
            .select("tenure_year", "customers", "churners",
                    _rate(F.col("churners"), F.col("customers")).cast("double").alias("churn_rate"),
                    "avg_monthly_charges"))


def churn_cube(features: DataFrame) -> DataFrame:
    """Counts and rates for all eight grouping sets of contract, internet
    service and payment method; a column outside the set is null."""
    return (features.cube("contract", "internet_service", "payment_method")
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if(_churned()).alias("churners"))
            .select("contract", "internet_service", "payment_method", "customers", "churners",
                    _rate(F.col("churners"), F.col("customers")).cast("double").alias("churn_rate")))


def revenue_at_risk_by_contract(features: DataFrame) -> DataFrame:
    return (features.groupBy("contract")
            .agg(F.sum("monthly_charges").alias("monthly_revenue"),
                 F.coalesce(F.sum(F.when(_churned(), F.col("monthly_charges"))), F.lit(0.0)).alias("churned_revenue"))
            .select("contract", "monthly_revenue", "churned_revenue",
                    _rate(F.col("churned_revenue"), F.col("monthly_revenue")).alias("churned_share")))


def bundle_popularity_rank(features: DataFrame) -> DataFrame:
    bundles = (features.groupBy(*SERVICE_FLAGS)
               .agg(F.count(F.lit(1)).alias("customers"), F.avg(_churned().cast("double")).alias("churn_rate")))
    ranked = rank_descending(bundles, "customers", "popularity_rank")
    return ranked.select(*SERVICE_FLAGS, "customers", "churn_rate", "popularity_rank")


def top_customers_by_total_charges(features: DataFrame, k: int = 100) -> DataFrame:
    top = top_k_with_ties(features.select("customer_id", "total_charges", "contract", "churn"),
                          "total_charges", k, "rank")
    return top.select("customer_id", "total_charges", "contract", "churn", "rank")


def monthly_charge_percentiles(features: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles per contract: the smallest value with
    at least q*n values at or below it (``percentile_disc``, which keeps a
    count per distinct value and merges partial counts)."""
    pct = {name: F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY monthly_charges)").alias(name)
           for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9))}
    return (features.groupBy("contract")
            .agg(F.count("monthly_charges").alias("n_values"), *pct.values())
            .select("contract", "n_values", *[F.col(c).cast("double") for c in pct]))


def approx_monthly_charge_quantiles(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile per contract from a quantile sketch
    (rank error about n/accuracy), with the exact number of values."""
    present = features.where(F.col("monthly_charges").isNotNull())
    q = F.percentile_approx("monthly_charges", [0.5, 0.9], accuracy)
    return (present.groupBy("contract").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
            .select("contract", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def service_adoption_rates(features: DataFrame) -> DataFrame:
    aggs = []
    for s in SERVICE_FLAGS:
        aggs += [F.count_if(F.col(s).isin("Yes", "No")).alias(f"{s}__eligible"),
                 F.count_if(F.col(s) == "Yes").alias(f"{s}__adopters")]
    row = features.agg(*aggs)
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("service"), F.col(f"{s}__eligible").alias("eligible"),
                 F.col(f"{s}__adopters").alias("adopters")) for s in SERVICE_FLAGS])).alias("_s")).select("_s.*")
    return stacked.select("service", "eligible", "adopters",
                          _rate(F.col("adopters"), F.col("eligible")).cast("double").alias("adoption_rate"))


def churn_lift_by_service(features: DataFrame) -> DataFrame:
    aggs = []
    for s in SERVICE_FLAGS:
        yes, no = F.col(s) == "Yes", F.col(s) == "No"
        aggs += [F.count_if(yes).alias(f"{s}__yes"), F.count_if(yes & _churned()).alias(f"{s}__yes_churn"),
                 F.count_if(no).alias(f"{s}__no"), F.count_if(no & _churned()).alias(f"{s}__no_churn")]
    row = features.agg(*aggs)
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("service"),
                 _rate(F.col(f"{s}__yes_churn"), F.col(f"{s}__yes")).cast("double").alias("rate_with"),
                 _rate(F.col(f"{s}__no_churn"), F.col(f"{s}__no")).cast("double").alias("rate_without"))
        for s in SERVICE_FLAGS])).alias("_s")).select("_s.*")
    return stacked.select("service", "rate_with", "rate_without",
                          _rate(F.col("rate_with"), F.col("rate_without")).alias("lift"))


# --- the same results stated in SQL (DuckDB), over the star rebuilt in SQL ---------------

def _over_features(select: str) -> str:
    return f"WITH {sqlparts.star_ctes()} {select}"


def _rate_sql(col: str) -> str:
    return _over_features(
        f"SELECT {col}, count(*) AS customers, count_if(churn = 1) AS churners, "
        f"count_if(churn = 1) / count(*) AS churn_rate FROM features GROUP BY {col}")


CHURN_RATE_BY_CONTRACT_SQL = _rate_sql("contract")
CHURN_RATE_BY_PAYMENT_METHOD_SQL = _rate_sql("payment_method")
CHURN_RATE_BY_INTERNET_SERVICE_SQL = _rate_sql("internet_service")
CHURN_RATE_BY_TENURE_YEAR_SQL = _over_features(
    "SELECT CAST(floor(tenure / 12) AS INTEGER) AS tenure_year, count(*) AS customers, "
    "count_if(churn = 1) AS churners, count_if(churn = 1) / count(*) AS churn_rate, "
    "avg(monthly_charges) AS avg_monthly_charges FROM features GROUP BY 1")
CHURN_CUBE_SQL = _over_features(
    "SELECT contract, internet_service, payment_method, count(*) AS customers, "
    "count_if(churn = 1) AS churners, count_if(churn = 1) / count(*) AS churn_rate "
    "FROM features GROUP BY CUBE (contract, internet_service, payment_method)")
REVENUE_AT_RISK_BY_CONTRACT_SQL = _over_features(
    "SELECT contract, sum(monthly_charges) AS monthly_revenue, "
    "coalesce(sum(CASE WHEN churn = 1 THEN monthly_charges END), 0.0) AS churned_revenue, "
    "CASE WHEN sum(monthly_charges) <> 0 THEN coalesce(sum(CASE WHEN churn = 1 THEN monthly_charges END), 0.0) "
    "/ sum(monthly_charges) END AS churned_share FROM features GROUP BY contract")
BUNDLE_POPULARITY_RANK_SQL = _over_features(
    f"SELECT {sqlparts.SERVICE_COLS}, customers, churn_rate, "
    "CAST(rank() OVER (ORDER BY customers DESC) AS INTEGER) AS popularity_rank FROM ("
    f"SELECT {sqlparts.SERVICE_COLS}, count(*) AS customers, avg(CASE WHEN churn = 1 THEN 1.0 ELSE 0.0 END) "
    f"AS churn_rate FROM features GROUP BY {sqlparts.SERVICE_COLS})")
TOP_CUSTOMERS_BY_TOTAL_CHARGES_SQL = _over_features(
    "SELECT customer_id, total_charges, contract, churn, rank FROM (SELECT customer_id, total_charges, "
    "contract, churn, CAST(rank() OVER (ORDER BY total_charges DESC) AS INTEGER) AS rank FROM features "
    "WHERE total_charges IS NOT NULL) WHERE rank <= 100")
MONTHLY_CHARGE_PERCENTILES_SQL = _over_features(
    "SELECT c.contract, coalesce(v.n_values, 0) AS n_values, v.p25, v.p50, v.p75, v.p90 FROM "
    "(SELECT DISTINCT contract FROM features) c LEFT JOIN (SELECT contract, max(n) AS n_values, "
    "min(CASE WHEN rn >= ceil(0.25 * n) THEN monthly_charges END) AS p25, "
    "min(CASE WHEN rn >= ceil(0.5 * n) THEN monthly_charges END) AS p50, "
    "min(CASE WHEN rn >= ceil(0.75 * n) THEN monthly_charges END) AS p75, "
    "min(CASE WHEN rn >= ceil(0.9 * n) THEN monthly_charges END) AS p90 FROM (SELECT contract, monthly_charges, "
    "row_number() OVER (PARTITION BY contract ORDER BY monthly_charges) AS rn, "
    "count(*) OVER (PARTITION BY contract) AS n FROM features WHERE monthly_charges IS NOT NULL) "
    "GROUP BY contract) v ON v.contract IS NOT DISTINCT FROM c.contract")
SERVICE_ADOPTION_RATES_SQL = _over_features(" UNION ALL ".join(
    f"SELECT '{s}' AS service, count_if({s} IN ('Yes', 'No')) AS eligible, count_if({s} = 'Yes') AS adopters, "
    f"CASE WHEN count_if({s} IN ('Yes', 'No')) > 0 THEN count_if({s} = 'Yes') / count_if({s} IN ('Yes', 'No')) "
    "END AS adoption_rate FROM features" for s in SERVICE_FLAGS))
CHURN_LIFT_BY_SERVICE_SQL = _over_features(
    "SELECT service, rate_with, rate_without, CASE WHEN rate_without <> 0 THEN rate_with / rate_without END AS lift "
    "FROM (" + " UNION ALL ".join(
        f"SELECT '{s}' AS service, "
        f"CASE WHEN count_if({s} = 'Yes') > 0 THEN count_if({s} = 'Yes' AND churn = 1) / count_if({s} = 'Yes') END "
        "AS rate_with, "
        f"CASE WHEN count_if({s} = 'No') > 0 THEN count_if({s} = 'No' AND churn = 1) / count_if({s} = 'No') END "
        "AS rate_without FROM features" for s in SERVICE_FLAGS) + ")")
