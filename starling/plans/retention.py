"""How long customers stay, and what they can be expected to pay.

Customers who are still there say only that they stayed so far. The Kaplan-Meier
estimate counts them as at risk up to their tenure. Customers are first counted by
contract and tenure; everything else is made from those few rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.plans import sqlparts

MONTHS_AHEAD = 12


def retention_curve(features: DataFrame) -> DataFrame:
    """Per contract and each tenure among its customers: those who stayed that long,
    those who churned then, and the share expected to stay beyond."""
    counts = features.where("tenure is not null").groupBy("contract", "tenure").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("churn") == 1).alias("churned"))
    by_tenure = Window.partitionBy("contract").orderBy("tenure")
    at_risk = F.sum("n").over(by_tenure.rowsBetween(0, Window.unboundedFollowing))
    stay = F.product(1 - F.col("churned") / F.col("at_risk")).over(by_tenure.rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("at_risk", at_risk).select("contract", "tenure", "at_risk", "churned", stay.alias("retention"))


def expected_revenue(features: DataFrame) -> DataFrame:
    """Expected months and revenue of the next year for every customer who has not
    churned, from their contract's retention curve. A null tenure leaves both null, a
    null monthly charge the revenue."""
    by_tenure = Window.partitionBy("contract").orderBy("tenure")

    def stays(months: int) -> Column:
        return F.last("retention").over(by_tenure.rangeBetween(Window.unboundedPreceding, months))

    months = reduce(Column.__add__, [stays(k) for k in range(1, MONTHS_AHEAD + 1)]) / F.col("retention")
    # Where retention is 0, nobody with that tenure is left.
    ahead = retention_curve(features).select(
        "contract", "tenure", F.when(F.col("retention") > 0, months).alias("expected_months"))
    return (features.where("churn = 0").join(ahead, ["contract", "tenure"], "left")
            .select("customer_id", "contract", "expected_months",
                    (F.col("monthly_charges") * F.col("expected_months")).alias("expected_revenue")))


# --- the same results stated in SQL (DuckDB) ------------------------------------------

_CURVE = (
    "counts AS (SELECT contract, tenure, count(*) AS n, count_if(churn = 1) AS churned FROM features "
    "WHERE tenure IS NOT NULL GROUP BY ALL), "
    "risk AS (SELECT c.contract, c.tenure, sum(d.n)::BIGINT AS at_risk, c.churned FROM counts c JOIN counts d "
    "ON d.contract = c.contract AND d.tenure >= c.tenure GROUP BY c.contract, c.tenure, c.churned), "
    "curve AS (SELECT r.contract, r.tenure, r.at_risk, r.churned, product(1 - s.churned / s.at_risk) AS retention "
    "FROM risk r JOIN risk s ON s.contract = r.contract AND s.tenure <= r.tenure GROUP BY ALL)")

RETENTION_CURVE_BY_CONTRACT_SQL = f"WITH {sqlparts.star_ctes()}, {_CURVE} SELECT * FROM curve"

EXPECTED_REVENUE_NEXT_YEAR_SQL = (
    f"WITH {sqlparts.star_ctes()}, {_CURVE}, "
    "ahead AS (SELECT c.contract, c.tenure, sum((SELECT arg_max(l.retention, l.tenure) FROM curve l "
    "WHERE l.contract = c.contract AND l.tenure <= c.tenure + k.m) / c.retention) AS expected_months "
    f"FROM curve c, range(1, {MONTHS_AHEAD + 1}) k(m) WHERE c.retention > 0 GROUP BY ALL) "
    "SELECT f.customer_id, f.contract, a.expected_months, f.monthly_charges * a.expected_months AS expected_revenue "
    "FROM features f LEFT JOIN ahead a ON a.contract = f.contract AND a.tenure = f.tenure WHERE f.churn = 0")
