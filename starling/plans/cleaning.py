"""Cleaning: raw extract text -> typed subscriber rows.

Order matters: null tokens first, then parse; total charges are read
leniently, forced to 0 at tenure 0 (even over a valid total), and only then
imputed from monthly charge times tenure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions import churn_label, null_tokens_to_null
from starling.functions.cleaning import (
    parsed_number_or_fail,
    parsed_number_or_null,
    parsed_whole_or_fail,
    parsed_whole_or_null,
    with_parsed_numbers,
)
from starling.plans import sqlparts
from starling.schema import CLEAN_COLUMNS, RENAME
from starling.sources.tables import select_raw_columns

_TEXT_COLUMNS = (
    "customerID", "gender", "Partner", "Dependents", "PhoneService", "MultipleLines",
    "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
    "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
)


NUMERIC_RAW = ("SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges")


def _typed(raw: DataFrame, strict: bool) -> DataFrame:
    raw = select_raw_columns(raw, ("src_file", "src_line"))
    parsed = with_parsed_numbers(raw, NUMERIC_RAW)
    typed = {RENAME[c]: null_tokens_to_null(c) for c in _TEXT_COLUMNS}
    if strict:
        typed["senior_citizen"] = parsed_whole_or_fail("SeniorCitizen")
        typed["tenure"] = parsed_whole_or_fail("tenure")
        typed["monthly_charges"] = parsed_number_or_fail("MonthlyCharges")
    else:
        typed["senior_citizen"] = parsed_whole_or_null("SeniorCitizen")
        typed["tenure"] = parsed_whole_or_null("tenure")
        typed["monthly_charges"] = parsed_number_or_null("MonthlyCharges")
    typed["churn"] = churn_label("Churn")
    staged = parsed.select(*[v.alias(k) for k, v in typed.items()],
                           F.col("TotalCharges").alias("raw_total"), F.col("_d_TotalCharges").alias("total_read"),
                           "src_file", F.col("src_line").cast("long").alias("src_line"))
    tenure = F.col("tenure")
    total = F.coalesce(F.when(tenure == 0, F.lit(0.0)).otherwise(F.col("total_read")),
                       F.col("monthly_charges") * tenure)
    return staged.withColumn("total_charges", total)


def clean_subscribers(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Typed, cleaned subscriber rows, one per extract row, repeats kept.

    ``raw`` needs the 21 raw columns (by header name) and ``src_file``,
    ``src_line``. With ``strict``, text in ``SeniorCitizen``, ``tenure`` or
    ``MonthlyCharges`` that is not a (whole) number fails the query, as it
    would fail the load; without it such values become null, for audits.
    """
    return _typed(raw, strict).select(*CLEAN_COLUMNS)


def total_charges_repairs(raw: DataFrame) -> DataFrame:
    """Audit of repaired totals: rows whose total was zeroed (tenure 0),
    imputed (unreadable total, monthly charge times tenure known) or left
    null. Rows with a readable total and tenure other than 0 are omitted."""
    action = (F.when(F.col("tenure") == 0, F.lit("zeroed"))
              .when(F.col("total_read").isNotNull(), F.lit(None))
              .when((F.col("monthly_charges") * F.col("tenure")).isNotNull(), F.lit("imputed"))
              .otherwise(F.lit("left_null")))
    return (_typed(raw, strict=True).withColumn("action", action).where(F.col("action").isNotNull())
            .select("src_file", "src_line", "customer_id", "raw_total", "action", "total_charges"))


CLEAN_SUBSCRIBERS_SQL = f"WITH {sqlparts.clean_cte()} SELECT {sqlparts.CLEAN_SELECT} FROM clean"

TOTAL_CHARGES_REPAIRS_SQL = (
    f"WITH {sqlparts.clean_cte()} SELECT src_file, src_line, customer_id, raw_total, action, total_charges "
    "FROM (SELECT *, CASE WHEN tenure = 0 THEN 'zeroed' WHEN total_read IS NOT NULL THEN NULL "
    "WHEN monthly_charges * tenure IS NOT NULL THEN 'imputed' ELSE 'left_null' END AS action FROM clean) "
    "WHERE action IS NOT NULL")
