"""Reports over the stored feature snapshots: store monitoring, drift,
per-customer history, date-to-date comparisons and point-in-time lookups."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions import utc_date
from starling.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, SNAPSHOT_FEATURES

PSI_FLOOR = 0.0001


def _churned() -> Column:
    return F.col("churn") == 1


def stored_dates(snapshots: DataFrame) -> list:
    """The distinct snapshot dates, ascending (one value per stored date)."""
    return [r["as_of_date"] for r in
            snapshots.select("as_of_date").distinct().orderBy("as_of_date").collect()]


def snapshot_row_counts(snapshots: DataFrame) -> DataFrame:
    return (snapshots.groupBy("as_of_date")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("customer_id").alias("n_customers"),
                 F.count_if(_churned()).alias("churners"), F.avg("monthly_charges").alias("avg_monthly_charges"))
            .select("as_of_date", "n_rows", "n_customers", "churners",
                    (F.col("churners") / F.col("n_rows")).alias("churn_rate"), "avg_monthly_charges"))


def churn_rate_trend(snapshots: DataFrame) -> DataFrame:
    """Churn rate per (date, contract) next to the same contract's rate at
    the previous stored date."""
    rates = (snapshots.groupBy("as_of_date", "contract")
             .agg((F.count_if(_churned()) / F.count(F.lit(1))).alias("churn_rate")))
    dates = snapshots.select("as_of_date").distinct()
    prev = dates.select("as_of_date", F.lag("as_of_date").over(Window.orderBy("as_of_date")).alias("prev_date"))
    current = rates.join(prev, "as_of_date")
    earlier = rates.select(F.col("as_of_date").alias("p_date"), F.col("contract").alias("p_contract"),
                           F.col("churn_rate").alias("prev_rate"))
    joined = current.join(earlier, (current["prev_date"] == earlier["p_date"])
                          & current["contract"].eqNullSafe(earlier["p_contract"]), "left")
    return joined.select("as_of_date", "contract", "churn_rate", "prev_rate",
                         (F.col("churn_rate") - F.col("prev_rate")).alias("delta"))


def snapshot_customer_diff(snapshots: DataFrame, d1, d2) -> DataFrame:
    """Customers added, removed or changed between dates ``d1`` and ``d2``,
    naming the changed feature columns in table order."""
    def side(d, prefix: str) -> DataFrame:
        return (snapshots.where(F.col("as_of_date") == F.lit(d))
                .select(*[F.col(c).alias(f"{prefix}{c}") for c in ("customer_id",) + SNAPSHOT_FEATURES]))
    a, b = side(d1, "a_"), side(d2, "b_")
    joined = a.join(b, a["a_customer_id"] == b["b_customer_id"], "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c))
                               for c in SNAPSHOT_FEATURES]), lambda x: x.isNotNull())
    empty = F.array().cast("array<string>")
    change = (F.when(F.col("a_customer_id").isNull(), F.lit("added"))
              .when(F.col("b_customer_id").isNull(), F.lit("removed"))
              .when(F.size(diffs) > 0, F.lit("changed")))
    out = joined.select(F.coalesce("a_customer_id", "b_customer_id").alias("customer_id"),
                        change.alias("change"),
                        F.when(change == "changed", diffs).otherwise(empty).alias("changed_columns"))
    return out.where(F.col("change").isNotNull())


def snapshot_feature_drift(snapshots: DataFrame) -> DataFrame:
    aggs = []
    for f in NUMERIC_FEATURES:
        x = F.col(f).cast("double")
        aggs += [F.count_if(x.isNull()).alias(f"{f}__n_null"), F.count(x).alias(f"{f}__n_values"),
                 F.avg(x).alias(f"{f}__mean"), F.stddev_samp(x).alias(f"{f}__stddev"),
                 F.min(x).alias(f"{f}__min"), F.max(x).alias(f"{f}__max")]
    per_date = snapshots.groupBy("as_of_date").agg(*aggs)
    stacked = per_date.select("as_of_date", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n_null").alias("n_null"),
                 F.col(f"{f}__n_values").alias("n_values"), F.col(f"{f}__mean").alias("mean"),
                 F.col(f"{f}__stddev").alias("stddev"), F.col(f"{f}__min").alias("min_value"),
                 F.col(f"{f}__max").alias("max_value")) for f in NUMERIC_FEATURES])).alias("_s"))
    return stacked.select("as_of_date", "_s.*")


def population_stability_index(snapshots: DataFrame, base, current) -> DataFrame:
    """PSI of each categorical feature between dates ``base`` and ``current``:
    sum over categories (null is one) of (c - b) * ln(c / b), shares of 0
    raised to a floor."""
    rows = snapshots.where(F.col("as_of_date").isin(F.lit(base), F.lit(current)))
    totals = rows.agg(F.count_if(F.col("as_of_date") == F.lit(base)).alias("nb"),
                      F.count_if(F.col("as_of_date") == F.lit(current)).alias("nc")).first()
    nb, nc = totals["nb"], totals["nc"]
    stacked = rows.select("as_of_date", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
        for f in CATEGORICAL_FEATURES])).alias("_s")).select("as_of_date", "_s.*")
    counts = stacked.groupBy("feature", "value").agg(
        F.count_if(F.col("as_of_date") == F.lit(base)).alias("in_base"),
        F.count_if(F.col("as_of_date") == F.lit(current)).alias("in_current"))

    def share(n: Column, total: int) -> Column:
        s = n / F.lit(total) if total else F.lit(0.0)
        return F.when(s == 0, F.lit(PSI_FLOOR)).otherwise(s)

    b, c = share(F.col("in_base"), nb), share(F.col("in_current"), nc)
    return (counts.select("feature", ((c - b) * F.log(c / b)).alias("term"))
            .groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("n_categories"),
                                    F.sum("term").alias("psi")))


def customer_churn_history(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("customer_id").agg(
        F.min("as_of_date").alias("first_seen"), F.max("as_of_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min(F.when(_churned(), F.col("as_of_date"))).alias("first_churn_date"))


def cohort_retention(snapshots: DataFrame) -> DataFrame:
    """Retention by cohort: customers grouped by the first stored date they
    appear on; for that date and every later stored date, how many of the
    cohort are present and how many of those are flagged churned.

    The first date per customer is a partially aggregated ``min``; rows are
    joined back on customer id (unique on that side) and counted per
    (cohort, date); cohort sizes come from the cohort's own date."""
    firsts = snapshots.groupBy("customer_id").agg(F.min("as_of_date").alias("cohort_date"))
    present = (snapshots.select("customer_id", "as_of_date", "churn").join(firsts, "customer_id")
               .groupBy("cohort_date", "as_of_date")
               .agg(F.count_distinct("customer_id").alias("customers_present"),
                    F.count_distinct(F.when(F.col("churn") == 1, F.col("customer_id"))).alias("churned")))
    sizes = present.where(F.col("as_of_date") == F.col("cohort_date")).select(
        "cohort_date", F.col("customers_present").alias("cohort_size"))
    return (present.join(sizes, "cohort_date")
            .select("cohort_date", "as_of_date", "cohort_size", "customers_present", "churned",
                    (F.col("customers_present") / F.col("cohort_size")).alias("retention_rate")))


def point_in_time_features(changes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each change with the customer's latest snapshot on or before the
    change's UTC date (an as-of join).

    Changes are reduced to their distinct (customer, day) keys first, so the
    as-of match orders at most (days + snapshot dates) rows per customer,
    however many changes a customer has; the match is then joined back."""
    msgs = changes.select("change_id", "customerID", "changed_at").dropDuplicates(["change_id"])
    msgs = msgs.withColumn("change_date", utc_date("changed_at"))
    keys = msgs.select(F.col("customerID").alias("customer_id"), F.col("change_date").alias("day"),
                       F.lit(1).alias("kind")).distinct()
    snap_days = snapshots.select("customer_id", F.col("as_of_date").alias("day"), F.lit(0).alias("kind")).distinct()
    w = (Window.partitionBy("customer_id").orderBy("day", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (keys.unionByName(snap_days)
               .withColumn("as_of_date", F.max(F.when(F.col("kind") == 0, F.col("day"))).over(w))
               .where(F.col("kind") == 1).select("customer_id", "day", "as_of_date"))
    attrs = snapshots.select("customer_id", "as_of_date", "churn", "tenure", "monthly_charges", "contract")
    by_key = matched.join(attrs, ["customer_id", "as_of_date"], "left")
    joined = msgs.join(by_key, (msgs["customerID"] == by_key["customer_id"]) & (msgs["change_date"] == by_key["day"]),
                       "left")
    return joined.select("change_id", msgs["customerID"].alias("customer_id"), "changed_at", "as_of_date",
                         "churn", "tenure", "monthly_charges", "contract")


# --- the same results stated in SQL (DuckDB) ------------------------------------------

SNAPSHOT_ROW_COUNTS_SQL = (
    "SELECT as_of_date, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers, "
    "count_if(churn = 1) AS churners, count_if(churn = 1) / count(*) AS churn_rate, "
    "avg(monthly_charges) AS avg_monthly_charges FROM feature_snapshots GROUP BY as_of_date")

CHURN_RATE_TREND_SQL = (
    "WITH r AS (SELECT as_of_date, contract, count_if(churn = 1) / count(*) AS churn_rate "
    "FROM feature_snapshots GROUP BY as_of_date, contract), "
    "d AS (SELECT as_of_date, lag(as_of_date) OVER (ORDER BY as_of_date) AS prev_date "
    "FROM (SELECT DISTINCT as_of_date FROM feature_snapshots)) "
    "SELECT r.as_of_date, r.contract, r.churn_rate, p.churn_rate AS prev_rate, r.churn_rate - p.churn_rate AS delta "
    "FROM r JOIN d ON d.as_of_date = r.as_of_date LEFT JOIN r p ON p.as_of_date = d.prev_date "
    "AND p.contract IS NOT DISTINCT FROM r.contract")

_FEATS = list(SNAPSHOT_FEATURES)
SNAPSHOT_CUSTOMER_DIFF_SQL = (
    "WITH dates AS (SELECT max(as_of_date) AS d2, max(as_of_date) FILTER (WHERE as_of_date < "
    "(SELECT max(as_of_date) FROM feature_snapshots)) AS d1 FROM feature_snapshots), "
    "a AS (SELECT * FROM feature_snapshots WHERE as_of_date = (SELECT d1 FROM dates)), "
    "b AS (SELECT * FROM feature_snapshots WHERE as_of_date = (SELECT d2 FROM dates)), "
    "j AS (SELECT coalesce(a.customer_id, b.customer_id) AS customer_id, a.customer_id AS ak, b.customer_id AS bk, "
    "list_filter([" + ", ".join(
        f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _FEATS)
    + "], lambda x: x IS NOT NULL) AS diffs FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id) "
    "SELECT customer_id, CASE WHEN ak IS NULL THEN 'added' WHEN bk IS NULL THEN 'removed' ELSE 'changed' END "
    "AS change, CASE WHEN ak IS NOT NULL AND bk IS NOT NULL THEN diffs ELSE CAST([] AS VARCHAR[]) END "
    "AS changed_columns FROM j WHERE ak IS NULL OR bk IS NULL OR len(diffs) > 0")

SNAPSHOT_FEATURE_DRIFT_SQL = " UNION ALL ".join(
    f"SELECT as_of_date, '{f}' AS feature, count_if({f} IS NULL) AS n_null, count({f}) AS n_values, "
    f"avg(CAST({f} AS DOUBLE)) AS mean, stddev_samp(CAST({f} AS DOUBLE)) AS stddev, "
    f"CAST(min({f}) AS DOUBLE) AS min_value, CAST(max({f}) AS DOUBLE) AS max_value "
    "FROM feature_snapshots GROUP BY as_of_date" for f in NUMERIC_FEATURES)

POPULATION_STABILITY_INDEX_SQL = (
    "WITH dates AS (SELECT min(as_of_date) AS b, max(as_of_date) AS c FROM feature_snapshots), "
    "rows AS (SELECT * FROM feature_snapshots WHERE as_of_date IN ((SELECT b FROM dates), (SELECT c FROM dates))), "
    "tot AS (SELECT count_if(as_of_date = (SELECT b FROM dates)) AS nb, "
    "count_if(as_of_date = (SELECT c FROM dates)) AS nc FROM rows), "
    "cat AS (" + " UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS value, as_of_date FROM rows"
        for f in CATEGORICAL_FEATURES) + "), "
    "cnt AS (SELECT feature, value, count_if(as_of_date = (SELECT b FROM dates)) AS in_b, "
    "count_if(as_of_date = (SELECT c FROM dates)) AS in_c FROM cat GROUP BY feature, value), "
    "sh AS (SELECT feature, CASE WHEN in_b = 0 THEN 0.0001 ELSE in_b / (SELECT nb FROM tot) END AS b, "
    "CASE WHEN in_c = 0 THEN 0.0001 ELSE in_c / (SELECT nc FROM tot) END AS c FROM cnt) "
    "SELECT feature, CAST(count(*) AS INTEGER) AS n_categories, sum((c - b) * ln(c / b)) AS psi "
    "FROM sh GROUP BY feature")

CUSTOMER_CHURN_HISTORY_SQL = (
    "SELECT customer_id, min(as_of_date) AS first_seen, max(as_of_date) AS last_seen, count(*) AS n_snapshots, "
    "min(CASE WHEN churn = 1 THEN as_of_date END) AS first_churn_date FROM feature_snapshots GROUP BY customer_id")

POINT_IN_TIME_FEATURES_SQL = (
    "WITH m AS (SELECT change_id, any_value(customerID) AS customer_id, any_value(changed_at) AS changed_at "
    "FROM subscriber_changes GROUP BY change_id), "
    "k AS (SELECT m.change_id, max(s.as_of_date) AS as_of_date FROM m JOIN feature_snapshots s "
    "ON s.customer_id = m.customer_id AND s.as_of_date <= CAST(timezone('UTC', m.changed_at) AS DATE) "
    "GROUP BY m.change_id) "
    "SELECT m.change_id, m.customer_id, m.changed_at, k.as_of_date, s.churn, s.tenure, s.monthly_charges, "
    "s.contract FROM m LEFT JOIN k ON k.change_id = m.change_id LEFT JOIN feature_snapshots s "
    "ON s.customer_id = m.customer_id AND s.as_of_date = k.as_of_date")

COHORT_RETENTION_SQL = (
    "WITH f AS (SELECT customer_id, min(as_of_date) AS cohort_date FROM feature_snapshots GROUP BY customer_id), "
    "p AS (SELECT f.cohort_date, s.as_of_date, count(DISTINCT s.customer_id) AS customers_present, "
    "count(DISTINCT CASE WHEN s.churn = 1 THEN s.customer_id END) AS churned "
    "FROM feature_snapshots s JOIN f ON f.customer_id = s.customer_id GROUP BY 1, 2) "
    "SELECT p.cohort_date, p.as_of_date, z.customers_present AS cohort_size, p.customers_present, p.churned, "
    "p.customers_present / z.customers_present AS retention_rate FROM p "
    "JOIN p z ON z.cohort_date = p.cohort_date AND z.as_of_date = p.cohort_date")
