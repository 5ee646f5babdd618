import random

from pyspark.sql import functions as F

from starling_testing import data_dir, to_pandas
from starling import queries
from starling.operators.keys import number_in_order
from starling.operators.ranking import rank_descending, top_k_with_ties
from starling.operators.sequence import neighbor_within_key
from starling.operators.spread import spread_rows


def _rows(n_hot=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n_hot):  # one key holds most rows, with repeated timestamps
        rows.append(("hot", rnd.randint(0, 50), i, rnd.randint(0, 9)))
    for k in range(30):
        for j in range(rnd.randint(0, 4)):
            rows.append((f"k{k}", rnd.randint(0, 50), 10_000 + k * 10 + j, rnd.randint(0, 9)))
    rows.append((None, 1, 99_999, 1))
    return rows


def _brute(rows, direction):
    out = {}
    keyed = {}
    for key, t, i, v in rows:
        keyed.setdefault(key, []).append((t, i, v))
    for key, evs in keyed.items():
        evs.sort()
        for pos, (t, i, v) in enumerate(evs):
            j = pos - 1 if direction == "previous" else pos + 1
            out[i] = evs[j][2] if key is not None and 0 <= j < len(evs) else None
    return out


def test_neighbor_within_key_splits_hot_keys(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, t int, id long, v int")
    for direction in ("previous", "next"):
        got = neighbor_within_key(df, "key", ["t", "id"], ["v"], "nb", direction, num_partitions=7)
        found = {r["id"]: (r["nb"]["v"] if r["nb"] is not None else None) for r in got.collect()}
        assert found == _brute(rows, direction)


def test_number_in_order_is_contiguous(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("o")).repartition(5)
    got = number_in_order(df, "o", "k").collect()
    assert sorted((r["o"], r["k"]) for r in got) == [(o, o + 1) for o in range(500)]


def test_spread_rows_bounds_the_rows_of_a_task(spark):
    df = spark.range(0, 1000, 1, 1)
    sizes = [r["n"] for r in spread_rows(df, 300).groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert sum(sizes) == 1000 and len(sizes) == 4 and max(sizes) <= 300
    assert spread_rows(df, 1000) is df


def test_rank_descending_matches_definition(spark):
    vals = [5, 3, 5, 1, None, 3, 3]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v int")
    got = {r["i"]: r["r"] for r in rank_descending(df, "v", "r").collect()}
    for i, v in enumerate(vals):
        expect = None if v is None else 1 + sum(1 for w in vals if w is not None and w > v)
        assert got[i] == expect


def test_top_share_keeps_ties_at_the_cut(spark):
    values = [i % 40 for i in range(1000)] + [None] * 5
    df = spark.createDataFrame(list(enumerate(values)), "i int, v int").repartition(6)
    present = [v for v in values if v is not None]
    rank = {v: 1 + sum(w > v for w in present) for v in set(present)}
    for k in (1, 60, 400, 5000):
        got = sorted((r["i"], r["rank"]) for r in top_k_with_ties(df, "v", k).collect())
        assert got == [(i, rank[v]) for i, v in enumerate(values) if v is not None and rank[v] <= k]
    assert top_k_with_ties(df.where("v is null"), "v", 3).count() == 0


def test_approx_distinct_customers_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = {r["d"]: r["n"] for r in spark.read.parquet(f"{folder}/subscriber_changes.parquet")
             .groupBy(F.to_date("changed_at").alias("d")).agg(F.count_distinct("customerID").alias("n")).collect()}
    got = {r["event_date"]: r["est_customers"] for r in
           queries.approx_distinct_changed_customers_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_approx_top_payment_methods_bounds(spark):
    folder = data_dir("sf0.01")
    msgs = to_pandas(spark.read.parquet(f"{folder}/subscriber_changes.parquet")
                     .where("PaymentMethod IS NOT NULL").select("change_id", "PaymentMethod")
                     .dropDuplicates(["change_id"]))
    total = len(msgs)
    counts = msgs["PaymentMethod"].value_counts()
    got = {r["payment_method"]: r["est_changes"] for r in
           queries.approx_top_payment_methods_in_changes(spark, folder).collect()}
    for value, n in counts.items():
        if n >= 0.01 * total:
            assert value in got and abs(got[value] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert value not in got


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_neighbor_plan_range_partitions_instead_of_one_task_per_key(spark):
    df = spark.createDataFrame(_rows(), "key string, t int, id long, v int")
    out = neighbor_within_key(df, "key", ["t", "id"], ["v"], "nb")
    out.count()
    plan = _plan(out).lower()
    # Rows are split by (key, order) ranges; the only single-partition step
    # is the boundary table, one row per partition.
    assert "rangepartitioning(key" in plan


def test_core_plans_stay_in_the_jvm(spark):
    folder = data_dir("sf0.001")
    for df in (queries.clean_subscribers(spark, folder), queries.feature_view(spark, folder),
               queries.latest_change_per_customer(spark, folder), queries.churn_transitions(spark, folder)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_latest_change_takes_one_shuffle_after_combining(spark):
    plan = _plan(queries.latest_change_per_customer(spark, data_dir("sf0.001")))
    assert "partial_max_by" in plan and plan.count("Exchange") == 1


def test_lateness_reads_only_its_columns(spark):
    plan = _plan(queries.late_change_report(spark, data_dir("sf0.001")))
    assert "received_at" in plan and "customerID" not in plan and "PaymentMethod" not in plan
