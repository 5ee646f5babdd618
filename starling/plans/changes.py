"""The subscriber change feed: de-duplication, latest state, merge into the
extract, type-2 history, lateness, activity and churn transitions.

A change is one ``change_id``; when it was delivered more than once, the
copy received first stands for it (copies agree except in ``received_at``).
A customer is ``customerID`` exactly as landed. A customer's changes are
ordered by ``changed_at``, ties by ``change_id``.

The feed is skewed (one test line can hold a large share of all rows), so
per-customer work is either a partially aggregated ``groupBy`` (latest
change, counts) or goes through ``neighbor_within_key``, which splits hot
customers across tasks; only customers with a bounded number of changes are put
in order by one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions import churn_label, utc_date
from starling.operators.keys import first_by_order
from starling.operators.ranking import top_k_with_ties
from starling.operators.sequence import neighbor_within_key
from starling.plans import sqlparts
from starling.plans.star import with_position
from starling.schema import CHANGE_COLUMNS, RAW_ATTRIBUTES
from starling.sources.tables import select_raw_columns

DEFAULT_EXTRACT_TIME = _dt.datetime(2026, 12, 31, 0, 0, 0, tzinfo=_dt.timezone.utc)
# Sorts an extract row before any change made at the same instant.
BASE_SEQ = -(2 ** 63 - 1)
LATE_AFTER_SECONDS = 3600
# A customer with more events than this isn't put in order by one task.
BUSY_CUSTOMER = 100_000


def dedupe_changes(changes: DataFrame, columns: Sequence[str] = CHANGE_COLUMNS) -> DataFrame:
    """One row per change id: the copy with the earliest ``received_at``.
    Copies are combined map-side, so repeated deliveries shrink before the
    shuffle. Only change_id and the other ``columns`` are read and shuffled."""
    others = [c for c in columns if c != "change_id"]
    first = F.min_by(F.struct(*others), F.col("received_at")).alias("_c")
    return changes.groupBy("change_id").agg(first).select("change_id", *[F.col(f"_c.{c}").alias(c) for c in others])


def latest_change_per_customer(changes: DataFrame) -> DataFrame:
    """Each customer's last change (latest ``changed_at``, larger id on a tie).
    Of repeated deliveries the one received first counts, which the order
    settles in the same shuffle."""
    others = [c for c in CHANGE_COLUMNS if c != "customerID"]
    order = F.struct("changed_at", "change_id", (-F.unix_micros("received_at")).alias("earliest"))
    last = F.max_by(F.struct(*others), order).alias("_c")
    return (changes.groupBy("customerID").agg(last)
            .select("customerID", *[F.col(f"_c.{c}").alias(c) for c in others]))


def extract_base(raw: DataFrame, attributes: Sequence[str] = RAW_ATTRIBUTES) -> DataFrame:
    """Each extract customer's first row in file order, raw attributes as landed."""
    raw = select_raw_columns(raw, ("src_file", "src_line"))
    return first_by_order(with_position(raw), ["customerID"], list(attributes), ["pos"])


def apply_subscriber_changes(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Current raw record of every live customer: the extract's first row,
    replaced by the attributes of the customer's last change when that is
    an insert or update; customers whose last change is a delete are gone."""
    base = extract_base(raw)
    last = latest_change_per_customer(changes).select(
        F.col("customerID").alias("_id"), "op", "change_id", "changed_at",
        *[F.col(c).alias(f"_n_{c}") for c in RAW_ATTRIBUTES])
    joined = base.join(last, base["customerID"] == last["_id"], "full_outer")
    upsert = F.col("op").isin("I", "U")
    in_base = F.col("customerID").isNotNull()
    keep = upsert | (in_base & (F.col("op").isNull() | ~F.col("op").isin("I", "U", "D")))
    return joined.where(keep).select(
        F.coalesce("customerID", "_id").alias("customer_id"),
        *[F.when(upsert, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) for c in RAW_ATTRIBUTES],
        F.when(upsert, F.col("change_id")).alias("last_change_id"),
        F.when(upsert, F.col("changed_at")).alias("last_changed_at"))


def records_by_day(raw: DataFrame, changes: DataFrame, days: Sequence[_dt.date]) -> DataFrame:
    """Each customer's raw records at the ends of ``days`` (all UTC days that changes
    fall on, in order), one row for each run of days with the same record.

    The result looks like an extract: ``src_file`` is the record's first day and
    ``src_line`` the number of ``days`` for which it stands. Customers who are
    removed by a day have no record for it."""
    order = F.struct("changed_at", "change_id", (-F.unix_micros("received_at")).alias("earliest"))
    last = changes.groupBy("customerID", utc_date("changed_at").alias("day")).agg(
        F.max_by(F.struct("op", *RAW_ATTRIBUTES), order).alias("_c"))
    before = F.lit("0001-01-01").cast("date")
    records = last.select("customerID", "day", "_c.*").unionByName(
        extract_base(raw).select("customerID", before.alias("day"), F.lit("B").alias("op"), *RAW_ATTRIBUTES))
    # At most one row a day and customer, so a busy customer is no large group.
    until = F.lead("day").over(Window.partitionBy("customerID").orderBy("day"))
    standing = F.filter(F.array(*map(F.lit, days)).cast("array<date>"),
                        lambda d: (d >= F.col("day")) & (F.col("until").isNull() | (d < F.col("until"))))
    return (records.withColumn("until", until).where("op <> 'D'").withColumn("_days", standing).where(F.size("_days") > 0)
            .select("customerID", *RAW_ATTRIBUTES, F.col("_days")[0].cast("string").alias("src_file"),
                    F.size("_days").cast("long").alias("src_line")))


def _events(raw: DataFrame, deduped: DataFrame, base_time: _dt.datetime | None,
            attributes: Sequence[str] = RAW_ATTRIBUTES) -> DataFrame:
    """Extract base rows (op 'B', at ``base_time``) and changes with a known
    op, as one ordered event stream per customer."""
    base = extract_base(raw, attributes)
    t0 = base_time or DEFAULT_EXTRACT_TIME
    if t0.tzinfo is None:
        t0 = t0.replace(tzinfo=_dt.timezone.utc)
    ts = F.timestamp_micros(F.lit(int(t0.timestamp() * 1_000_000)))
    base_events = base.select(
        "customerID", ts.alias("ts"), F.lit(BASE_SEQ).cast("long").alias("seq"), F.lit("B").alias("op"),
        F.lit(None).cast("string").alias("source"), *attributes)
    change_events = deduped.where(F.col("op").isin("I", "U", "D")).select(
        "customerID", F.col("changed_at").alias("ts"), F.col("change_id").alias("seq"), "op", "source",
        *attributes)
    return base_events.unionByName(change_events)


def record_digest() -> Column:
    """SHA-256, as bytes, of the 20 attributes that tells null from text: records with
    equal digests are equal."""
    parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in RAW_ATTRIBUTES]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def customer_events(raw: DataFrame, deduped: DataFrame, extract_time: _dt.datetime | None = None) -> DataFrame:
    """What a customer's history is made of: the first extract row, at
    ``extract_time``, and all changes, each with its raw record."""
    return _events(raw, deduped, extract_time).drop("source")


def busy_customers(events: DataFrame, limit: int) -> list[str]:
    """Customers with more than ``limit`` events, such as test lines: too many to order
    in one task. There is at most one for every ``limit`` events."""
    counts = events.groupBy("customerID").agg(F.count(F.lit(1)).alias("n"))
    return [r["customerID"] for r in counts.where(F.col("n") > limit).where("customerID is not null").collect()]


def history_of(events: DataFrame, *near: str) -> DataFrame:
    """Type-2 versions of each customer's raw record with validity intervals.

    A version opens at the extract row, at an insert or update that differs from the
    open version, or at one when no version is open; it closes at the next opening or
    delete. Each customer's events are ordered in one task, with their records; for
    customers with very many, see ``history_of_busy``. ``near`` names columns that
    follow from customerID and stay in the result: rows that are dealt out by them
    aren't moved again."""
    here = Window.partitionBy(*near, "customerID").orderBy("ts", "seq")
    known = F.col("customerID").isNotNull()
    record = F.struct(*RAW_ATTRIBUTES)
    compared = events.select("*", F.when(known, F.lag("op").over(here)).alias("before"),
                             F.lag(record).over(here).eqNullSafe(record).alias("same"))
    no_open = F.col("before").isNull() | (F.col("before") == "D")
    bounds = compared.where(F.when(F.col("op") == "D", ~no_open).otherwise(no_open | ~F.col("same")))
    following = F.when(known, F.lead(F.struct("ts")).over(here))
    return bounds.withColumn("nxt", following).where(F.col("op") != "D").select(
        F.col("customerID").alias("customer_id"), F.col("ts").alias("valid_from"),
        F.col("nxt.ts").alias("valid_to"), F.col("nxt").isNull().alias("is_current"), *RAW_ATTRIBUTES, *near)


def history_of_busy(events: DataFrame) -> DataFrame:
    """``history_of`` for customers with any number of events, whose order is made out
    in many tasks. Events are ordered with a digest in place of their record, which
    joins only the versions."""
    slim = events.select("customerID", "ts", "seq", "op", record_digest().alias("digest"))
    with_prev = neighbor_within_key(slim, "customerID", ["ts", "seq"], ["op", "digest"], "prev")
    no_open = F.col("prev").isNull() | (F.col("prev.op") == "D")
    opens = (F.col("op") != "D") & (no_open | (F.col("digest") != F.col("prev.digest")))
    closes_only = (F.col("op") == "D") & ~no_open
    bounds = with_prev.where(opens | closes_only).select("customerID", "ts", "seq", "op")
    with_next = neighbor_within_key(bounds, "customerID", ["ts", "seq"], ["ts"], "nxt", direction="next")
    versions = with_next.where(F.col("op") != "D").select(F.col("customerID").alias("_id"), F.col("seq").alias("_seq"), "nxt")
    return events.join(versions, (F.col("seq") == F.col("_seq")) & F.col("customerID").eqNullSafe(F.col("_id"))).select(
        F.col("customerID").alias("customer_id"), F.col("ts").alias("valid_from"),
        F.col("nxt.ts").alias("valid_to"), F.col("nxt").isNull().alias("is_current"), *RAW_ATTRIBUTES)


def customer_scd2_history(raw: DataFrame, deduped: DataFrame,
                          extract_time: _dt.datetime | None = None) -> DataFrame:
    """The type-2 history of an extract and all changes since, from scratch."""
    return history_of_busy(customer_events(raw, deduped, extract_time))


def churn_transitions(raw: DataFrame, deduped: DataFrame) -> DataFrame:
    """Inserts/updates labelled churned whose previous state (the previous
    change, else the extract row) is absent, a delete, or not churned."""
    events = _events(raw, deduped, None, ["Churn"]).withColumn("label", churn_label("Churn"))
    with_prev = neighbor_within_key(events, "customerID", ["ts", "seq"], ["op", "label"], "prev")
    before_ok = F.col("prev").isNull() | (F.col("prev.op") == "D") | (F.col("prev.label") == 0)
    hit = F.col("op").isin("I", "U") & (F.col("label") == 1) & before_ok
    return with_prev.where(hit).select(F.col("seq").alias("change_id"), F.col("customerID").alias("customer_id"),
                                       F.col("ts").alias("changed_at"), "source")


def change_bursts(changes: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Runs of two or more changes of a customer, each at most ``gap`` after the one
    before: their first and last time, changes, sources, and changes that repeat the
    operation and record of the change before. Repeated deliveries count once.

    Digests stand for the records from the start, so that no record is shuffled.
    Changes of a run are summed up where they lie before a customer's runs meet."""
    digest = F.unhex(F.sha2(F.concat(F.encode(F.coalesce("op", F.lit("")), "UTF-8"), F.encode(F.lit(" "), "UTF-8"), record_digest()), 256))
    columns = ("customerID", "changed_at", "source", "digest")
    slim = dedupe_changes(changes.withColumn("digest", digest), columns)
    compared = neighbor_within_key(slim, "customerID", ["changed_at", "change_id"], ["changed_at", "digest"], "prev")
    near = F.col("changed_at") <= F.col("prev.changed_at") + F.expr(f"INTERVAL {gap}")
    idle = near & (F.col("digest") == F.col("prev.digest"))
    return (compared.groupBy("customerID", F.session_window("changed_at", gap))
            .agg(F.min("changed_at").alias("started_at"), F.max("changed_at").alias("ended_at"),
                 F.count(F.lit(1)).alias("n_changes"), F.size(F.collect_set("source")).cast("long").alias("n_sources"),
                 F.count_if(idle).alias("n_idle")).where("n_changes > 1")
            .select(F.col("customerID").alias("customer_id"), "started_at", "ended_at", "n_changes", "n_sources", "n_idle"))


def late_change_report(deduped: DataFrame) -> DataFrame:
    delay = (F.unix_micros("received_at") - F.unix_micros("changed_at")) / F.lit(1_000_000.0)
    return (deduped.select(utc_date("changed_at").alias("event_date"), "source", delay.alias("delay"))
            .groupBy("event_date", "source")
            .agg(F.count(F.lit(1)).alias("n_changes"), F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("n_late"),
                 F.max("delay").alias("max_delay_seconds")))


def change_counts_topk_customers(deduped: DataFrame, k: int = 20) -> DataFrame:
    per_customer = deduped.groupBy("customerID").agg(
        F.count(F.lit(1)).alias("n_changes"), F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"))
    top = top_k_with_ties(per_customer, "n_changes", k, "rank")
    return top.select(F.col("customerID").alias("customer_id"), "n_changes", "first_changed_at",
                      "last_changed_at", "rank")


def approx_distinct_changed_customers_daily(changes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers changed per UTC day."""
    return (changes.groupBy(utc_date("changed_at").alias("event_date"))
            .agg(F.approx_count_distinct("customerID", rsd).cast("double").alias("est_customers")))


def approx_top_payment_methods(changes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Payment-method values set by at least ``min_share`` of the change
    messages that set one.

    A frequent-items sketch (one pass, bounded memory per task) proposes at
    most 1/support candidates, with support half the wanted share so that
    no frequent value is missed; a second pass counts only those candidates
    exactly, so sketch false positives are dropped."""
    msgs = (changes.where(F.col("PaymentMethod").isNotNull())
            .select("change_id", "PaymentMethod").dropDuplicates(["change_id"]).persist())
    total = msgs.count()
    if total == 0:
        return msgs.select(F.col("PaymentMethod").alias("payment_method"),
                           F.lit(0.0).alias("est_changes")).limit(0)
    candidates = msgs.stat.freqItems(["PaymentMethod"], support=min_share / 2).first()[0]
    counted = (msgs.where(F.col("PaymentMethod").isin(*candidates)).groupBy("PaymentMethod")
               .agg(F.count(F.lit(1)).cast("double").alias("est_changes")))
    return (counted.where(F.col("est_changes") >= F.lit(min_share * total))
            .select(F.col("PaymentMethod").alias("payment_method"), "est_changes"))


# --- the same results stated in SQL (DuckDB) ------------------------------------------

_DEDUP = ("dedup AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) "
          "AS rn FROM subscriber_changes) WHERE rn = 1)")
_COLS = ", ".join(CHANGE_COLUMNS)
_ATTRS = ", ".join(RAW_ATTRIBUTES)

DEDUPE_CHANGES_SQL = f"WITH {_DEDUP} SELECT {_COLS} FROM dedup"

LATEST_CHANGE_PER_CUSTOMER_SQL = (
    f"WITH {_DEDUP} SELECT customerID, change_id, op, changed_at, received_at, source, {_ATTRS} FROM "
    "(SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) AS r "
    "FROM dedup) WHERE r = 1")

_BASE = ("base AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY src_file, "
         "src_line) AS r FROM subscriber_extract) WHERE r = 1)")

APPLY_SUBSCRIBER_CHANGES_SQL = (
    f"WITH {_DEDUP}, {_BASE}, last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerID "
    "ORDER BY changed_at DESC, change_id DESC) AS r FROM dedup) WHERE r = 1) "
    "SELECT coalesce(b.customerID, l.customerID) AS customer_id, "
    + ", ".join(f"CASE WHEN l.op IN ('I', 'U') THEN l.{c} ELSE b.{c} END AS {c}" for c in RAW_ATTRIBUTES)
    + ", CASE WHEN l.op IN ('I', 'U') THEN l.change_id END AS last_change_id, "
    "CASE WHEN l.op IN ('I', 'U') THEN l.changed_at END AS last_changed_at "
    "FROM base b FULL OUTER JOIN last l ON l.customerID = b.customerID "
    "WHERE l.op IN ('I', 'U') OR (b.customerID IS NOT NULL AND (l.op IS NULL OR l.op NOT IN ('I', 'U', 'D')))")

_EVENTS = (
    f"ev AS (SELECT customerID, TIMESTAMPTZ '2026-12-31 00:00:00+00' AS ts, CAST(-9223372036854775807 AS BIGINT) AS seq, "
    f"'B' AS op, CAST(NULL AS VARCHAR) AS source, {_ATTRS} FROM base "
    f"UNION ALL SELECT customerID, changed_at, change_id, op, source, {_ATTRS} FROM dedup "
    "WHERE op IN ('I', 'U', 'D'))")

CUSTOMER_SCD2_HISTORY_SQL = (
    f"WITH {_DEDUP}, {_BASE}, {_EVENTS}, "
    "p AS (SELECT *, lag(op) OVER w AS p_op, "
    + ", ".join(f"lag({c}) OVER w AS p_{c}" for c in RAW_ATTRIBUTES)
    + ", row_number() OVER w AS k FROM ev WINDOW w AS (PARTITION BY customerID ORDER BY ts, seq)), "
    "f AS (SELECT *, op IN ('B', 'I', 'U') AND (k = 1 OR p_op = 'D' OR NOT ("
    + " AND ".join(f"{c} IS NOT DISTINCT FROM p_{c}" for c in RAW_ATTRIBUTES)
    + ")) AS opens, op = 'D' AND k > 1 AND p_op <> 'D' AS closes FROM p), "
    "b AS (SELECT *, lead(ts) OVER (PARTITION BY customerID ORDER BY ts, seq) AS nts FROM f WHERE opens OR closes) "
    f"SELECT customerID AS customer_id, ts AS valid_from, nts AS valid_to, nts IS NULL AS is_current, {_ATTRS} "
    "FROM b WHERE op <> 'D'")

CHURN_TRANSITIONS_SQL = (
    f"WITH {_DEDUP}, {_BASE}, {_EVENTS}, "
    f"p AS (SELECT *, {sqlparts.label('Churn')} AS label, lag(op) OVER w AS p_op, "
    f"lag({sqlparts.label('Churn')}) OVER w AS p_label, row_number() OVER w AS k FROM ev "
    "WINDOW w AS (PARTITION BY customerID ORDER BY ts, seq)) "
    "SELECT seq AS change_id, customerID AS customer_id, ts AS changed_at, source FROM p "
    "WHERE op IN ('I', 'U') AND label = 1 AND (k = 1 OR p_op = 'D' OR p_label = 0)")

CHANGE_BURSTS_SQL = (
    f"WITH {_DEDUP}, p AS (SELECT *, lag(changed_at) OVER w AS p_at, op IS NOT DISTINCT FROM lag(op) OVER w AND "
    + " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in RAW_ATTRIBUTES)
    + " AS same FROM dedup WINDOW w AS (PARTITION BY customerID ORDER BY changed_at, change_id)), "
    "f AS (SELECT *, coalesce(changed_at <= p_at + INTERVAL 30 MINUTE, false) AS near FROM p), "
    "r AS (SELECT *, count_if(NOT near) OVER (PARTITION BY customerID ORDER BY changed_at, change_id) AS run FROM f) "
    "SELECT customerID AS customer_id, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS n_changes, "
    "count(DISTINCT source) AS n_sources, count_if(near AND same) AS n_idle FROM r GROUP BY customerID, run HAVING count(*) > 1")

LATE_CHANGE_REPORT_SQL = (
    f"WITH {_DEDUP} SELECT CAST(timezone('UTC', changed_at) AS DATE) AS event_date, source, "
    "count(*) AS n_changes, count_if(epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS n_late, "
    "max((epoch_us(received_at) - epoch_us(changed_at)) / 1000000.0) AS max_delay_seconds "
    "FROM dedup GROUP BY 1, 2")

CHANGE_COUNTS_TOPK_CUSTOMERS_SQL = (
    f"WITH {_DEDUP} SELECT customer_id, n_changes, first_changed_at, last_changed_at, rank FROM ("
    "SELECT customerID AS customer_id, count(*) AS n_changes, min(changed_at) AS first_changed_at, "
    "max(changed_at) AS last_changed_at, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank "
    "FROM dedup GROUP BY customerID) WHERE rank <= 20")
