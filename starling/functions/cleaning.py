"""Column expressions that turn landed text into typed values.

Numeric text is parsed in two staged projections (``with_parsed_numbers``)
so each value is stripped and matched once; the ``parsed_*`` expressions
then read those columns.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.schema import NULL_TOKENS, NUMBER_PATTERN, STRIP_PATTERN

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: Column | str) -> Column:
    """Null when the text is null or exactly one of the null tokens."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def is_number_text(c: Column | str) -> Column:
    return _col(c).rlike(NUMBER_PATTERN)


def churn_label(c: Column | str) -> Column:
    """1 when the stripped, lower-cased text is 'yes'; otherwise 0, null included."""
    return F.lower(strip(_col(c))).eqNullSafe("yes").cast("short")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def resolve_date(value: str | None) -> Column:
    """A snapshot date: an ISO date (a time part is ignored), or the session's
    current date when unset or empty."""
    if value is None or str(value).strip() == "":
        return F.current_date()
    text = str(value).strip()
    day = text[:10]
    if len(day) != 10 or day[4] != "-" or day[7] != "-" or (len(text) > 10 and text[10] not in " T"):
        raise ValueError(f"not an ISO date: {value!r}")
    return F.to_date(F.lit(day))


def with_parsed_numbers(df: DataFrame, columns) -> DataFrame:
    """Add, for each raw column ``c``, ``_s_<c>`` (null tokens removed,
    stripped) and ``_d_<c>`` (its number, null unless the text is one).

    Two projections, so each value is stripped and matched once; checks and
    conversions then refer to these columns instead of repeating the
    expressions (the optimizer does not merge a projection into the next
    one when that would repeat a costly expression)."""
    stripped = df.select("*", *[strip(null_tokens_to_null(c)).alias(f"_s_{c}") for c in columns])
    return stripped.select("*", *[
        F.when(is_number_text(f"_s_{c}"), F.col(f"_s_{c}").try_cast("double")).alias(f"_d_{c}") for c in columns])


def parsed_is_whole(c: str) -> Column:
    """Over ``with_parsed_numbers``: null when null, else whether the text is
    a whole number within int range."""
    d = F.col(f"_d_{c}")
    ok = d.isNotNull() & (d == F.floor(d)) & d.between(INT_MIN, INT_MAX)
    return F.when(F.col(f"_s_{c}").isNotNull(), F.coalesce(ok, F.lit(False)))


def parsed_is_number(c: str) -> Column:
    return F.when(F.col(f"_s_{c}").isNotNull(), F.col(f"_d_{c}").isNotNull())


def parsed_whole_or_fail(c: str) -> Column:
    ok = parsed_is_whole(c)
    return (F.when(ok.isNull(), F.lit(None).cast("int")).when(ok, F.col(f"_d_{c}").cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit(f"{c} is not a whole number: "), F.col(c)))))


def parsed_number_or_fail(c: str) -> Column:
    ok = parsed_is_number(c)
    return (F.when(ok.isNull(), F.lit(None).cast("double")).when(ok, F.col(f"_d_{c}"))
            .otherwise(F.raise_error(F.concat(F.lit(f"{c} is not a number: "), F.col(c)))))


def parsed_whole_or_null(c: str) -> Column:
    return F.when(parsed_is_whole(c), F.col(f"_d_{c}").cast("int"))


def parsed_number_or_null(c: str) -> Column:
    return F.col(f"_d_{c}")
