"""Values that differ only in case or white space.

Such variants split one customer, or one entry of a dimension, into several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions import null_tokens_to_null
from starling.plans import sqlparts
from starling.schema import RAW_ID, RENAME, SERVICE_FLAGS

COLUMNS = (RAW_ID, "Contract", "PaperlessBilling", "PaymentMethod", "InternetService",
           *[raw for raw, name in RENAME.items() if name in SERVICE_FLAGS])


def normal_form(value: Column | str) -> Column:
    """Lower case, no outer white space, and each inner run of white space one space;
    white space is Unicode's."""
    spaced = F.regexp_replace(F.lower(value), r"(?U)\s+", " ")
    return F.trim(spaced)


def spelling_variants(extract: DataFrame, deduped: DataFrame) -> DataFrame:
    """Each value of an id or category column that has another spelling, with its
    number of rows and the spelling that most rows have.

    Values are counted before their spellings meet, so a frequent one is a single row."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), null_tokens_to_null(c).alias("value")) for c in COLUMNS])
    rows = extract.select(*COLUMNS).unionByName(deduped.select(*COLUMNS))
    counts = (rows.select(F.explode(values).alias("v")).select("v.*").where("value is not null")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
              .withColumn("normal", normal_form("value")))
    groups = counts.groupBy("column_name", "normal").agg(
        F.count(F.lit(1)).alias("spellings"), F.min_by("value", F.struct(-F.col("n_rows"), "value")).alias("main_value"))
    return (counts.join(groups.where("spellings > 1"), ["column_name", "normal"])
            .select("column_name", "value", "n_rows", "main_value"))


def removed_customers(deduped: DataFrame) -> DataFrame:
    """The normal form of the id of every customer whose last change, over all
    spellings of the id, removes them."""
    last = F.max_by("op", F.struct("changed_at", "change_id"))
    return (deduped.groupBy(normal_form("customerID").alias("normal_id")).agg(last.alias("op"))
            .where("op = 'D'").select("normal_id"))


# --- the same result stated in SQL (DuckDB) --------------------------------------------

_COLUMN_LIST = ", ".join(COLUMNS)
KEY_SPELLING_VARIANTS_SQL = (
    f"WITH rows AS (SELECT {_COLUMN_LIST} FROM subscriber_extract UNION ALL SELECT {_COLUMN_LIST} FROM subscriber_changes "
    "QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1), counts AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {sqlparts.nt(c)} AS value, count(*) AS n_rows FROM rows GROUP BY 2"
                         for c in COLUMNS)
    + f"), groups AS (SELECT *, trim(regexp_replace(lower(value), '{sqlparts.WHITE_SPACE}+', ' ', 'g')) AS normal "
    "FROM counts WHERE value IS NOT NULL) SELECT column_name, value, n_rows, first_value(value) OVER "
    "(PARTITION BY column_name, normal ORDER BY n_rows DESC, value) AS main_value FROM groups "
    "QUALIFY count(*) OVER (PARTITION BY column_name, normal) > 1")
