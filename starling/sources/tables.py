"""Readers for the landed tables: the subscriber extract, the change feed and
the stored feature snapshots. Each takes the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.schema import CHANGE_COLUMNS, RAW_ATTRIBUTES, RAW_ID, RAW_ID_ALIASES, SNAPSHOT_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def select_raw_columns(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Pick the 21 raw columns by header name (case-insensitive), accepting
    ``customerID`` or ``customer_id`` for the id, and fail before anything is
    read if one is missing. The id comes out as ``customerID``."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = []
    id_col = next((by_lower[a.lower()] for a in RAW_ID_ALIASES if a.lower() in by_lower), None)
    if id_col is None:
        missing.append(RAW_ID)
    picked = []
    for name in RAW_ATTRIBUTES + extra:
        actual = by_lower.get(name.lower())
        if actual is None:
            missing.append(name)
        else:
            picked.append(F.col(f"`{actual}`").alias(name))
    if missing:
        raise ValueError(f"extract lacks required columns: {', '.join(missing)}")
    return df.select(F.col(f"`{id_col}`").alias(RAW_ID), *picked)


def read_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The subscriber extract: raw text columns plus ``src_file``/``src_line``,
    whose order is the extract's file order."""
    return select_raw_columns(read_table(spark, folder, "subscriber_extract"), ("src_file", "src_line"))


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "subscriber_changes").select(*CHANGE_COLUMNS)


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_snapshots").select(*SNAPSHOT_COLUMNS)
