"""Upkeep of the warehouse and the feature store: erasing customers and freeing storage.

Files are removed only if this process wrote them (see ``sinks.folders``). Both jobs
return the paths of earlier runs' files that hold erased or replaced rows, for
whoever owns the storage to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.plans.changes import dedupe_changes
from starling.plans.spelling import normal_form, removed_customers
from starling.schema import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from starling.sinks.feature_store import STORED_SCHEMA, FeatureStore
from starling.sinks.folders import find_folders
from starling.sinks.warehouse import Warehouse


def erase_removed_customers(changes: DataFrame, warehouse: Warehouse, store: FeatureStore) -> list[str]:
    """Erase every customer whose last change removes them, under all spellings of
    their id, from the customer dimension, the fact and all stored dates.

    The warehouse is published again without them, then all dates of the store are
    replaced in one commit, then replaced files are removed. A stopped run can be
    repeated. Returns the folders of earlier runs that still hold erased rows."""
    removed = removed_customers(dedupe_changes(changes, ("customerID", "op", "changed_at"))).persist()

    def without_removed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("normal_id", normal_form("customer_id")).join(removed, "normal_id", "left_anti").drop("normal_id")

    tables = warehouse.read()
    if tables is not None:
        warehouse.publish(tables | {t: without_removed(tables[t]) for t in ("dim_customer", "fact_customer_churn")})
    dates = sorted(store.current_versions())
    if dates:
        store.replace_dates(without_removed(store.read()), dates)
    removed.unpersist()
    return remove_superseded(warehouse, store)


def remove_superseded(warehouse: Warehouse, store: FeatureStore) -> list[str]:
    """Free the storage of replaced loads, replaced versions of dates and stopped runs.
    Nothing that a reader can see changes, and a second run finds nothing more to
    remove. No load or snapshot may be running. Returns earlier runs' folders that
    could go, too."""
    return warehouse.remove_superseded() + store.remove_superseded()


def stored_rows(spark: SparkSession, warehouse: Warehouse, store: FeatureStore) -> DataFrame:
    """Per table the rows that readers see and the rows in all its files in storage."""
    def count(schema, pattern: str) -> int:
        return spark.read.schema(schema).parquet(pattern).count() if find_folders(spark, pattern) else 0

    tables = warehouse.read() or {}
    rows = [(f"dw.{name}", tables[name].count() if tables else 0,
             count(WAREHOUSE_SCHEMAS[name], f"{warehouse.root}/loads/*/{name}")) for name in WAREHOUSE_TABLES]
    rows.append(("fs.customer_features_snapshot", store.read().count(), count(STORED_SCHEMA, f"{store.path}/version=*/as_of_date=*")))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, stored_rows bigint")
