"""Catalog names for the published tables.

Jobs always read through the warehouse's commit log and the store's path;
the catalog entries are a convenience for SQL users. ``register`` points the
``dw.*`` names at the newest committed load and ``fs.customer_features_snapshot``
at the store, recovering its date partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starling.schema import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from starling.sinks.feature_store import STORED_SCHEMA, FeatureStore
from starling.sinks.warehouse import Warehouse

SNAPSHOT_TABLE = "customer_features_snapshot"
# Customers whose contract has changed since the latest stored snapshot.
CHANGED_CONTRACTS_QUERY = """
SELECT c.customer_id, s.contract AS old_contract, k.contract AS new_contract, c.tenure, c.churn
FROM dw.fact_customer_churn c
JOIN dw.dim_contract k ON k.contract_sk = c.contract_sk
JOIN fs.customer_features_snapshot s ON s.customer_id = c.customer_id AND s.contract <> k.contract
WHERE s.as_of_date = (SELECT max(as_of_date) FROM fs.customer_features_snapshot)
"""


def _quote_path(path: str) -> str:
    return path.replace("'", "\\'")


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _create_snapshot_table(spark: SparkSession, table: str, store: FeatureStore) -> None:
    """A table partitioned by date, each partition at the date's current version."""
    spark.sql(f"CREATE TABLE {table} ({_columns(STORED_SCHEMA)}) USING parquet PARTITIONED BY (as_of_date) "
              f"LOCATION '{_quote_path(store.path)}'")
    for day, version in store.current_versions().items():
        folder = f"{store.path}/version={version}/as_of_date={day.isoformat()}"
        spark.sql(f"ALTER TABLE {table} ADD PARTITION (as_of_date = DATE'{day.isoformat()}') LOCATION '{_quote_path(folder)}'")


def create_tables(spark: SparkSession, warehouse: Warehouse, store: FeatureStore,
                  warehouse_db: str = "dw", store_db: str = "fs") -> None:
    """Create each of the seven tables that the catalog lacks, so that all answer SQL
    before the first load.

    A new warehouse table shows the published load or, before the first, is empty; the
    snapshot table shows the store. Existing tables keep their rows. A load that
    follows is shown after ``register``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {warehouse_db}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {store_db}")
    load_id = warehouse.latest_load()
    for name in WAREHOUSE_TABLES:
        path = warehouse.table_path(load_id, name) if load_id else f"{warehouse.root}/empty/{name}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {warehouse_db}.{name} ({_columns(WAREHOUSE_SCHEMAS[name])}) USING parquet "
                  f"LOCATION '{_quote_path(path)}'")
    store.create()
    if not spark.catalog.tableExists(f"{store_db}.{SNAPSHOT_TABLE}"):
        _create_snapshot_table(spark, f"{store_db}.{SNAPSHOT_TABLE}", store)


def describe_tables(spark: SparkSession, warehouse_db: str = "dw", store_db: str = "fs") -> DataFrame:
    """One row per column of the seven tables as the catalog has them, with each
    table's number of rows. The snapshot date is listed first."""
    described = []
    for db, name in [*((warehouse_db, t) for t in WAREHOUSE_TABLES), (store_db, SNAPSHOT_TABLE)]:
        table = spark.table(f"{db}.{name}")
        columns = sorted(table.schema.fields, key=lambda f: f.name != "as_of_date")
        rows = table.count()
        described += [(f"{db}.{name}", i, f.name, f.dataType.simpleString(), rows) for i, f in enumerate(columns, 1)]
    return spark.createDataFrame(
        described, "table_name string, position int, column_name string, column_type string, row_count bigint")


def register(spark: SparkSession, warehouse: Warehouse, store: FeatureStore,
             warehouse_db: str = "dw", store_db: str = "fs") -> None:
    """Point the seven tables at the load published last and at the store's current dates."""
    create_tables(spark, warehouse, store, warehouse_db, store_db)
    load_id = warehouse.latest_load()
    if load_id is not None:
        for name in WAREHOUSE_TABLES:
            spark.sql(f"ALTER TABLE {warehouse_db}.{name} SET LOCATION '{_quote_path(warehouse.table_path(load_id, name))}'")
            spark.catalog.refreshTable(f"{warehouse_db}.{name}")
    spark.sql(f"DROP TABLE {store_db}.{SNAPSHOT_TABLE}")
    _create_snapshot_table(spark, f"{store_db}.{SNAPSHOT_TABLE}", store)


def query_warehouse(spark: SparkSession, text: str, warehouse: Warehouse, store: FeatureStore) -> DataFrame:
    """Answer one SQL query over the seven tables, all of the warehouse's from the load
    that is published last now. Text that is not a single query is refused by the
    parser, because only a query can stand in a FROM clause."""
    register(spark, warehouse, store)
    return spark.sql(f"SELECT * FROM (\n{text.strip().rstrip(';')}\n)")
