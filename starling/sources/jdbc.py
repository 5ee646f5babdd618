"""Table exchange with an external SQL database over JDBC.

Imports are split into parallel range reads on a numeric column; exports
write each table from all partitions at once, in batched inserts. The
connection comes from arguments or the environment (``PGHOST``/``PGPORT``
win over ``POSTGRES_HOST``/``POSTGRES_PORT``); there is no default password.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def connection_from_env(env: dict[str, str] | None = None) -> tuple[str, dict[str, str]]:
    """A PostgreSQL JDBC URL and connection properties from the environment."""
    env = dict(os.environ if env is None else env)
    host = env.get("PGHOST") or env.get("POSTGRES_HOST") or "localhost"
    port = env.get("PGPORT") or env.get("POSTGRES_PORT") or "5432"
    database = env.get("PGDATABASE") or env.get("POSTGRES_DB") or "postgres"
    props = {"driver": "org.postgresql.Driver"}
    user = env.get("PGUSER") or env.get("POSTGRES_USER")
    password = env.get("PGPASSWORD") or env.get("POSTGRES_PASSWORD")
    if user:
        props["user"] = user
    if password:
        props["password"] = password
    return f"jdbc:postgresql://{host}:{port}/{database}", props


def import_table(spark: SparkSession, url: str, table: str, split_column: str, num_partitions: int,
                 properties: dict[str, str], bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries on
    ``split_column``. Without ``bounds`` the column's min and max are asked
    of the database first (one small query)."""
    if bounds is None:
        probe = (spark.read.jdbc(url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi "
                                      f"FROM {table}) bounds", properties=properties).first())
        if probe is None or probe["lo"] is None:
            return spark.read.jdbc(url, table, properties=properties)
        bounds = (int(probe["lo"]), int(probe["hi"]))
    return spark.read.jdbc(url, table, column=split_column, lowerBound=bounds[0], upperBound=bounds[1] + 1,
                           numPartitions=num_partitions, properties=properties)


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append",
                 batch_size: int = 2000, max_connections: int | None = None) -> None:
    """Write ``df`` into ``table`` with batched inserts, one connection per
    partition (at most ``max_connections`` when given)."""
    out = df.coalesce(max_connections) if max_connections else df
    (out.write.option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table, mode=mode, properties=properties))


def export_warehouse(tables: dict[str, DataFrame], store: DataFrame, url: str, properties: dict[str, str],
                     warehouse_schema: str = "dw", store_schema: str = "fs", batch_size: int = 2000) -> dict[str, int]:
    """Copy the six warehouse tables (dimensions first) and the feature store
    (tables read from Parquet, so counting them reads only file footers);
    returns the rows of each table copied."""
    written = {}
    targets = [(f"{warehouse_schema}.{n}", df) for n, df in tables.items()]
    targets.append((f"{store_schema}.customer_features_snapshot", store))
    for name, df in targets:
        export_table(df, url, name, properties, batch_size=batch_size)
        written[name] = df.count()
    return written
