"""Full-refresh catalog tables stored as Parquet at explicit locations.

Each table lives at ``<warehouse>/<namespace>/<table>`` and is registered in
the session catalog under ``namespace.table``. Passing the location
explicitly makes a refresh work in a new session over data an earlier session
left behind. A Parquet overwrite is not atomic: readers during the write may
see a partial table, and a failed write leaves the old files removed. Every
refresh recomputes the whole table from its inputs, so re-running it after a
failure gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.session import work_path


def default_warehouse(spark: SparkSession) -> str:
    """The warehouse folder used when a job is given none: under the
    session's shared checkpoint folder."""
    return work_path(spark, "warehouse")


def table_location(warehouse: str, name: str) -> str:
    namespace, _, table = name.rpartition(".")
    return "/".join(p for p in [warehouse.rstrip("/"), namespace or "default", table] if p)


def ensure_namespaces(spark: SparkSession, warehouse: str, *namespaces: str) -> None:
    """Create catalog namespaces (databases) if absent."""
    for ns in namespaces:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{warehouse.rstrip('/')}/{ns}'")


def overwrite_table(df: DataFrame, name: str, warehouse: str) -> DataFrame:
    """Replace all rows of table ``name`` (``namespace.table``) with ``df``,
    creating it when absent, and return the table as now stored.

    An empty ``df`` leaves an existing, empty table with ``df``'s schema.
    """
    spark = df.sparkSession
    namespace = name.rpartition(".")[0]
    if namespace:
        ensure_namespaces(spark, warehouse, namespace)
    (df.write.mode("overwrite").format("parquet")
     .option("path", table_location(warehouse, name)).saveAsTable(name))
    spark.catalog.refreshTable(name)
    return spark.table(name)


def append_table(df: DataFrame, name: str, warehouse: str) -> None:
    """Append ``df`` to table ``name``, creating it when absent."""
    spark = df.sparkSession
    namespace = name.rpartition(".")[0]
    if namespace:
        ensure_namespaces(spark, warehouse, namespace)
    (df.write.mode("append").format("parquet")
     .option("path", table_location(warehouse, name)).saveAsTable(name))
