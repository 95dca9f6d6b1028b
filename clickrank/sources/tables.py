"""Reading the raw tables of a click-popularity deployment.

A deployment keeps one Parquet dataset per table in a common folder:
``click_events`` (typed clicks), ``click_messages`` (the click topic as
message envelopes), ``window_count_log`` (the window-count topic) and
``order_lines`` (order history). Readers select columns by name and widen
integers, so a producer that writes 32-bit ids or reorders columns is read
the same way; Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table's Parquet data inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any table of the folder, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_click_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed raw clicks table."""
    return _conform(read_table(spark, tables_dir, "click_events"), schemas.CLICK)


def read_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order history, one row per product of an order."""
    return _conform(read_table(spark, tables_dir, "order_lines"), schemas.ORDER_LINE)


def read_click_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click topic as envelopes ``(value, partition, offset, timestamp)``."""
    return _conform(read_table(spark, tables_dir, "click_messages"), schemas.ENVELOPE)


def read_window_count_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window-count topic as envelopes ``(value, partition, offset, timestamp)``."""
    return _conform(read_table(spark, tables_dir, "window_count_log"), schemas.ENVELOPE)


TABLE_NAMES = ["click_events", "click_messages", "window_count_log", "order_lines"]


def register_tables(spark: SparkSession, tables_dir: str) -> None:
    """Register the folder's tables as temporary views named after them, so
    jobs and ad-hoc SQL can read them by name."""
    readers = {"click_events": read_click_events, "click_messages": read_click_messages,
               "window_count_log": read_window_count_log, "order_lines": read_order_lines}
    for name in TABLE_NAMES:
        readers[name](spark, tables_dir).createOrReplaceTempView(name)
