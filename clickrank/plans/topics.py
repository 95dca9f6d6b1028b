"""Decoding and quarantining the two topics kept in a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.plans import duckdb_text as D
from clickrank.sources import messages
from clickrank.sources.tables import read_click_messages, read_window_count_log


def decode_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed clicks of the click topic, one row per message."""
    return messages.decode_clicks(read_click_messages(spark, tables_dir))


def decode_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the window-count log, one per message."""
    return messages.decode_aggregates(read_window_count_log(spark, tables_dir))


def invalid_click_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-topic messages that are not click objects, with the reason."""
    return messages.invalid_click_messages(read_click_messages(spark, tables_dir))


def invalid_aggregate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window-count messages the ranking skips or drops, with the reason."""
    return messages.invalid_aggregate_messages(read_window_count_log(spark, tables_dir))


# Reference statements (DuckDB) for the queries above, used by the tests.
DECODE_CLICKS_SQL = f"""WITH {D.CLICK_OBJECTS}
SELECT "partition", "offset", event_id, user_id, product_id, category, event_ts_ms, event_ts
FROM click_objects"""

DECODE_AGGREGATES_SQL = f"""WITH {D.AGG_OBJECTS}
SELECT "partition", "offset", product_id, window_start_ms, window_end_ms, click_count
FROM agg_objects"""

INVALID_CLICK_MESSAGES_SQL = """SELECT DISTINCT "partition", "offset", "timestamp", value,
  CASE WHEN value IS NULL THEN 'null' WHEN NOT json_valid(value) THEN 'invalid_json'
       ELSE 'not_object' END AS reason
FROM click_messages
WHERE value IS NULL OR NOT json_valid(value)
   OR COALESCE(CASE WHEN json_valid(value) THEN json_type(value) <> 'OBJECT' END, TRUE)"""

INVALID_AGGREGATE_MESSAGES_SQL = f"""SELECT DISTINCT "partition", "offset", value, reason FROM (
  SELECT "partition", "offset", value,
    CASE WHEN NOT {D.IS_OBJECT} THEN 'not_object'
         WHEN {D.loose_long('product_id')} IS NULL OR {D.loose_long('click_count')} IS NULL
         THEN 'incomplete' END AS reason
  FROM window_count_log) t
WHERE reason IS NOT NULL"""
