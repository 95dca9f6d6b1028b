"""The pipeline's building blocks run on their own over whole tables.

Each job exposes one step of the ranking or counting pipeline, so it can be
inspected, tested or reused by a downstream job: the log as replayed, keyed
clicks and their time buckets, the complete messages of the newest window,
scores of every logged count, per-product sums, bound conversions and the
JSON encoding of count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.encode import to_json_keep_nulls
from clickrank.functions.scoring import DEFAULT_CLICK_WEIGHT, DEFAULT_ORDER_WEIGHT
from clickrank.functions.timefmt import (
    bound_to_timestamp, bucket_start_ms, epoch_ms_to_timestamp, iso_utc_from_ms,
)
from clickrank.operators import ranking, windows
from clickrank.plans import duckdb_text as D
from clickrank.sources.messages import decode_aggregates
from clickrank.sources.tables import (
    read_click_events, read_order_lines, read_window_count_log, register_tables,
)


def replay_aggregate_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window-count log as a ranking refresh replays it: every message of
    every partition from the beginning, with nothing committed (a batch read
    leaves no consumer state behind)."""
    return read_window_count_log(spark, tables_dir)


def scan_table(spark: SparkSession, tables_dir: str, name: str = "click_events") -> DataFrame:
    """A source table read by name from the session catalog, after the
    folder's tables are registered as views."""
    register_tables(spark, tables_dir)
    return spark.table(name)


def keyed_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks reduced to their product key and event time; clicks without
    either are dropped."""
    return windows.keyed_clicks(read_click_events(spark, tables_dir))


def time_bucket(spark: SparkSession, tables_dir: str,
                size_ms: int = windows.FIVE_MINUTES_MS) -> DataFrame:
    """Every keyed click with the bounds of its epoch-aligned bucket."""
    keyed = windows.keyed_clicks(read_click_events(spark, tables_dir))
    start = bucket_start_ms(F.col("event_ts_ms"), size_ms)
    return keyed.select("product_id", "event_ts_ms", start.alias("window_start_ms"),
                        (start + F.lit(size_ms)).alias("window_end_ms"))


def filter_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the newest logged window that name both a product and a
    count: the rows last-write-wins chooses from."""
    decoded = decode_aggregates(read_window_count_log(spark, tables_dir))
    newest = ranking.filter_latest_window(decoded)
    return newest.where(ranking.is_complete())


def _scored_log(spark: SparkSession, tables_dir: str, click_weight: float,
                order_weight: float) -> DataFrame:
    decoded = decode_aggregates(read_window_count_log(spark, tables_dir))
    compacted = ranking.compact_window_log(decoded)
    totals = ranking.order_totals(read_order_lines(spark, tables_dir))
    scored = ranking.enrich_with_orders(compacted, totals, click_weight, order_weight)
    return scored.select("product_id", "window_end_ms", "click_count", "total_orders",
                         "score")


def weighted_score(spark: SparkSession, tables_dir: str,
                   click_weight: float = DEFAULT_CLICK_WEIGHT,
                   order_weight: float = DEFAULT_ORDER_WEIGHT) -> DataFrame:
    """The score of every current logged count (one per product and window)
    against all-time ordered units."""
    return _scored_log(spark, tables_dir, click_weight, order_weight)


def top_k_by_score(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest scores among all current logged counts, ties to the
    newer window, then the smaller product id."""
    scored = _scored_log(spark, tables_dir, DEFAULT_CLICK_WEIGHT, DEFAULT_ORDER_WEIGHT)
    return (scored.orderBy(F.col("score").desc(), F.col("window_end_ms").desc(),
                           F.col("product_id").asc()).limit(k))


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-window click counts added up per product: the reducer of the
    counting job applied across all windows. Equals each product's keyed
    click count."""
    counts = windows.tumbling_click_counts(read_click_events(spark, tables_dir))
    return (counts.groupBy("product_id")
            .agg(F.sum("click_count").cast("bigint").alias("click_count")))


def attach_window_bounds(spark: SparkSession, tables_dir: str,
                         window: str = "5 minutes") -> DataFrame:
    """Clicks counted per product and ``F.window`` of their event time, the
    window struct turned into epoch-ms bounds, as the counting stream emits
    them."""
    keyed = windows.keyed_clicks(read_click_events(spark, tables_dir)).select(
        "product_id", epoch_ms_to_timestamp("event_ts_ms").alias("event_time"))
    counts = keyed.groupBy(F.window("event_time", window), "product_id").count()
    return counts.select("product_id", F.unix_millis("window.start").alias("window_start_ms"),
                         F.unix_millis("window.end").alias("window_end_ms"),
                         F.col("count").alias("click_count"))


def _log_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = decode_aggregates(read_window_count_log(spark, tables_dir))
    return decoded.select("window_start_ms", "window_end_ms").distinct()


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct window of the log with its bounds as instants; a 0 or
    NULL bound means none and gives NULL."""
    return _log_windows(spark, tables_dir).select(
        "window_start_ms", "window_end_ms",
        bound_to_timestamp("window_start_ms").alias("window_start"),
        bound_to_timestamp("window_end_ms").alias("window_end"))


def iso_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct window of the log with its bounds as ISO-8601 UTC text,
    as the mart labels them."""
    return _log_windows(spark, tables_dir).select(
        "window_start_ms", "window_end_ms",
        iso_utc_from_ms("window_start_ms").alias("window_start"),
        iso_utc_from_ms("window_end_ms").alias("window_end"))


def default_and_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order totals per known product with absent measures as zero: units as
    a whole number, revenue as a double."""
    totals = ranking.order_totals(read_order_lines(spark, tables_dir))
    return totals.where(F.col("product_id").isNotNull()).select(
        "product_id",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).cast("double").alias("revenue"))


def encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current logged count encoded as a JSON object, NULL fields kept
    as JSON null."""
    decoded = decode_aggregates(read_window_count_log(spark, tables_dir))
    compacted = ranking.compact_window_log(decoded)
    item = F.struct("product_id", "window_start_ms", "window_end_ms", "click_count")
    return compacted.select("product_id", "window_end_ms",
                            to_json_keep_nulls(item).alias("value"))


# Reference statements (DuckDB) for the jobs above, used by the tests.
REPLAY_AGGREGATE_LOG_SQL = """SELECT DISTINCT value, "partition", "offset", "timestamp"
FROM window_count_log"""

SCAN_TABLE_SQL = "SELECT * FROM click_events"

KEYED_CLICKS_SQL = """SELECT product_id, event_ts_ms FROM click_events
WHERE product_id IS NOT NULL AND event_ts_ms IS NOT NULL"""

TIME_BUCKET_SQL = f"""SELECT product_id, event_ts_ms,
  {D.floor_to('event_ts_ms', 300000)} AS window_start_ms,
  {D.floor_to('event_ts_ms', 300000)} + 300000 AS window_end_ms
FROM click_events WHERE product_id IS NOT NULL AND event_ts_ms IS NOT NULL"""

FILTER_COMPLETE_SQL = f"""WITH {D.AGG_OBJECTS}
SELECT "partition", "offset", product_id, window_start_ms, window_end_ms, click_count
FROM agg_objects
WHERE window_end_ms = (SELECT max(window_end_ms) FROM agg_objects)
  AND product_id IS NOT NULL AND click_count IS NOT NULL"""

_COMPACTED = """compacted AS (
  SELECT product_id, window_end_ms, window_start_ms, click_count FROM (
    SELECT product_id, window_end_ms, window_start_ms, click_count,
      row_number() OVER (PARTITION BY product_id, window_end_ms
                         ORDER BY "partition" DESC, "offset" DESC) AS rn
    FROM agg_objects
    WHERE product_id IS NOT NULL AND click_count IS NOT NULL AND window_end_ms > 0) t
  WHERE rn = 1)"""

_SCORED_LOG = f"""{D.AGG_OBJECTS}, {D.ORDER_TOTALS}, {_COMPACTED},
scored AS (
  SELECT c.product_id, c.window_end_ms, c.click_count,
         COALESCE(o.total_orders, 0) AS total_orders,
         0.7::DOUBLE * c.click_count + 0.3::DOUBLE * COALESCE(o.total_orders, 0) AS score
  FROM compacted c LEFT JOIN order_totals o ON c.product_id = o.product_id)"""

WEIGHTED_SCORE_SQL = f"""WITH {_SCORED_LOG} SELECT * FROM scored"""

TOP_K_BY_SCORE_SQL = f"""WITH {_SCORED_LOG}
SELECT * FROM scored ORDER BY score DESC, window_end_ms DESC, product_id LIMIT 10"""

SUM_BY_KEY_SQL = """SELECT product_id, count(*) AS click_count FROM click_events
WHERE product_id IS NOT NULL AND event_ts_ms IS NOT NULL GROUP BY product_id"""

ATTACH_WINDOW_BOUNDS_SQL = f"""SELECT product_id,
  {D.floor_to('event_ts_ms', 300000)} AS window_start_ms,
  {D.floor_to('event_ts_ms', 300000)} + 300000 AS window_end_ms, count(*) AS click_count
FROM click_events WHERE product_id IS NOT NULL AND event_ts_ms IS NOT NULL GROUP BY 1, 2, 3"""

_LOG_WINDOWS = f"""{D.AGG_OBJECTS},
wins AS (SELECT DISTINCT window_start_ms, window_end_ms FROM agg_objects)"""

EPOCH_TO_TIMESTAMP_SQL = f"""WITH {_LOG_WINDOWS}
SELECT window_start_ms, window_end_ms,
  CASE WHEN window_start_ms = 0 THEN NULL ELSE epoch_ms(window_start_ms) END AS window_start,
  CASE WHEN window_end_ms = 0 THEN NULL ELSE epoch_ms(window_end_ms) END AS window_end
FROM wins"""

ISO_FORMAT_SQL = f"""WITH {_LOG_WINDOWS}
SELECT window_start_ms, window_end_ms, {D.iso('window_start_ms')} AS window_start,
       {D.iso('window_end_ms')} AS window_end
FROM wins"""

DEFAULT_AND_CAST_SQL = """SELECT product_id, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_orders,
  COALESCE(SUM(CAST(quantity AS DOUBLE) * price), 0.0) AS revenue
FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id"""

ENCODE_JSON_SQL = f"""WITH {D.AGG_OBJECTS}, {_COMPACTED}
SELECT product_id, window_end_ms,
  '{{"product_id":' || product_id || ',"window_start_ms":' ||
  COALESCE(CAST(window_start_ms AS VARCHAR), 'null') || ',"window_end_ms":' || window_end_ms ||
  ',"click_count":' || click_count || '}}' AS value
FROM compacted"""
