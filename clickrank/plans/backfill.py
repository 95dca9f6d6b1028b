"""Backfills: rankings for every window of the history, not only the newest.

Both jobs rank thousands of windows at once. Counting, last-write-wins and
order totals are aggregates combined map-side; the per-window top-k runs in
two passes (see :func:`clickrank.operators.ranking.top_k_per_group`), so a
window with very many products is split before its final ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.encode import to_json_keep_nulls
from clickrank.functions.timefmt import bucket_start_ms
from clickrank.functions.scoring import DEFAULT_CLICK_WEIGHT, DEFAULT_ORDER_WEIGHT
from clickrank.operators import ranking, windows
from clickrank.plans import duckdb_text as D
from clickrank.session import fresh_path
from clickrank.sources.messages import decode_aggregates, decoded_aggregates_with_flags
from clickrank.streaming.topics import TopicFolderWriter, read_topic_folder
from clickrank.sources.tables import (
    read_click_events, read_order_lines, read_window_count_log,
)


def tumbling_click_counts(spark: SparkSession, tables_dir: str,
                          size_ms: int = windows.FIVE_MINUTES_MS) -> DataFrame:
    """Clicks per product and aligned window over the whole click table."""
    return windows.tumbling_click_counts(read_click_events(spark, tables_dir), size_ms)


def sink_window_counts(spark: SparkSession, tables_dir: str, topic: str | None = None,
                       size_ms: int = windows.FIVE_MINUTES_MS) -> DataFrame:
    """Append the tumbling counts of the click table to a window-count topic
    folder as JSON messages, and return what was appended: the four count
    columns decoded back from each message, with the message ``value``."""
    topic = topic or fresh_path(spark, "window-count-topic")
    counts = windows.tumbling_click_counts(read_click_events(spark, tables_dir), size_ms)
    # Each append continues after the largest offset that the topic has.
    last = read_topic_folder(spark, topic).agg(F.max("offset")).first()[0]
    batch_id = TopicFolderWriter.batch_after(last)
    writer = TopicFolderWriter(topic, ["product_id"], window_count_message(),
                               order_cols=["window_start_ms"])
    writer(counts, batch_id)
    decoded = decoded_aggregates_with_flags(read_topic_folder(spark, topic))
    return decoded.where("is_object").select(
        "product_id", "window_start_ms", "window_end_ms", "click_count", "value")


def window_count_message() -> F.Column:
    """The topic message of a count row: a JSON object with exactly
    ``product_id, window_start_ms, window_end_ms, click_count``."""
    return to_json_keep_nulls(F.struct("product_id", "window_start_ms", "window_end_ms",
                                       "click_count"))


def top_products_daily(spark: SparkSession, tables_dir: str, k: int = 10,
                       size_ms: int = windows.ONE_DAY_MS,
                       click_weight: float = DEFAULT_CLICK_WEIGHT,
                       order_weight: float = DEFAULT_ORDER_WEIGHT) -> DataFrame:
    """Top ``k`` products of the newest one-day (UTC) click window, scored
    against all-time order units; ties by product id.

    The newest window is the one holding the largest event time of a keyed
    click (even a clock-skewed future one). That instant is read first with a
    one-column aggregate, and only clicks at or after its window's start are
    counted. The bound is a literal, so Parquet skips older row groups by
    their statistics instead of the job counting the whole history.
    """
    clicks = read_click_events(spark, tables_dir)
    keyed = windows.keyed_clicks(clicks)
    newest_ms = keyed.agg(F.max("event_ts_ms")).first()[0]
    if newest_ms is None:
        latest = windows.tumbling_click_counts(keyed.limit(0), size_ms)
    else:
        start = newest_ms - newest_ms % size_ms
        recent = keyed.where(F.col("event_ts_ms") >= F.lit(start))
        latest = windows.tumbling_click_counts(recent, size_ms)
    totals = ranking.order_totals(read_order_lines(spark, tables_dir))
    scored = ranking.enrich_with_orders(latest, totals, click_weight, order_weight)
    top = ranking.top_k_by_score(scored, k, ["product_id"])
    return top.select("product_id", "click_count", "total_orders", "revenue", "score",
                      "window_start_ms", "window_end_ms")


def category_popularity(spark: SparkSession, tables_dir: str,
                        size_ms: int = windows.FIVE_MINUTES_MS) -> DataFrame:
    """Clicks, and all-time ordered units of the clicked products, per
    category and aligned window.

    Differently written forms of a category count as one: non-breaking spaces
    are read as spaces, outer spaces are removed and letters put in lower
    case. Blank text and NULL are groups of their own. A group counts each of
    its products' orders once.
    """
    clicks = windows.keyed_clicks(read_click_events(spark, tables_dir).withColumn(
        "category", F.lower(F.trim(F.translate("category", "\u00a0", " ")))), keep=("category",))
    start = bucket_start_ms("event_ts_ms", size_ms)
    per_product = clicks.groupBy("category", start.alias("window_start_ms"), "product_id").count()
    units = ranking.order_totals(read_order_lines(spark, tables_dir)).select("product_id", "total_orders")
    return (per_product.join(units, "product_id", "left").groupBy("category", "window_start_ms")
            .agg(F.sum("count").alias("click_count"),
                 F.coalesce(F.sum("total_orders"), F.lit(0)).alias("total_orders"))
            .select("category", "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
                    "click_count", "total_orders"))


def window_rankings_backfill(spark: SparkSession, tables_dir: str, k: int = 10,
                             size_ms: int = windows.FIVE_MINUTES_MS,
                             click_weight: float = DEFAULT_CLICK_WEIGHT,
                             order_weight: float = DEFAULT_ORDER_WEIGHT) -> DataFrame:
    """The top-``k`` ranking of every window of the click history, ranked
    from 1, ties by product id: the mart's past, rebuilt."""
    counts = windows.tumbling_click_counts(read_click_events(spark, tables_dir), size_ms)
    totals = ranking.order_totals(read_order_lines(spark, tables_dir))
    scored = ranking.enrich_with_orders(counts, totals, click_weight, order_weight)
    top = ranking.top_k_per_group(scored, ["window_start_ms"], k, ["product_id"])
    return top.select("window_start_ms", "window_end_ms", F.col("rank").cast("int"),
                      "product_id", "click_count", "total_orders", "revenue", "score")


def log_rankings_backfill(spark: SparkSession, tables_dir: str, k: int = 10,
                          click_weight: float = DEFAULT_CLICK_WEIGHT,
                          order_weight: float = DEFAULT_ORDER_WEIGHT) -> DataFrame:
    """The flagship ranking applied to every window of the count log.

    For each end E > 0: the window's start is that of its first row by
    position (complete or not); each product takes its last complete count;
    ties go to the product whose first complete row comes first. Bounds are
    epoch ms.
    """
    decoded = decode_aggregates(read_window_count_log(spark, tables_dir))
    decoded = decoded.where(F.col("window_end_ms") > 0)
    first = F.struct(F.col("partition"), F.col("offset"))
    labels = (decoded.groupBy("window_end_ms")
              .agg(F.min_by("window_start_ms", first).alias("window_start_ms")))
    candidates = ranking.last_write_wins(decoded, keys=["window_end_ms"])
    totals = ranking.order_totals(read_order_lines(spark, tables_dir))
    scored = ranking.enrich_with_orders(candidates, totals, click_weight, order_weight)
    top = ranking.top_k_per_group(scored, ["window_end_ms"], k,
                                  ["first_partition", "first_offset"])
    return (top.join(labels, "window_end_ms", "left")
            .select("window_end_ms", "window_start_ms", F.col("rank").cast("int"),
                    "product_id", "click_count", "total_orders", "revenue", "score"))


# Reference statements (DuckDB) for the queries above, used by the tests.
def _counts(size: int) -> str:
    start = D.floor_to("event_ts_ms", size)
    return f"""counts AS (
  SELECT product_id, {start} AS window_start_ms, {start} + {size} AS window_end_ms,
         count(*) AS click_count
  FROM click_events WHERE product_id IS NOT NULL AND event_ts_ms IS NOT NULL
  GROUP BY 1, 2, 3)"""


_SCORED = """scored AS (
  SELECT c.*, COALESCE(o.total_orders, 0) AS total_orders, COALESCE(o.revenue, 0.0) AS revenue,
         0.7::DOUBLE * c.click_count + 0.3::DOUBLE * COALESCE(o.total_orders, 0) AS score
  FROM {src} c LEFT JOIN order_totals o ON c.product_id = o.product_id)"""

TUMBLING_CLICK_COUNTS_SQL = f"""WITH {_counts(300000)} SELECT * FROM counts"""

SINK_WINDOW_COUNTS_SQL = f"""WITH {_counts(300000)}
SELECT product_id, window_start_ms, window_end_ms, click_count,
  '{{"product_id":' || product_id || ',"window_start_ms":' || window_start_ms ||
  ',"window_end_ms":' || window_end_ms || ',"click_count":' || click_count || '}}' AS value
FROM counts"""

TOP_PRODUCTS_DAILY_SQL = f"""WITH {_counts(86400000)}, {D.ORDER_TOTALS},
latest AS (SELECT * FROM counts WHERE window_end_ms = (SELECT max(window_end_ms) FROM counts)),
{_SCORED.format(src='latest')}
SELECT product_id, click_count, total_orders, revenue, score, window_start_ms, window_end_ms
FROM scored ORDER BY score DESC, product_id LIMIT 10"""

WINDOW_RANKINGS_BACKFILL_SQL = f"""WITH {_counts(300000)}, {D.ORDER_TOTALS},
{_SCORED.format(src='counts')}
SELECT window_start_ms, window_end_ms, CAST(rank AS INTEGER) AS rank, product_id, click_count,
       total_orders, revenue, score FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms
                               ORDER BY score DESC, product_id) AS rank FROM scored) t
WHERE rank <= 10"""

LOG_RANKINGS_BACKFILL_SQL = f"""WITH {D.AGG_OBJECTS}, {D.ORDER_TOTALS},
rows_e AS (SELECT * FROM agg_objects WHERE window_end_ms > 0),
labels AS (SELECT window_end_ms, window_start_ms FROM (
  SELECT window_end_ms, window_start_ms,
         row_number() OVER (PARTITION BY window_end_ms ORDER BY "partition", "offset") AS rn
  FROM rows_e) t WHERE rn = 1),
lww AS (SELECT window_end_ms, product_id, click_count, first_partition, first_offset FROM (
  SELECT window_end_ms, product_id, click_count,
    row_number() OVER (PARTITION BY window_end_ms, product_id
                       ORDER BY "partition" DESC, "offset" DESC) AS rn,
    first_value("partition") OVER w AS first_partition,
    first_value("offset") OVER w AS first_offset
  FROM rows_e WHERE product_id IS NOT NULL AND click_count IS NOT NULL
  WINDOW w AS (PARTITION BY window_end_ms, product_id ORDER BY "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) t WHERE rn = 1),
{_SCORED.format(src='lww')},
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_end_ms
           ORDER BY score DESC, first_partition, first_offset) AS rank FROM scored)
SELECT r.window_end_ms, l.window_start_ms, CAST(r.rank AS INTEGER) AS rank, r.product_id,
       r.click_count, r.total_orders, r.revenue, r.score
FROM ranked r LEFT JOIN labels l ON r.window_end_ms = l.window_end_ms WHERE r.rank <= 10"""
