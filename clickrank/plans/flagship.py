"""The flagship ranking: top products of the newest window in the count log.

Plan: decode the log (built-in JSON functions, each message parsed once) ->
find the newest window end and its label with one global aggregate (one row)
-> keep that window's rows, labelled, with a broadcast join before any
shuffle -> last write wins per product -> left-join all-time order totals ->
weighted score -> top k. The log is scanned twice (once for the bounds, once
for the rows), which is far cheaper than shuffling every window of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank import schemas
from clickrank.functions.scoring import DEFAULT_CLICK_WEIGHT, DEFAULT_ORDER_WEIGHT
from clickrank.functions.timefmt import iso_utc_from_ms
from clickrank.operators import ranking
from clickrank.plans import duckdb_text as D
from clickrank.sources.messages import decode_aggregates
from clickrank.sources.tables import read_order_lines, read_window_count_log


def newest_candidates(decoded: DataFrame) -> DataFrame:
    """The products of the newest window of a decoded count log, each with
    its last count, the position of its first complete message and the
    window's bounds (``window_end_ms``, ``label_start_ms``).

    The bounds are one global aggregate (one row, so it is broadcast); the
    log is joined to it on ``window_end_ms`` before any shuffle, which keeps
    only the newest window and attaches its label.
    """
    bounds = (ranking.latest_window_bounds(decoded)
              .withColumnRenamed("window_start_ms", "label_start_ms"))
    window_rows = decoded.join(F.broadcast(bounds), "window_end_ms", "inner")
    return ranking.last_write_wins(window_rows, keys=["window_end_ms", "label_start_ms"])


def rank_candidates(candidates: DataFrame, order_lines: DataFrame, k: int = 10,
                    click_weight: float = DEFAULT_CLICK_WEIGHT,
                    order_weight: float = DEFAULT_ORDER_WEIGHT,
                    iso_bounds: bool = True, keep_ties: bool = False) -> DataFrame:
    """Score :func:`newest_candidates` against order totals and keep the top
    ``k``; ties go to the product whose first complete message came first."""
    totals = ranking.order_totals(order_lines)
    scored = ranking.enrich_with_orders(candidates, totals, click_weight, order_weight)
    top = ranking.top_k_by_score(scored, k, ["first_partition", "first_offset"])
    start, end = F.col("label_start_ms"), F.col("window_end_ms")
    if iso_bounds:
        start, end = iso_utc_from_ms(start), iso_utc_from_ms(end)
    extra = ["first_partition", "first_offset"] if keep_ties else []
    return top.select("product_id", "click_count", "total_orders", "revenue", "score",
                      start.alias("window_start"), end.alias("window_end"), *extra)


def rank_newest_window(decoded: DataFrame, order_lines: DataFrame, k: int = 10,
                       click_weight: float = DEFAULT_CLICK_WEIGHT,
                       order_weight: float = DEFAULT_ORDER_WEIGHT,
                       iso_bounds: bool = True, keep_ties: bool = False) -> DataFrame:
    """Top ``k`` products of the newest window of a decoded count log.

    ``decoded`` holds the log's JSON-object rows (see
    :func:`clickrank.sources.messages.decode_aggregates`), ``order_lines`` the
    order history or an order export with ``product_id, quantity, price``.
    With ``iso_bounds`` the window bounds are ISO-8601 text (NULL for a 0 or
    NULL bound), otherwise epoch ms. An empty log gives no rows. With
    ``keep_ties`` the tie-break position columns are kept.
    """
    return rank_candidates(newest_candidates(decoded), order_lines, k, click_weight,
                           order_weight, iso_bounds, keep_ties)


TIE_COLUMNS = ["first_partition", "first_offset"]


def top_products(spark: SparkSession, tables_dir: str, k: int = 10,
                 click_weight: float = DEFAULT_CLICK_WEIGHT,
                 order_weight: float = DEFAULT_ORDER_WEIGHT,
                 keep_ties: bool = False) -> DataFrame:
    """Top ``k`` products of the newest window in the window-count log, scored
    from their last logged click counts and all-time ordered units.

    Columns: ``product_id, click_count, total_orders, revenue, score,
    window_start, window_end`` (bounds as ISO-8601 UTC text). With
    ``keep_ties`` the position of each product's first complete message is
    kept too (``first_partition, first_offset``), which orders tied scores.
    """
    decoded = decode_aggregates(read_window_count_log(spark, tables_dir))
    ranked = rank_newest_window(decoded, read_order_lines(spark, tables_dir), k,
                                click_weight, order_weight, keep_ties=keep_ties)
    return ranked.select(*schemas.RANKED_COLUMNS, *(TIE_COLUMNS if keep_ties else []))


def latest_window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds of the newest window of the log, in epoch ms, as the ranking
    labels them: one row, or none for a log without JSON objects."""
    decoded = decode_aggregates(read_window_count_log(spark, tables_dir))
    return ranking.latest_window_bounds(decoded)


def filter_latest_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded message of the newest window, complete or not, with its
    position."""
    decoded = decode_aggregates(read_window_count_log(spark, tables_dir))
    return ranking.filter_latest_window(decoded)


def last_write_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest window's products with their last logged count and the
    position of their first complete message."""
    decoded = decode_aggregates(read_window_count_log(spark, tables_dir))
    return ranking.last_write_wins(ranking.filter_latest_window(decoded))


def enrich_with_orders(spark: SparkSession, tables_dir: str,
                       click_weight: float = DEFAULT_CLICK_WEIGHT,
                       order_weight: float = DEFAULT_ORDER_WEIGHT) -> DataFrame:
    """Every candidate of the newest window with order units, revenue and
    score, before the top-k cut."""
    decoded = decode_aggregates(read_window_count_log(spark, tables_dir))
    candidates = ranking.last_write_wins(ranking.filter_latest_window(decoded))
    totals = ranking.order_totals(read_order_lines(spark, tables_dir))
    return (ranking.enrich_with_orders(candidates, totals, click_weight, order_weight)
            .select("product_id", "click_count", "total_orders", "revenue", "score"))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time units and revenue per product of the order history."""
    return ranking.order_totals(read_order_lines(spark, tables_dir))


def compact_window_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count log compacted to the last written count per product and window."""
    decoded = decode_aggregates(read_window_count_log(spark, tables_dir))
    return ranking.compact_window_log(decoded)


# Reference statements (DuckDB) for the queries above, used by the tests.
_NEWEST = """newest AS (
  SELECT * FROM agg_objects WHERE window_end_ms = (SELECT max(window_end_ms) FROM agg_objects))"""
_LWW = """lww AS (
  SELECT product_id, click_count, first_partition, first_offset FROM (
    SELECT product_id, click_count,
      row_number() OVER (PARTITION BY product_id ORDER BY "partition" DESC, "offset" DESC) AS rn,
      first_value("partition") OVER w AS first_partition,
      first_value("offset") OVER w AS first_offset
    FROM newest WHERE product_id IS NOT NULL AND click_count IS NOT NULL
    WINDOW w AS (PARTITION BY product_id ORDER BY "partition", "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) t
  WHERE rn = 1)"""
_ENRICHED = f"""enriched AS (
  SELECT l.product_id, l.click_count, COALESCE(o.total_orders, 0) AS total_orders,
         COALESCE(o.revenue, 0.0) AS revenue,
         0.7::DOUBLE * l.click_count + 0.3::DOUBLE * COALESCE(o.total_orders, 0) AS score,
         l.first_partition, l.first_offset
  FROM lww l LEFT JOIN {{totals}} o ON l.product_id = o.product_id)"""
_BOUNDS = """bounds AS (
  SELECT window_start_ms, window_end_ms FROM newest ORDER BY "partition", "offset" LIMIT 1)"""

TOP_PRODUCTS_SQL = f"""WITH {D.AGG_OBJECTS}, {D.ORDER_TOTALS}, {_NEWEST}, {_LWW},
{_ENRICHED.format(totals='order_totals')}, {_BOUNDS}
SELECT product_id, click_count, total_orders, revenue, score,
  {D.iso('(SELECT window_start_ms FROM bounds)')} AS window_start,
  {D.iso('(SELECT window_end_ms FROM bounds)')} AS window_end
FROM enriched ORDER BY score DESC, first_partition, first_offset LIMIT 10"""

ORDER_TOTALS_SQL = f"""WITH {D.ORDER_TOTALS} SELECT * FROM order_totals"""

LATEST_WINDOW_BOUNDS_SQL = f"""WITH {D.AGG_OBJECTS}, {_NEWEST}, {_BOUNDS}
SELECT window_start_ms, window_end_ms FROM bounds"""

FILTER_LATEST_WINDOW_SQL = f"""WITH {D.AGG_OBJECTS}, {_NEWEST}
SELECT "partition", "offset", product_id, window_start_ms, window_end_ms, click_count FROM newest"""

LAST_WRITE_WINS_SQL = f"""WITH {D.AGG_OBJECTS}, {_NEWEST}, {_LWW}
SELECT product_id, click_count, first_partition, first_offset FROM lww"""

ENRICH_WITH_ORDERS_SQL = f"""WITH {D.AGG_OBJECTS}, {D.ORDER_TOTALS}, {_NEWEST}, {_LWW},
{_ENRICHED.format(totals='order_totals')}
SELECT product_id, click_count, total_orders, revenue, score FROM enriched"""

COMPACT_WINDOW_LOG_SQL = f"""WITH {D.AGG_OBJECTS}
SELECT product_id, window_end_ms, window_start_ms, click_count, messages FROM (
  SELECT product_id, window_end_ms, window_start_ms, click_count,
    count(*) OVER (PARTITION BY product_id, window_end_ms) AS messages,
    row_number() OVER (PARTITION BY product_id, window_end_ms
                       ORDER BY "partition" DESC, "offset" DESC) AS rn
  FROM agg_objects
  WHERE product_id IS NOT NULL AND click_count IS NOT NULL AND window_end_ms > 0) t
WHERE rn = 1"""
