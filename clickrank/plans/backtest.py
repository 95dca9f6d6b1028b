"""Choosing the score's weights by how well past rankings foretold clicks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.scoring import weighted_score
from clickrank.operators import ranking, windows
from clickrank.plans import duckdb_text as D
from clickrank.session import materialize
from clickrank.sources.tables import read_click_events, read_order_lines

#: Clicks only, the service's own weights, orders only.
DEFAULT_SETTINGS = ((1.0, 0.0), (0.7, 0.3), (0.0, 1.0))


def ranking_backtest(spark: SparkSession, tables_dir: str, weights: Iterable[tuple[float, float]] = DEFAULT_SETTINGS,
                     k: int = 10, size_ms: int = windows.FIVE_MINUTES_MS) -> DataFrame:
    """Measure for several weights how well each window's top ``k`` foretells the next window's clicks.

    Every setting ``(w_clicks, w_orders)`` ranks every window of the click history. A window
    counts if the one that starts at its end has clicks. One row per setting: ``windows`` that
    count, ``next_clicks`` in the windows after them, ``hits`` on products ranked before, and
    ``hit_rate``, NULL without clicks. Clicks are read and counted once, whatever the number
    of settings; only a window's top products are joined to the next window.
    """
    settings = [(float(clicks), float(orders)) for clicks, orders in dict.fromkeys(weights)]
    pairs = spark.createDataFrame(settings, "w_clicks double, w_orders double")
    counts = materialize(windows.tumbling_click_counts(read_click_events(spark, tables_dir), size_ms))
    following = counts.select("product_id", F.col("window_start_ms").alias("window_end_ms"), F.col("click_count").alias("next_count"))

    per_window = following.groupBy("window_end_ms").agg(F.sum("next_count").alias("next_count"))
    reach = counts.select("window_end_ms").distinct().join(per_window, "window_end_ms").agg(
        F.count(F.lit(1)).alias("windows"), F.coalesce(F.sum("next_count"), F.lit(0)).alias("next_clicks"))

    totals = ranking.order_totals(read_order_lines(spark, tables_dir)).where("product_id is not null")
    known = counts.join(totals, "product_id", "left").select(
        "product_id", "window_end_ms", "click_count", F.coalesce("total_orders", F.lit(0)).alias("total_orders"))
    options = F.array(*(F.struct(F.lit(a).alias("w_clicks"), F.lit(b).alias("w_orders"),
                                 weighted_score("click_count", "total_orders", a, b).alias("score")) for a, b in settings))
    scored = known.select("product_id", "window_end_ms", F.inline(options))
    top = ranking.top_k_per_group(scored, ["w_clicks", "w_orders", "window_end_ms"], k, ["product_id"])
    hits = top.join(following, ["product_id", "window_end_ms"]).groupBy("w_clicks", "w_orders").agg(F.sum("next_count").alias("hits"))

    # One row for every setting, and one row of totals.
    return (pairs.join(hits, ["w_clicks", "w_orders"], "left").join(F.broadcast(reach))
            .select("w_clicks", "w_orders", "windows", "next_clicks", F.coalesce("hits", F.lit(0)).alias("hits"))
            .withColumn("hit_rate", F.when(F.col("next_clicks") > 0, F.col("hits") / F.col("next_clicks"))))


# Reference statement (DuckDB) for the default settings, used by the tests.
RANKING_BACKTEST_SQL = f"""WITH {D.ORDER_TOTALS},
counts AS (SELECT product_id, {D.floor_to('event_ts_ms', 300000)} AS w, count(*) AS n FROM click_events
           WHERE product_id IS NOT NULL AND event_ts_ms IS NOT NULL GROUP BY 1, 2),
settings AS (SELECT * FROM (VALUES (1::DOUBLE, 0::DOUBLE), (0.7::DOUBLE, 0.3::DOUBLE), (0::DOUBLE, 1::DOUBLE)) t(w_clicks, w_orders)),
ranked AS (SELECT w_clicks, w_orders, c.w, c.product_id, row_number() OVER (PARTITION BY w_clicks, w_orders, c.w
             ORDER BY w_clicks * c.n + w_orders * COALESCE(o.total_orders, 0) DESC, c.product_id) AS rank
           FROM settings, counts c LEFT JOIN order_totals o ON c.product_id = o.product_id),
next AS (SELECT w, sum(n) AS n FROM counts GROUP BY w),
reach AS (SELECT count(*) AS windows, COALESCE(CAST(sum(next.n) AS BIGINT), 0) AS next_clicks
          FROM (SELECT DISTINCT w FROM counts) c JOIN next ON next.w = c.w + 300000),
hits AS (SELECT w_clicks, w_orders, CAST(sum(n) AS BIGINT) AS hits FROM ranked r
         JOIN counts c ON c.product_id = r.product_id AND c.w = r.w + 300000 WHERE rank <= 10 GROUP BY 1, 2)
SELECT s.w_clicks, s.w_orders, windows, next_clicks, COALESCE(hits, 0) AS hits,
       CASE WHEN next_clicks > 0 THEN COALESCE(hits, 0) / next_clicks END AS hit_rate
FROM settings s CROSS JOIN reach LEFT JOIN hits h ON h.w_clicks = s.w_clicks AND h.w_orders = s.w_orders"""
