"""The trailing-window models: popularity over the last minutes before an instant.

``popular_products`` counts clicks at or after ``as_of - lookback`` (later
clicks too, as clocks may run ahead) per product, NULL products included so a
data test can flag them. ``top_products`` joins those counts to all-time
order totals, scores and keeps the top k, stamped with ``as_of``. The
build job stores both as tables, in dependency order, then tests them.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank import schemas
from clickrank.functions.scoring import DEFAULT_CLICK_WEIGHT, DEFAULT_ORDER_WEIGHT, weighted_score
from clickrank.functions.timefmt import as_of_literal
from clickrank.operators import ranking, windows
from clickrank.operators.quality import not_null_failures
from clickrank.sinks.tables import default_warehouse, overwrite_table
from clickrank.sources.tables import read_click_events, read_order_lines

log = logging.getLogger(__name__)

LOOKBACK = dt.timedelta(minutes=5)
POPULAR_TABLE = "popular_products"
TOP_TABLE = "top_products"
RAW_CLICKS_TABLE = "raw.clicks"
RAW_ORDERS_TABLE = "raw.orders"


def filter_trailing(spark: SparkSession, tables_dir: str, as_of=None,
                    lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Raw clicks at or after ``as_of - lookback``, future clicks included."""
    return windows.filter_trailing(read_click_events(spark, tables_dir), as_of, lookback)


def popular_products(spark: SparkSession, tables_dir: str, as_of=None,
                     lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Per product, trailing-window clicks and the time of the last one."""
    return windows.popular_products(read_click_events(spark, tables_dir), as_of, lookback)


def rank_popular(popular: DataFrame, order_lines: DataFrame, as_of: dt.datetime, k: int = 10,
                 click_weight: float = DEFAULT_CLICK_WEIGHT,
                 order_weight: float = DEFAULT_ORDER_WEIGHT) -> DataFrame:
    """Top ``k`` of a popular-products table joined to all-time order totals.

    The NULL product group is kept with zero totals (it matches no order).
    Ties at the cut go to the smaller product id. ``updated_at`` is ``as_of``.
    """
    popular = popular.select("product_id", "click_count")
    totals = ranking.order_totals(order_lines)
    totals = totals.where(F.col("product_id").isNotNull())
    joined = popular.join(totals, "product_id", "left")
    scored = (joined
              .withColumn("total_orders", F.coalesce("total_orders", F.lit(0).cast("bigint")))
              .withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
              .withColumn("score", weighted_score("click_count", "total_orders",
                                                  click_weight, order_weight)))
    top = ranking.top_k_by_score(scored, k, ["product_id"])
    return top.select("product_id", "click_count", "total_orders", "revenue", "score",
                      F.lit(as_of).cast("timestamp").alias("updated_at"))


def top_products_trailing(spark: SparkSession, tables_dir: str, as_of=None, k: int = 10,
                          lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Top ``k`` products by trailing-window clicks and all-time order units,
    stamped with ``as_of`` (now when not given)."""
    as_of = as_of_literal(as_of)
    popular = popular_products(spark, tables_dir, as_of, lookback)
    return rank_popular(popular, read_order_lines(spark, tables_dir), as_of, k)


def not_null_check(spark: SparkSession, tables_dir: str, as_of=None,
                   lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Data test: NULL product ids in both trailing models, one row each."""
    as_of = as_of_literal(as_of)
    popular = popular_products(spark, tables_dir, as_of, lookback)
    top = rank_popular(popular, read_order_lines(spark, tables_dir), as_of)
    return not_null_failures(popular, POPULAR_TABLE, ["product_id"]).unionByName(
        not_null_failures(top, TOP_TABLE, ["product_id"]))


def build_trailing_models(clicks: DataFrame, order_lines: DataFrame, warehouse: str,
                          as_of: dt.datetime, lookback: dt.timedelta = LOOKBACK,
                          k: int = 10) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replace the ``popular_products`` table, then the ``top_products`` table
    computed from the stored popular table, then test both.

    Returns (stored popular table, stored top table, test results).
    """
    popular = overwrite_table(windows.popular_products(clicks, as_of, lookback),
                              POPULAR_TABLE, warehouse)
    top = overwrite_table(rank_popular(popular, order_lines, as_of, k), TOP_TABLE, warehouse)
    tests = not_null_failures(popular, POPULAR_TABLE, ["product_id"]).unionByName(
        not_null_failures(top, TOP_TABLE, ["product_id"]))
    return popular, top, tests


def trailing_models_build(spark: SparkSession, tables_dir: str, as_of=None,
                          warehouse: str | None = None) -> DataFrame:
    """The SQL-model run: build ``popular_products``, then ``top_products``
    from it, then run the not-null tests (failures are logged and raised as
    a warning; the tables stay written, as a model run does). Returns the
    stored top table."""
    as_of = as_of_literal(as_of)
    warehouse = warehouse or default_warehouse(spark)
    _, top, tests = build_trailing_models(read_click_events(spark, tables_dir),
                                          read_order_lines(spark, tables_dir), warehouse, as_of)
    # Two rows, one per model: reading them on the driver is bounded.
    for row in tests.where(~F.col("passed")).collect():
        log.warning("not_null test failed: %s.%s has %d NULL rows",
                    row["model"], row["column_name"], row["failures"])
    return top.select(*schemas.TRAILING_COLUMNS)


def materialize_tables(spark: SparkSession, tables_dir: str, as_of=None,
                       warehouse: str | None = None) -> DataFrame:
    """Full-refresh ``raw.clicks`` and ``raw.orders`` with their declared
    types, then ``popular_products`` and ``top_products`` over them, and
    report each table's row count."""
    as_of = as_of_literal(as_of)
    warehouse = warehouse or default_warehouse(spark)
    clicks = overwrite_table(read_click_events(spark, tables_dir), RAW_CLICKS_TABLE, warehouse)
    orders = overwrite_table(read_order_lines(spark, tables_dir), RAW_ORDERS_TABLE, warehouse)
    popular, top, _ = build_trailing_models(clicks, orders, warehouse, as_of)
    counts = []
    for name, df in [(RAW_CLICKS_TABLE, clicks), (RAW_ORDERS_TABLE, orders),
                     (POPULAR_TABLE, popular), (TOP_TABLE, top)]:
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Reference statements (DuckDB) for the trailing models, used by the tests.
# ``{cutoff_ms}`` is as_of minus the lookback in epoch ms and ``{as_of}`` the
# instant as 'YYYY-MM-DD HH:MM:SS' UTC text.
FILTER_TRAILING_SQL = """SELECT * FROM click_events WHERE event_ts_ms >= {cutoff_ms}"""

POPULAR_PRODUCTS_SQL = """SELECT product_id, count(*) AS click_count,
  epoch_ms(max(event_ts_ms)) AS last_click_ts
FROM click_events WHERE event_ts_ms >= {cutoff_ms} GROUP BY product_id"""

TOP_PRODUCTS_TRAILING_SQL = """WITH pop AS (
  SELECT product_id, count(*) AS click_count FROM click_events
  WHERE event_ts_ms >= {cutoff_ms} GROUP BY product_id),
totals AS (
  SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_orders,
         SUM(CAST(quantity AS DOUBLE) * price) AS revenue
  FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.product_id, p.click_count, COALESCE(t.total_orders, 0) AS total_orders,
       COALESCE(t.revenue, 0.0) AS revenue,
       0.7::DOUBLE * p.click_count + 0.3::DOUBLE * COALESCE(t.total_orders, 0) AS score,
       TIMESTAMP '{as_of}' AS updated_at
FROM pop p LEFT JOIN totals t ON p.product_id = t.product_id
ORDER BY score DESC, p.product_id ASC NULLS FIRST LIMIT 10"""

NOT_NULL_CHECK_SQL = """WITH pop AS (
  SELECT product_id, count(*) AS click_count FROM click_events
  WHERE event_ts_ms >= {cutoff_ms} GROUP BY product_id),
totals AS (
  SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_orders
  FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id),
top AS (
  SELECT p.product_id FROM pop p LEFT JOIN totals t ON p.product_id = t.product_id
  ORDER BY 0.7::DOUBLE * p.click_count + 0.3::DOUBLE * COALESCE(t.total_orders, 0) DESC,
           p.product_id ASC NULLS FIRST LIMIT 10)
SELECT 'popular_products' AS model, 'product_id' AS column_name,
       count(*) FILTER (WHERE product_id IS NULL) AS failures,
       count(*) FILTER (WHERE product_id IS NULL) = 0 AS passed FROM pop
UNION ALL
SELECT 'top_products', 'product_id', count(*) FILTER (WHERE product_id IS NULL),
       count(*) FILTER (WHERE product_id IS NULL) = 0 FROM top"""

MATERIALIZE_TABLES_SQL = """WITH pop AS (
  SELECT product_id FROM click_events WHERE event_ts_ms >= {cutoff_ms} GROUP BY product_id)
SELECT 'raw.clicks' AS table_name, count(*) AS row_count FROM click_events
UNION ALL SELECT 'raw.orders', count(*) FROM order_lines
UNION ALL SELECT 'popular_products', count(*) FROM pop
UNION ALL SELECT 'top_products', least(count(*), 10) FROM pop"""


def reference_sql(template: str, as_of) -> str:
    """A trailing-model reference statement for one ``as_of`` instant."""
    from clickrank.functions.timefmt import as_of_ms
    as_of = as_of_literal(as_of)
    cutoff = as_of_ms(as_of - LOOKBACK)
    return template.format(cutoff_ms=cutoff, as_of=as_of.strftime("%Y-%m-%d %H:%M:%S"))


def clock_and_interval(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None,
                       lookback: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Every raw click stamped with the run's time and the start of its
    trailing window, the two clock values that the models derive."""
    now = as_of_literal(as_of)
    return read_click_events(spark, tables_dir).select(
        "event_id", "product_id", "event_ts_ms", F.lit(now).alias("updated_at"),
        F.lit(now - lookback).alias("trailing_from"))
