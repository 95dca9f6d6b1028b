"""What users do with products: rising interest, purchases after clicks, and
products that go together, for product pages and personal recommendations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.functions.scoring import DEFAULT_CLICK_WEIGHT, DEFAULT_ORDER_WEIGHT, weighted_score
from clickrank.functions.timefmt import bucket_start_ms
from clickrank.operators import ranking, windows
from clickrank.plans import duckdb_text as D
from clickrank.session import fresh_path, materialize
from clickrank.sinks import serving
from clickrank.sources.tables import read_click_events, read_order_lines


def rising_products(spark: SparkSession, tables_dir: str, baseline_windows: int = 12, k: int = 10,
                    size_ms: int = windows.FIVE_MINUTES_MS) -> DataFrame:
    """For every window, the ``k`` products whose clicks rose most above their average over the
    ``baseline_windows`` windows before, ranked from 1; ties by product id.

    Windows without a click of the product count as 0, also before the history begins. Only
    products with a rise appear. All-time order totals play no part, so new interest shows.
    """
    counts = windows.tumbling_click_counts(read_click_events(spark, tables_dir), size_ms)
    # A product has one row for each window, so its window frame is bounded by the time span.
    hour = Window.partitionBy("product_id").orderBy("window_start_ms").rangeBetween(-baseline_windows * size_ms, -size_ms)
    compared = counts.withColumn("baseline_clicks", F.coalesce(F.sum("click_count").over(hour), F.lit(0)))
    # Whole numbers: the rise times the number of windows.
    scored = compared.withColumn("score", baseline_windows * F.col("click_count") - F.col("baseline_clicks")).where("score > 0")
    top = ranking.top_k_per_group(scored, ["window_start_ms"], k, ["product_id"])
    return top.select("window_start_ms", "window_end_ms", F.col("rank").cast("int"), "product_id", "click_count", "baseline_clicks",
                      (F.col("click_count") - F.col("baseline_clicks") / baseline_windows).alias("rise"))


def click_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clicked product, how many users clicked it (``clickers``), how many of them bought it at
    or after their first click (``buyers``) and how many had bought it before (``earlier_buyers``)."""
    pair = ["user_id", "product_id"]
    first = (read_click_events(spark, tables_dir).where("user_id is not null and product_id is not null and event_ts_ms is not null")
             .groupBy(pair).agg(F.min("event_ts_ms").alias("first_ms")))
    bought = (read_order_lines(spark, tables_dir).where("user_id is not null and product_id is not null and quantity > 0 and order_ts is not null")
              .groupBy(pair).agg(F.unix_millis(F.min("order_ts")).alias("first_order"), F.unix_millis(F.max("order_ts")).alias("last_order")))
    joined = first.join(bought, pair, "left")
    return (joined.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("clickers"), F.count_if(F.col("last_order") >= F.col("first_ms")).alias("buyers"),
                 F.count_if(F.col("first_order") < F.col("first_ms")).alias("earlier_buyers"))
            .withColumn("conversion_rate", F.col("buyers") / F.col("clickers")))


def _together(members: DataFrame, basket: list[str], name: str) -> DataFrame:
    """In how many baskets every two products are together, the lesser one as ``product_id``."""
    members = members.select(*basket, "product_id").distinct()
    others = members.withColumnRenamed("product_id", "related_id")
    # Each basket is joined with itself; pairs are counted in the tasks that make them.
    pairs = members.join(others, basket).where(F.col("product_id") < F.col("related_id"))
    return pairs.groupBy("product_id", "related_id").agg(F.count(F.lit(1)).alias(name))


def related_products(spark: SparkSession, tables_dir: str, k: int = 10, click_weight: float = DEFAULT_CLICK_WEIGHT,
                     order_weight: float = DEFAULT_ORDER_WEIGHT, size_ms: int = windows.FIVE_MINUTES_MS) -> DataFrame:
    """For every product, the ``k`` other products that go with it most, ranked from 1; ties by product id.

    ``together_clicks`` counts the pairs of user and window in which both were clicked,
    ``together_orders`` the orders with both. Repeated rows change nothing.
    """
    clicks = windows.keyed_clicks(read_click_events(spark, tables_dir), keep=("user_id",)).where("user_id is not null")
    visits = clicks.withColumn("window_start_ms", bucket_start_ms("event_ts_ms", size_ms))
    orders = read_order_lines(spark, tables_dir).where("order_id is not null and product_id is not null and quantity > 0")
    counts = [_together(visits, ["user_id", "window_start_ms"], "together_clicks"), _together(orders, ["order_id"], "together_orders")]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts).groupBy("product_id", "related_id").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("together_clicks", "together_orders")))
    # Every pair counts for both of its products.
    sides = F.array(*(F.struct(F.col(a).alias("product_id"), F.col(b).alias("related_id"))
                      for a, b in (("product_id", "related_id"), ("related_id", "product_id"))))
    scored = (both.select(F.explode(sides).alias("side"), "together_clicks", "together_orders")
              .select("side.*", "together_clicks", "together_orders")
              .withColumn("score", weighted_score("together_clicks", "together_orders", click_weight, order_weight)).where("score > 0"))
    top = ranking.top_k_per_group(scored, ["product_id"], k, ["related_id"])
    return top.select("product_id", F.col("rank").cast("int"), "related_id", "together_clicks", "together_orders", "score")


def personal_recommendations(spark: SparkSession, tables_dir: str, k: int = 10, writer: serving.ServingWriter | None = None,
                             click_weight: float = DEFAULT_CLICK_WEIGHT, order_weight: float = DEFAULT_ORDER_WEIGHT) -> DataFrame:
    """Ten products for every user, of those that go with the products the user clicked or ordered
    and that the user doesn't know yet, ranked from 1; ties by product id.

    Counts are summed over the user's own products. Publishes a list for every user, replacing all lists
    published before; users without candidates have none.
    """
    own = reduce(DataFrame.union, (read(spark, tables_dir).select("user_id", "product_id") for read in (read_click_events, read_order_lines)))
    own = own.where("user_id is not null and product_id is not null").distinct()
    related = related_products(spark, tables_dir, k, click_weight, order_weight).drop("rank", "score")
    found = (own.join(related, "product_id").groupBy("user_id", F.col("related_id").alias("product_id"))
             .agg(F.sum("together_clicks").alias("together_clicks"), F.sum("together_orders").alias("together_orders"))
             .join(own, ["user_id", "product_id"], "left_anti"))
    scored = found.withColumn("score", weighted_score("together_clicks", "together_orders", click_weight, order_weight))
    top = materialize(ranking.top_k_per_group(scored, ["user_id"], k, ["product_id"]).select(
        "user_id", F.col("rank").cast("int"), "product_id", "together_clicks", "together_orders", "score"))
    writer = writer or serving.TableServingWriter(spark, fresh_path(spark, "recommendations"))
    writer.replace_group(serving.user_list_rows(top), serving.USER_LISTS)
    return top


# Reference statements (DuckDB) for the queries above, used by the tests.
_COUNTS = f"""counts AS (SELECT product_id, {D.floor_to('event_ts_ms', 300000)} AS w, count(*) AS n FROM click_events
  WHERE product_id IS NOT NULL AND event_ts_ms IS NOT NULL GROUP BY 1, 2)"""

RISING_PRODUCTS_SQL = f"""WITH {_COUNTS},
compared AS (SELECT c.product_id, c.w, c.n, CAST(COALESCE(sum(b.n), 0) AS BIGINT) AS base FROM counts c
  LEFT JOIN counts b ON b.product_id = c.product_id AND b.w >= c.w - 3600000 AND b.w < c.w GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY 12 * n - base DESC, product_id) AS rank FROM compared WHERE 12 * n > base)
SELECT w AS window_start_ms, w + 300000 AS window_end_ms, CAST(rank AS INTEGER) AS rank, product_id,
       n AS click_count, base AS baseline_clicks, n - base / 12 AS rise FROM ranked WHERE rank <= 10"""

CLICK_CONVERSION_SQL = """WITH f AS (SELECT user_id, product_id, min(event_ts_ms) AS ms FROM click_events
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_ts_ms IS NOT NULL GROUP BY 1, 2),
b AS (SELECT user_id, product_id, epoch_us(order_ts) AS us FROM order_lines WHERE quantity > 0 AND order_ts IS NOT NULL),
u AS (SELECT f.product_id, f.user_id, COALESCE(bool_or(us >= ms * 1000), FALSE) AS after, COALESCE(bool_or(us < ms * 1000), FALSE) AS before
      FROM f LEFT JOIN b ON b.user_id = f.user_id AND b.product_id = f.product_id GROUP BY 1, 2)
SELECT product_id, count(*) AS clickers, count(*) FILTER (after) AS buyers, count(*) FILTER (before) AS earlier_buyers,
       count(*) FILTER (after) / count(*) AS conversion_rate FROM u GROUP BY 1"""

_RELATED = f"""visits AS (SELECT DISTINCT user_id, {D.floor_to('event_ts_ms', 300000)} AS w, product_id FROM click_events
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_ts_ms IS NOT NULL),
lines AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0),
pairs AS (
  SELECT a.product_id, b.product_id AS related_id, 1 AS c, 0 AS o FROM visits a JOIN visits b USING (user_id, w) WHERE a.product_id <> b.product_id
  UNION ALL SELECT a.product_id, b.product_id, 0, 1 FROM lines a JOIN lines b USING (order_id) WHERE a.product_id <> b.product_id),
scored AS (SELECT product_id, related_id, CAST(sum(c) AS BIGINT) AS together_clicks, CAST(sum(o) AS BIGINT) AS together_orders,
  0.7::DOUBLE * sum(c) + 0.3::DOUBLE * sum(o) AS score FROM pairs GROUP BY 1, 2),
related AS (SELECT * FROM (SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY score DESC, related_id) AS INTEGER) AS rank,
  related_id, together_clicks, together_orders, score FROM scored) t WHERE rank <= 10)"""

RELATED_PRODUCTS_SQL = f"WITH {_RELATED} SELECT * FROM related"

PERSONAL_RECOMMENDATIONS_SQL = f"""WITH {_RELATED},
own AS (SELECT user_id, product_id FROM click_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL
  UNION SELECT user_id, product_id FROM order_lines WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
found AS (SELECT user_id, related_id AS product_id, CAST(sum(together_clicks) AS BIGINT) AS together_clicks,
    CAST(sum(together_orders) AS BIGINT) AS together_orders
  FROM own JOIN related USING (product_id) WHERE (user_id, related_id) NOT IN (SELECT (user_id, product_id) FROM own) GROUP BY 1, 2),
s AS (SELECT *, 0.7::DOUBLE * together_clicks + 0.3::DOUBLE * together_orders AS score FROM found)
SELECT * FROM (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
  product_id, together_clicks, together_orders, score FROM s) t WHERE rank <= 10"""
