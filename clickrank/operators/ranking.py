"""Ranking the newest window of the window-count log.

The window-count log is an append-only topic: several producers may write a
(product, window) more than once, and a later message replaces an earlier one.
The operators here find the newest window, collapse repeats to the last write,
attach all-time order totals and keep the top scores. Each is a global or
per-product aggregate, so Spark combines map-side before any shuffle and a
product with many messages never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.scoring import (
    DEFAULT_CLICK_WEIGHT, DEFAULT_ORDER_WEIGHT, weighted_score,
)

def _position() -> Column:
    """A message's position in the log, partition first."""
    return F.struct(F.col("partition"), F.col("offset"))


def is_complete() -> Column:
    """A decoded count message that names a product and a count."""
    return F.col("product_id").isNotNull() & F.col("click_count").isNotNull()


def latest_window_bounds(decoded: DataFrame) -> DataFrame:
    """Bounds of the newest window: one row ``(window_start_ms, window_end_ms)``.

    ``window_end_ms`` is the largest end M over the decoded rows. The start is
    that of the first row by position whose end is M, complete or not, and may
    be NULL. One global aggregate: the first row with end M is the row with the
    smallest ``(-end, partition, offset)``. No decoded rows, no output row.
    """
    order = F.struct((-F.col("window_end_ms")).alias("neg_end"), F.col("partition"),
                     F.col("offset"))
    return (decoded.agg(F.min_by("window_start_ms", order).alias("window_start_ms"),
                        F.max("window_end_ms").alias("window_end_ms"),
                        F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 0).drop("n"))


def newest_end(decoded: DataFrame) -> Column:
    """The largest window end of the decoded log, as a scalar subquery.

    Spark runs the aggregate once and filters the log with the resulting
    literal before any shuffle.
    """
    return decoded.select(F.max("window_end_ms")).scalar()


def filter_latest_window(decoded: DataFrame) -> DataFrame:
    """All decoded rows whose end equals the global largest end, complete or
    not (the newest window of the whole log, not each product's own)."""
    return decoded.where(F.col("window_end_ms") == newest_end(decoded))


def last_write_wins(window_rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per product (and ``keys``) with the count of its last message.

    The last write wins even when its count is smaller; counts are never
    summed. ``first_partition`` and ``first_offset`` give the product's first
    complete message, which orders ties in the ranking. Incomplete rows are
    ignored. ``max_by``/``min`` combine map-side, so a product repeated many
    times costs one partial row per task.
    """
    keys = list(keys or [])
    complete = window_rows.where(is_complete())
    agg = (complete.groupBy(*keys, "product_id")
           .agg(F.max_by("click_count", _position()).alias("click_count"),
                F.min(_position()).alias("first_pos")))
    return agg.select(*keys, "product_id", "click_count",
                      F.col("first_pos.partition").alias("first_partition"),
                      F.col("first_pos.offset").alias("first_offset"))


def compact_window_log(decoded: DataFrame) -> DataFrame:
    """The log compacted to one current row per ``(product_id, window_end_ms)``.

    Keeps complete rows with a positive end. ``click_count`` and
    ``window_start_ms`` come from the pair's last message by position, even
    when that count is smaller; ``messages`` counts the kept rows of the pair.
    """
    kept = decoded.where(is_complete() & (F.col("window_end_ms") > 0))
    last = F.max_by(F.struct("click_count", "window_start_ms"), _position())
    return (kept.groupBy("product_id", "window_end_ms")
            .agg(last.alias("last"), F.count(F.lit(1)).alias("messages"))
            .select("product_id", "window_end_ms",
                    F.col("last.window_start_ms").alias("window_start_ms"),
                    F.col("last.click_count").alias("click_count"), "messages"))


def order_totals(order_lines: DataFrame) -> DataFrame:
    """All-time units and revenue per product.

    ``total_orders`` sums non-NULL ``quantity`` (units, not orders; zero and
    negative lines included); ``revenue`` sums ``quantity * price`` where both
    are present. A group without such values gets NULL. NULL products form one
    row. Aggregated before any join, with map-side partial sums.
    """
    revenue_term = F.col("quantity").cast("double") * F.col("price")
    return (order_lines.groupBy("product_id")
            .agg(F.sum("quantity").cast("bigint").alias("total_orders"),
                 F.sum(revenue_term).alias("revenue")))


def enrich_with_orders(candidates: DataFrame, totals: DataFrame,
                       click_weight: float = DEFAULT_CLICK_WEIGHT,
                       order_weight: float = DEFAULT_ORDER_WEIGHT) -> DataFrame:
    """Left-join candidates to order totals, fill absent totals with 0 and score.

    A product with orders but no candidate row never appears; NULL product ids
    match nothing. The join strategy is left to Spark: adaptive execution
    broadcasts the totals only when their measured size is small.
    """
    joined = candidates.join(totals.where(F.col("product_id").isNotNull()),
                             "product_id", "left")
    return (joined
            .withColumn("total_orders", F.coalesce(F.col("total_orders"), F.lit(0).cast("bigint")))
            .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0.0)))
            .withColumn("score", weighted_score("click_count", "total_orders",
                                                click_weight, order_weight)))


def top_k_by_score(scored: DataFrame, k: int = 10, tie_break: list[str] | None = None) -> DataFrame:
    """The ``k`` highest scores, ties ordered by ``tie_break`` (ascending).

    Planned as ``TakeOrderedAndProject``: each task keeps its own top k and
    only those reach the final merge.
    """
    tie_break = tie_break if tie_break is not None else ["product_id"]
    return scored.orderBy(F.col("score").desc(), *[F.col(c).asc() for c in tie_break]).limit(k)


def top_k_per_group(scored: DataFrame, group_cols: list[str], k: int = 10,
                    tie_break: list[str] | None = None, rank_col: str = "rank",
                    spread: int = 16) -> DataFrame:
    """The ``k`` highest scores within each group, numbered ``rank`` from 1.

    Two passes keep a large group from landing whole in one task: first the
    top k within each (group, hash-bucket of the row) slice, then the top k of
    the at most ``k * spread`` survivors of each group. Ties are ordered by
    ``tie_break`` ascending, so the result is deterministic.
    """
    tie_break = tie_break if tie_break is not None else ["product_id"]
    order = [F.col("score").desc(), *[F.col(c).asc() for c in tie_break]]
    if spread > 1:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in tie_break]), F.lit(spread))
        sliced = scored.withColumn("_slice", bucket)
        w1 = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
        scored = (sliced.withColumn("_r", F.row_number().over(w1))
                  .where(F.col("_r") <= k).drop("_r", "_slice"))
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return (scored.withColumn(rank_col, F.row_number().over(w2))
            .where(F.col(rank_col) <= k))
