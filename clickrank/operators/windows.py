"""Click counting: tumbling windows, trailing windows, key projection.

Counting is ``groupBy(...).count()``: Spark aggregates partially inside each
map task before the shuffle, so a product that draws a large share of all
clicks costs one partial row per task, not one shuffled row per click.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.functions.timefmt import as_of_literal, as_of_ms, bucket_start_ms, epoch_ms_to_timestamp

FIVE_MINUTES_MS = 300_000
ONE_DAY_MS = 86_400_000


def keyed_clicks(clicks: DataFrame, time_col: str = "event_ts_ms",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Clicks reduced to ``(product_id, <time_col>)`` and the columns ``keep``,
    dropping clicks without a product or a time; nothing else affects a count."""
    return (clicks.where(F.col("product_id").isNotNull() & F.col(time_col).isNotNull())
            .select("product_id", time_col, *keep))


def tumbling_click_counts(clicks: DataFrame, size_ms: int = FIVE_MINUTES_MS,
                          time_col: str = "event_ts_ms") -> DataFrame:
    """Clicks per product and epoch-aligned window ``[start, start + size)``.

    Counts every click with a product and a time, exact repeats included;
    windows with no click give no row. Works on batch input; streaming input
    goes through :mod:`clickrank.streaming` (which needs a watermark).
    Output: ``product_id, window_start_ms, window_end_ms, click_count``.
    """
    keyed = keyed_clicks(clicks, time_col)
    start = bucket_start_ms(F.col(time_col), size_ms)
    return (keyed.groupBy("product_id", start.alias("window_start_ms"))
            .agg(F.count(F.lit(1)).alias("click_count"))
            .select("product_id", "window_start_ms",
                    (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
                    "click_count"))


def filter_trailing(clicks: DataFrame, as_of: dt.datetime | str | None = None,
                    lookback: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Clicks at or after ``as_of - lookback``; clicks after ``as_of`` pass too.

    The bound is compared on the raw ``event_ts_ms`` column, so Parquet skips
    row groups by their statistics (a function around the column would stop
    the pushdown). Rows keep all their columns and repeats.
    """
    cutoff = as_of_ms(as_of_literal(as_of) - lookback)
    return clicks.where(F.col("event_ts_ms") >= F.lit(cutoff))


def popular_products(clicks: DataFrame, as_of: dt.datetime | str | None = None,
                     lookback: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Per product, clicks in the trailing window and the time of the last one.

    NULL product ids form their own group, so a data test can report them.
    ``last_click_ts`` is the largest counted ``event_ts_ms`` as an instant.
    """
    recent = filter_trailing(clicks, as_of, lookback)
    return (recent.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("click_count"),
                 F.max("event_ts_ms").alias("last_ms"))
            .select("product_id", "click_count",
                    epoch_ms_to_timestamp("last_ms").alias("last_click_ts")))
