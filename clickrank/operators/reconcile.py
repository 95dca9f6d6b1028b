"""Reconciling the window-count log with a recount of the click topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_counts(logged: DataFrame, recount: DataFrame) -> DataFrame:
    """Full outer comparison per ``(product_id, window_end_ms)``.

    ``logged`` and ``recount`` each hold ``product_id, window_end_ms,
    click_count`` with one row per pair. ``status`` is ``match``,
    ``mismatch``, ``missing_in_log`` (only the recount has the pair) or
    ``missing_in_clicks`` (only the log has it).
    """
    left = logged.select("product_id", "window_end_ms", F.col("click_count").alias("logged_count"))
    right = recount.select("product_id", "window_end_ms", F.col("click_count").alias("recount"))
    both = left.join(right, ["product_id", "window_end_ms"], "full_outer")
    status = (F.when(F.col("logged_count").isNull(), F.lit("missing_in_log"))
              .when(F.col("recount").isNull(), F.lit("missing_in_clicks"))
              .when(F.col("logged_count") == F.col("recount"), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return both.select("product_id", "window_end_ms", "logged_count", "recount",
                       status.alias("status"))
