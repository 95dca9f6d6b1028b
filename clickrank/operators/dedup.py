"""Repeated click ids in the raw clicks table.

A click can land twice (a producer retry, a replayed load). Both operators
aggregate map-side, so a click id repeated millions of times shrinks to a few
partial rows per task before anything is shuffled by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank import schemas


def duplicate_click_report(clicks: DataFrame) -> DataFrame:
    """Click ids recorded more than once (exact text; NULL ids ignored).

    ``copies`` is the number of rows of the id, ``variants`` the number of
    distinct full rows among them (1 for exact repeats; NULLs compare equal).
    Rows of one id are told apart by a 128-bit hash, so their other columns
    are not shuffled.
    """
    # A hash skips NULLs, so it also takes which columns are NULL.
    row = [x for c in schemas.CLICK_COLUMNS for x in (F.col(c).isNull(), F.col(c))]
    rows = (clicks.where(F.col("event_id").isNotNull())
            .groupBy("event_id", F.xxhash64(F.lit(1), *row).alias("h1"), F.xxhash64(F.lit(2), *row).alias("h2"))
            .agg(F.count(F.lit(1)).alias("n")))
    return (rows.groupBy("event_id")
            .agg(F.sum("n").cast("bigint").alias("copies"),
                 F.count(F.lit(1)).cast("bigint").alias("variants"))
            .where(F.col("copies") > 1))


def dedup_click_events(clicks: DataFrame) -> DataFrame:
    """One row per distinct non-NULL click id; rows with a NULL id are kept,
    each distinct full row once.

    When all rows of an id are equal, that row; when they differ, one of them
    unchanged (the smallest full row, so the choice is reproducible).
    """
    cols = schemas.CLICK_COLUMNS
    row = F.struct(*[F.col(c) for c in cols])
    with_id = (clicks.where(F.col("event_id").isNotNull())
               .groupBy("event_id").agg(F.min(row).alias("r"))
               .select(*[F.col(f"r.{c}").alias(c) for c in cols]))
    without_id = clicks.where(F.col("event_id").isNull()).select(*cols).distinct()
    return with_id.unionByName(without_id)
