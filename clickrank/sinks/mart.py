"""The analytical mart of ranked products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank import schemas
from clickrank.functions.timefmt import as_of_literal
from clickrank.sinks.tables import overwrite_table

MART_TABLE = "dwh.top_products"


def stamp(ranked: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The ranked rows with ``updated_at``: one instant for every row of a
    refresh (``None`` means now, fixed once when this is called)."""
    ts = as_of_literal(as_of)
    return ranked.select(*schemas.RANKED_COLUMNS, F.lit(ts).cast("timestamp").alias("updated_at"))


def overwrite_mart(ranked: DataFrame, warehouse: str, as_of: dt.datetime | str | None = None,
                   table: str = MART_TABLE) -> DataFrame:
    """Replace every row of the mart with ``ranked`` stamped with ``as_of``;
    creates the mart when absent. Returns the mart as stored. An empty ranking
    leaves an existing, empty mart; rewriting the same input gives the same
    table."""
    rows = stamp(ranked, as_of).select([F.col(f.name).cast(f.dataType)
                                        for f in schemas.MART.fields])
    return overwrite_table(rows, table, warehouse)


def read_mart_latest(spark: SparkSession, n: int = 10, table: str = MART_TABLE) -> DataFrame:
    """The documented read of the mart: the ``n`` most recently updated rows,
    ties by ``product_id`` ascending. This is not score order."""
    return (spark.table(table)
            .orderBy(F.col("updated_at").desc(), F.col("product_id").asc()).limit(n))
