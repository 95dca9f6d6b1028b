"""The order export: a headed CSV with the product, units and unit price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank import schemas


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed order CSV with inferred types, taking columns by name.

    Type inference may produce 32-bit or decimal columns; every column is
    selected by its header name and widened (units to BIGINT, price to
    DOUBLE) before any arithmetic, so column order in the file does not
    matter and ``quantity * price`` cannot overflow. Empty fields are NULL.
    """
    raw = (spark.read.option("header", "true").option("inferSchema", "true")
           .option("mode", "FAILFAST").csv(path))
    missing = [c for c in schemas.ORDER_EXPORT_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"order export {path} lacks columns {missing}")
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schemas.ORDER_EXPORT.fields])
