"""Data tests on produced tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_failures(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """One row per column: how many rows of ``df`` hold NULL there.

    All columns are counted in a single pass. Output: ``model, column_name,
    failures, passed``.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.stack(F.lit(len(columns)),
                      *[x for c in columns for x in (F.lit(c), F.col(c))])
    return (counts.select(stacked.alias("column_name", "failures"))
            .select(F.lit(model).alias("model"), "column_name",
                    F.col("failures").cast("bigint").alias("failures"),
                    (F.col("failures") == 0).alias("passed")))
