"""Click counts of the heavily clicked products, within a fixed error.

For a history of N clicks that name a product, every product with at least
``support * N`` clicks is reported with an estimate within ``error * N`` of
its true count (``error < support``).

Each task counts the products of its own rows (a vectorised pandas count)
and keeps only those above ``error`` times its own row count; the kept
counts are summed per product across tasks. A product loses at most
``error * n_i`` in task i, so at most ``error * N`` in total, and estimates
never exceed the truth. Reporting every product whose estimate reaches
``(support - error) * N`` therefore includes every product at or above the
support. A task ships at most ``1 / error`` rows whatever the number of
distinct products, so a long tail of rarely clicked products never reaches
the shuffle, and a product holding a third of all clicks is one row per
task. ``exact=True`` counts every product with a partially aggregated
``groupBy`` instead (error 0, one shuffled row per product per task).
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMMARY = "product_id long, n long"


def _exact(keyed: DataFrame, support: float) -> DataFrame:
    counts = keyed.groupBy("product_id").agg(F.count(F.lit(1)).alias("estimate"))
    total = counts.select(F.sum("estimate")).scalar()
    return counts.where(F.col("estimate") >= F.lit(float(support)) * total)


def frequent_products(clicks: DataFrame, support: float = 0.001, error: float = 0.0005,
                      exact: bool = False) -> DataFrame:
    """Products with at least ``support`` of all clicks that name a product,
    repeats included, with an estimate within ``error`` of all clicks:
    ``product_id, estimate``. NULL products never appear."""
    if not 0 < error < support:
        raise ValueError("error must be positive and below support")
    keyed = clicks.where(F.col("product_id").isNotNull()).select("product_id")
    if exact:
        return _exact(keyed, support)

    # Defined here so that it is shipped to the workers with the task.
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            vc = pdf["product_id"].value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        if counts is None or rows == 0:
            return
        kept = counts[counts > error * rows]
        yield pd.DataFrame({"product_id": kept.index.astype("int64"),
                            "n": kept.to_numpy().astype("int64")})

    # A plain count gives the total, so the summary runs once.
    total = keyed.select(F.count("product_id")).scalar()
    return (keyed.mapInPandas(summarise, _SUMMARY)
            .groupBy("product_id").agg(F.sum("n").cast("bigint").alias("estimate"))
            .where(F.col("estimate") >= F.lit(float(support - error)) * total))
