"""Publishing the flagship ranking: the mart and the serving views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.plans.flagship import TIE_COLUMNS, top_products
from clickrank.plans.refresh import default_serving_root
from clickrank.sinks import mart, serving
from clickrank.sinks.tables import default_warehouse


def overwrite_mart(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                   as_of=None) -> DataFrame:
    """Replace the mart with the current flagship ranking, every row stamped
    with one refresh time (``as_of``, now by default); returns the stored mart."""
    return mart.overwrite_mart(top_products(spark, tables_dir),
                               warehouse or default_warehouse(spark), as_of)


def publish_product_hash(spark: SparkSession, tables_dir: str,
                         writer: serving.TableServingWriter | None = None) -> DataFrame:
    """Replace the ``top_products`` hash (one JSON item per product, no
    expiry) with the current ranking; returns the hash as stored."""
    writer = writer or serving.TableServingWriter(spark, default_serving_root(spark))
    ranked = top_products(spark, tables_dir)
    writer.replace_hash(serving.product_hash_rows(ranked), serving.HASH_KEY)
    return writer.read_hash(serving.HASH_KEY)


def publish_ranked_list(spark: SparkSession, tables_dir: str,
                        writer: serving.TableServingWriter | None = None) -> DataFrame:
    """Replace ``top_products_list`` (all items as one JSON array in rank
    order, 600 s expiry) with the current ranking; returns it as stored."""
    writer = writer or serving.TableServingWriter(spark, default_serving_root(spark))
    ranked = top_products(spark, tables_dir, keep_ties=True)
    writer.replace_list(serving.ranked_list_rows(ranked, TIE_COLUMNS), serving.LIST_KEY)
    return writer.read_list(serving.LIST_KEY)
