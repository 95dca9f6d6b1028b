"""Serving views of a ranking for a key-value store.

Two keys are published: a hash ``top_products`` with one field per product
(the product id as text) holding the item as JSON, without expiry, and a
string ``top_products_list`` holding all items as one JSON array in rank
order, expiring after ten minutes. An item is a ranked row without its
refresh time.

The views are built as DataFrames (``key, field, value`` and ``key, value,
ttl_seconds``) and then written by a :class:`ServingWriter`. The bundled
:class:`TableServingWriter` keeps each key as a Parquet table under a folder;
:class:`ClientServingWriter` writes to any client with the ``delete``/``hset``/
``set(..., ex=)``/``expire`` methods of common key-value stores, from the executors.
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank import schemas
from clickrank.functions.encode import to_json_keep_nulls

HASH_KEY = "top_products"
LIST_KEY = "top_products_list"
LIST_TTL_SECONDS = 600
#: Group of keys that hold the recommendations of one user each.
USER_LISTS = "recommendations"


def _item() -> F.Column:
    return F.struct(*[F.col(c) for c in schemas.RANKED_COLUMNS])


def product_hash_rows(ranked: DataFrame, key: str = HASH_KEY) -> DataFrame:
    """One row per ranked product: ``key``, the product id as decimal text
    and the item as JSON (NULL fields as JSON null, non-ASCII kept)."""
    return ranked.select(F.lit(key).alias("key"),
                         F.col("product_id").cast("string").alias("field"),
                         to_json_keep_nulls(_item()).alias("value"))


def ranked_list_rows(ranked: DataFrame, order_cols: list[str] | None = None,
                     key: str = LIST_KEY, ttl_seconds: int = LIST_TTL_SECONDS) -> DataFrame:
    """One row holding every item as a JSON array in rank order (highest score
    first, then ``order_cols``), or no row for an empty ranking.

    The ranking is at most k rows, so gathering it into one array is bounded.
    Grouping by the key (rather than a global aggregate) gives no row, not an
    empty array, when there is nothing to publish.
    """
    order_cols = order_cols if order_cols is not None else ["product_id"]
    sort_key = F.struct((-F.col("score")).alias("neg_score"),
                        *[F.col(c) for c in order_cols], _item().alias("item"))
    items = F.transform(F.array_sort(F.collect_list(sort_key)), lambda s: s["item"])
    return (ranked.withColumn("key", F.lit(key)).groupBy("key")
            .agg(to_json_keep_nulls(items).alias("value"))
            .select("key", "value", F.lit(ttl_seconds).cast("int").alias("ttl_seconds")))


def user_list_rows(ranked: DataFrame, group: str = USER_LISTS) -> DataFrame:
    """One row per user: the key ``<group>:<user_id>`` and the user's ranked items as
    a JSON array in rank order."""
    item = F.struct(*[F.col(c) for c in ranked.columns if c != "user_id"])
    # A user has a handful of ranked items.
    items = F.array_sort(F.collect_list(F.struct("rank", item.alias("item"))))
    return (ranked.groupBy("user_id").agg(to_json_keep_nulls(F.transform(items, lambda x: x["item"])).alias("value"))
            .select(F.concat_ws(":", F.lit(group), F.col("user_id").cast("string")).alias("key"), "value"))


class ServingWriter:
    """Replaces the serving keys; subclasses decide where they live."""

    def replace_hash(self, rows: DataFrame, key: str) -> None:
        raise NotImplementedError

    def replace_list(self, rows: DataFrame, key: str) -> None:
        raise NotImplementedError

    def touch_list(self, key: str, ttl_seconds: int) -> None:
        """Renew the expiry of the list without changing it."""
        raise NotImplementedError

    def replace_group(self, rows: DataFrame, group: str) -> None:
        """Replace all keys of a group with ``rows`` (``key``, ``value``); keys that aren't among them are deleted."""
        raise NotImplementedError


class TableServingWriter(ServingWriter):
    """Keeps each serving key as a Parquet dataset ``<root>/<key>``.

    Replacing a key overwrites its dataset, which is the delete-then-write of
    a key-value store: an empty input leaves the key with no rows, i.e.
    deleted. The list's expiry is stored as an absolute ``expires_at``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, key: str) -> str:
        return f"{self.root}/{key}"

    def replace_hash(self, rows: DataFrame, key: str) -> None:
        rows.select("key", "field", "value").write.mode("overwrite").parquet(self.path(key))

    def replace_list(self, rows: DataFrame, key: str) -> None:
        (rows.select("key", "value", "ttl_seconds",
                     (F.current_timestamp() + F.make_dt_interval(secs=F.col("ttl_seconds")))
                     .alias("expires_at"))
         .write.mode("overwrite").parquet(self.path(key)))

    def touch_list(self, key: str, ttl_seconds: int) -> None:
        current = self.read(key, ["key", "value"])
        if current is None:
            return
        # The list is one row of at most k items; it is read into the driver
        # so its own files can be overwritten.
        rows = [(r["key"], r["value"], ttl_seconds) for r in current.collect()]
        fresh = self.spark.createDataFrame(rows, "key string, value string, ttl_seconds int")
        self.replace_list(fresh, key)

    def replace_group(self, rows: DataFrame, group: str) -> None:
        rows.select("key", "value").write.mode("overwrite").parquet(self.path(group))

    def read_group(self, group: str) -> DataFrame:
        df = self.read(group, ["key", "value"])
        return df if df is not None else self.spark.createDataFrame([], "key string, value string")

    def read(self, key: str, columns: list[str]) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(key)).select(*columns)
        except AnalysisException:  # the key has never been written
            return None

    def read_hash(self, key: str = HASH_KEY) -> DataFrame:
        df = self.read(key, ["key", "field", "value"])
        return df if df is not None else self.spark.createDataFrame(
            [], "key string, field string, value string")

    def read_list(self, key: str = LIST_KEY) -> DataFrame:
        df = self.read(key, ["key", "value", "ttl_seconds"])
        return df if df is not None else self.spark.createDataFrame(
            [], "key string, value string, ttl_seconds int")


class ClientServingWriter(ServingWriter):
    """Keeps the serving keys in a live key-value store.

    ``client_factory`` is called on the executors, and on the driver to delete or
    renew a key. It returns an object with ``delete(key)``, ``hset(key, mapping=...)``,
    ``set(key, value, ex=seconds)`` and ``expire(key, seconds)``. Groups of keys also
    need ``keys_folder``, shared by all executors, which remembers their keys.
    """

    def __init__(self, client_factory: Callable[[], object], keys_folder: str | None = None):
        self.client_factory = client_factory
        self.keys_folder = keys_folder

    def replace_hash(self, rows: DataFrame, key: str) -> None:
        self.client_factory().delete(key)
        _send_hash(rows, key, self.client_factory)

    def replace_list(self, rows: DataFrame, key: str) -> None:
        self.client_factory().delete(key)
        _send_list(rows, self.client_factory)

    def touch_list(self, key: str, ttl_seconds: int) -> None:
        self.client_factory().expire(key, ttl_seconds)

    def replace_group(self, rows: DataFrame, group: str) -> None:
        if self.keys_folder is None:
            raise ValueError("a group of keys needs keys_folder")
        spark, folder, factory = rows.sparkSession, f"{self.keys_folder.rstrip('/')}/{group}", self.client_factory
        # New keys are noted before they are sent, and old ones until they are deleted. So a run
        # that fails leaves no key behind that the next one wouldn't know of.
        rows.select("key", "value").write.mode("overwrite").parquet(f"{folder}/current")
        current = spark.read.schema("key string, value string").parquet(f"{folder}/current")
        current.select("key").write.mode("append").parquet(f"{folder}/known")
        known = spark.read.schema("key string").parquet(f"{folder}/known").distinct()

        def send(part):
            client = factory()
            for row in part:
                client.set(row["key"], row["value"])

        def delete(part):
            client = factory()
            for row in part:
                client.delete(row["key"])

        current.foreachPartition(send)
        known.join(current, "key", "left_anti").foreachPartition(delete)
        current.select("key").write.mode("overwrite").parquet(f"{folder}/known")


def _send_hash(rows: DataFrame, key: str, client_factory: Callable[[], object]) -> None:
    def send(part):
        mapping = {r["field"]: r["value"] for r in part}
        if mapping:
            client_factory().hset(key, mapping=mapping)

    rows.foreachPartition(send)


def _send_list(rows: DataFrame, client_factory: Callable[[], object]) -> None:
    def send(part):
        for r in part:  # one row at most
            client_factory().set(r["key"], r["value"], ex=int(r["ttl_seconds"]))

    rows.foreachPartition(send)


def publish(ranked: DataFrame, writer: ServingWriter, order_cols: list[str] | None = None,
            hash_key: str = HASH_KEY, list_key: str = LIST_KEY,
            ttl_seconds: int = LIST_TTL_SECONDS) -> None:
    """Replace both serving keys with ``ranked``; an empty ranking deletes
    both keys and writes nothing (no empty array)."""
    writer.replace_hash(product_hash_rows(ranked, hash_key), hash_key)
    writer.replace_list(ranked_list_rows(ranked, order_cols, list_key, ttl_seconds), list_key)


def publish_to_client(ranked: DataFrame, client_factory: Callable[[], object],
                      order_cols: list[str] | None = None, hash_key: str = HASH_KEY,
                      list_key: str = LIST_KEY, ttl_seconds: int = LIST_TTL_SECONDS) -> None:
    """Write both serving keys to a live key-value store from the executors.

    ``client_factory`` is that of :class:`ClientServingWriter`. Both keys are
    deleted before either is written.
    """
    client = client_factory()
    client.delete(hash_key)
    client.delete(list_key)
    _send_hash(product_hash_rows(ranked, hash_key), hash_key, client_factory)
    _send_list(ranked_list_rows(ranked, order_cols, list_key, ttl_seconds), client_factory)
