"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A new batch of
documents is reduced to one row per digest, compared with the index by a
sort-merge anti-join that leaves the index where it lies, and its new digests
are appended. So each load costs a shuffle of its own digests only.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.corpus import stored

#: Buckets of a new index. A bucket should stay within an executor's memory.
BUCKETS = 64


def text_digest(text: str = "text"):
    """SHA-256 of the text in UTF-8, lowercase hex; NULL counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


class DigestIndex:
    """Digests of all texts seen so far, with the document that stands for each.

    ``path`` is a folder that all executors reach. Opening the same path again,
    in any session, continues the same index; ``buckets`` must then be the same.
    Every digest is stored with the load that brought it. A load that failed after its digests
    were stored can be tried again under its name: its own digests don't count as seen.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id BIGINT, group_size BIGINT, load STRING)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
            LOCATION '{path}'""")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, text: str = "text", key: str = "doc_id", load: str | None = None) -> DataFrame:
        """Append the digests of ``docs`` that the index lacks, and return them:
        ``digest``, ``keep_id`` (the largest key of the equal texts) and
        ``group_size`` (their rows). Digests that an earlier try of ``load`` appended are returned too."""
        groups = docs.select(text_digest(text).alias("digest"), F.col(key).cast("bigint").alias("key")).groupBy(
            "digest").agg(F.max("key").alias("keep_id"), F.count("*").alias("group_size"))
        seen = self.read() if load is None else self.read().where(F.col("load") != load)
        new = stored(groups.join(seen.select("digest").hint("merge"), "digest", "left_anti"), "new-digests")
        missing = new
        if load is not None:
            missing = new.join(self.read().where(F.col("load") == load).select("digest"), "digest", "left_anti")
        missing.withColumn("load", F.lit(load or uuid.uuid4().hex)).repartition(self.buckets, "digest").write.insertInto(self.table)
        return new


def label_copies(docs: DataFrame, index: DigestIndex, text: str = "text", key: str = "doc_id",
                 load: str | None = None) -> DataFrame:
    """Every document with its verdict: ``key``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest key stays; a text that the index
    already had stays nowhere in ``docs``, and its ``keep_id`` and
    ``group_size`` are those of the index. Repeated rows (equal key and text)
    are all marked alike. If all keys of a text are NULL, so is its ``keep_id``.
    A load that is tried again under its name ``load`` gets the verdicts of its first try.
    """
    new = index.add(docs, text, key, load)
    verdicts = index.read().drop("load").join(new.select("digest", F.lit(True).alias("new")), "digest", "left")
    digests = docs.select(F.col(key).alias("key"), text_digest(text).alias("digest"))
    return digests.join(verdicts, "digest").select(
        F.col("key").alias(key), "keep_id", "group_size",
        (F.col("new").isNotNull() & F.col("key").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, index: DigestIndex, text: str = "text", key: str = "doc_id",
                load: str | None = None) -> DataFrame:
    """``docs`` with one row for each text that the index lacked: the row with
    the largest key, and one of them if that row is repeated. Columns stay as they are.
    Name the ``load`` if it may be tried again before its documents are stored."""
    stay = index.add(docs, text, key, load).select(F.col("digest").alias("_digest"), F.col("keep_id").alias("_keep"))
    marked = docs.withColumn("_text_digest", text_digest(text))
    # Joined on the key as well, so that the copies of a frequent text spread over all tasks.
    found = marked.join(stay, (F.col("_text_digest") == F.col("_digest"))
                        & F.coalesce(F.col(key).cast("string"), F.lit("")).eqNullSafe(
                            F.coalesce(F.col("_keep").cast("string"), F.lit(""))))
    return found.dropDuplicates(["_digest"]).select(*docs.columns)
