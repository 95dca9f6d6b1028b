"""Topics as streams: a Kafka topic or a folder of envelope files.

An envelope is ``(value, partition, offset, timestamp)``. A source is either a
dict of Kafka reader options (``kafka.bootstrap.servers``, ``subscribe``, ...)
or a path to Parquet envelope files. A sink is likewise a dict of Kafka writer
options or a folder.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank import schemas
from clickrank.session import checkpoint_small



def read_topic_stream(spark: SparkSession, source, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of envelopes from a Kafka topic or a folder.

    A path naming a single Parquet file is read through its folder with a
    file-name filter, since streaming file sources read folders.
    """
    if isinstance(source, dict):
        raw = spark.readStream.format("kafka").options(**source).load()
        return raw.select(F.col("value").cast("string").alias("value"), "partition", "offset",
                          "timestamp")
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = source.rstrip("/")
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path).select(*[f.name for f in schemas.ENVELOPE.fields])


def read_topic(spark: SparkSession, source) -> DataFrame:
    """A whole topic as a batch of envelopes: a Kafka topic from its earliest
    to its latest offsets (a batch read commits nothing, so every replay
    sees the whole log), or Parquet envelope files at a path."""
    if isinstance(source, dict):
        options = {"startingOffsets": "earliest", "endingOffsets": "latest", **source}
        raw = spark.read.format("kafka").options(**options).load()
        return raw.select(F.col("value").cast("string").alias("value"), "partition", "offset",
                          "timestamp")
    return spark.read.parquet(source).select(*[f.name for f in schemas.ENVELOPE.fields])


def read_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A topic folder written by :class:`TopicFolderWriter`, as envelopes."""
    try:
        df = spark.read.parquet(folder)
    except AnalysisException:  # nothing was ever appended
        return spark.createDataFrame([], schemas.ENVELOPE)
    return df.select(*[f.name for f in schemas.ENVELOPE.fields])


class TopicFolderWriter:
    """``foreachBatch`` writer appending messages to a topic folder.

    Each micro-batch lands in its own sub-folder ``batch_id=<n>``, written in
    overwrite mode: a batch replayed after a failure replaces its own earlier
    attempt, so a restart neither loses nor repeats messages. Messages are
    assigned to ``partitions`` partitions by a hash of ``key_cols`` (one
    product always lands in the same partition, so its messages keep their
    order) and get offsets that are unique and grow from batch to batch;
    within a batch they follow ``key_cols``, then ``order_cols``. A row can name its own
    partition in ``partition_col``.
    """

    def __init__(self, folder: str, key_cols: list[str], value: F.Column | None = None,
                 partitions: int = 6, order_cols: list[str] | None = None,
                 partition_col: str | None = None):
        self.folder = folder.rstrip("/")
        self.key_cols = key_cols
        self.order_cols = list(order_cols or [])
        self.value = value
        self.partitions = partitions
        self.partition_col = partition_col

    @staticmethod
    def batch_after(offset: int | None) -> int:
        """A batch whose messages come after a topic's largest offset (None: an empty topic)."""
        return 0 if offset is None else (offset >> 32) + 1

    def envelopes(self, df: DataFrame, batch_id: int) -> DataFrame:
        """The batch as envelopes with offsets ``batch_id * 2**32 + i``, where
        ``i`` numbers the batch's rows by topic partition, key and order.

        The batch is range-partitioned and sorted in that order and
        checkpointed, which fixes its partitioning. Rows are counted per Spark
        partition (one row each), prefix sums of those counts are broadcast
        back, and each row adds its index within its partition.
        """
        value = self.value if self.value is not None else F.col("value")
        own = F.col(self.partition_col) if self.partition_col else F.lit(None)
        hashed = F.pmod(F.xxhash64(*[F.col(c) for c in self.key_cols]), F.lit(self.partitions))
        keyed = df.select(*self.key_cols, *self.order_cols, value.alias("value"),
                          F.coalesce(own, hashed).cast("int").alias("partition"))
        base = F.lit(batch_id).cast("bigint") * F.lit(1 << 32)
        order = ["partition", *self.key_cols, *self.order_cols, "value"]
        keyed = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
        fixed = checkpoint_small(keyed.drop(*self.key_cols, *self.order_cols)
                                 .withColumn("_pid", F.spark_partition_id())
                                 .withColumn("_mid", F.monotonically_increasing_id()))
        counts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
        earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        bases = counts.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                              .alias("_base"))
        index = F.col("_base") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
        return fixed.join(F.broadcast(bases), "_pid").select(
            "value", "partition", (base + index).alias("offset"),
            F.current_timestamp().alias("timestamp"))

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            if df.isEmpty():  # nothing to append; a replay of this batch is empty too
                return
            (self.envelopes(df, batch_id).write.mode("overwrite")
             .parquet(f"{self.folder}/batch_id={batch_id}"))
        finally:
            df.unpersist()


def kafka_sink_writer(options: dict[str, str], key_cols: list[str], value: F.Column,
                      partition_col: str | None = None):
    """``foreachBatch`` writer producing to a Kafka topic (key: ``key_cols``
    joined as text, so one product always goes to one partition, unless a row
    names another in ``partition_col``). Kafka sinks
    are at-least-once: consumers treat a repeated message as the same write,
    which last-write-wins reading makes harmless."""

    def write(df: DataFrame, batch_id: int) -> None:
        key = F.concat_ws(",", *[F.col(c).cast("string") for c in key_cols])
        own = [F.col(partition_col).alias("partition")] if partition_col else []
        (df.select(key.alias("key"), value.alias("value"), *own)
         .write.format("kafka").options(**options).save())

    return write
