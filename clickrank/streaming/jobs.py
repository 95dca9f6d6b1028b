"""Streaming jobs: counting clicks into the window-count topic, landing raw
clicks, and keeping the mart current.

Each job returns the running ``StreamingQuery``; the ``*_job`` helpers run a
job until the input available at start is consumed (``availableNow``) and
return what it wrote, which is how a backfill or a test uses them. Every job
checkpoints its progress and state, and every sink is replay-safe, so a
restart from the checkpoint neither loses nor repeats output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickrank import schemas
from clickrank.functions.scoring import DEFAULT_CLICK_WEIGHT, DEFAULT_ORDER_WEIGHT
from clickrank.functions.timefmt import as_of_literal, bucket_start_ms, epoch_ms_to_timestamp
from clickrank.plans import duckdb_text as D
from clickrank.plans.backfill import window_count_message
from clickrank.plans.flagship import TIE_COLUMNS, rank_newest_window
from clickrank.session import fresh_path
from clickrank.sinks import mart, serving
from clickrank.sinks.tables import default_warehouse
from clickrank.sources.messages import (
    decode_aggregates, decode_clicks, decode_clicks_with_arrival, invalid_click_messages,
)
from clickrank.sources.tables import read_order_lines, table_path
from clickrank.streaming.topics import (
    TopicFolderWriter, kafka_sink_writer, read_topic_folder, read_topic_stream,
)

WINDOW = "5 minutes"
WATERMARK_DELAY = "5 seconds"


def _start(df: DataFrame, name: str, checkpoint: str, batch_fn, trigger: dict | None,
           output_mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(batch_fn))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _count_sink(sink, partitions: int = 6):
    value = window_count_message()
    if isinstance(sink, dict):
        return kafka_sink_writer(sink, ["product_id"], value)
    return TopicFolderWriter(sink, ["product_id"], value, partitions,
                             order_cols=["window_start_ms"])


def windowed_counts(clicks: DataFrame, time_col: str, window: str, delay: str,
                    dedupe_positions: bool = False) -> DataFrame:
    """Counts per product and tumbling window of ``time_col`` (an instant),
    with a watermark of ``delay`` so each window is emitted once, when it
    closes, and its state is then dropped.

    The watermark follows every row with a time, including rows without a
    product, which are dropped only after it. With ``dedupe_positions`` a
    message position seen twice within the watermark delay (a stored topic
    replayed twice) counts once; it needs ``partition`` and ``offset``.
    """
    # Spark moves a filter that doesn't name the event time below the watermark,
    # where rows without a product would no longer advance it. This one names it.
    counted = F.when(F.col("product_id").isNotNull(), F.col(time_col)).isNotNull()
    timed = clicks.withWatermark(time_col, delay)
    if dedupe_positions:
        timed = (timed.where(F.col(time_col).isNotNull())
                 .dropDuplicatesWithinWatermark(["partition", "offset"]))
    counts = (timed
              .where(counted)
              .groupBy(F.window(time_col, window), "product_id").count())
    return counts.select("product_id",
                         F.unix_millis("window.start").alias("window_start_ms"),
                         F.unix_millis("window.end").alias("window_end_ms"),
                         F.col("count").alias("click_count"))


def start_click_window_stream(spark: SparkSession, source, sink, checkpoint: str,
                              window: str = WINDOW, delay: str = WATERMARK_DELAY,
                              trigger: dict | None = None,
                              dedupe_positions: bool = False) -> StreamingQuery:
    """The counting job: clicks per product and 5-minute event-time window
    with a 5-second watermark, one JSON message per closed window appended
    to the window-count topic. Undecodable messages and clicks without a
    product or event time are skipped, never fatal."""
    clicks = decode_clicks(read_topic_stream(spark, source), dedupe=False)
    keyed = clicks.select("partition", "offset", "product_id",
                          epoch_ms_to_timestamp("event_ts_ms").alias("event_time"))
    counts = windowed_counts(keyed, "event_time", window, delay, dedupe_positions)
    return _start(counts, "click_window_stream", checkpoint, _count_sink(sink), trigger)


def _append_by_window(counts: DataFrame, folder: str, window_col: str, batch_id: int) -> None:
    """Store a batch's counts as ``<folder>/<window>/<batch>``, so that a reader of one window
    lists nothing else. A replayed batch replaces its own rows only."""
    (counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")).repartition(window_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(window_col, "batch_id").parquet(folder))


class _CountArrivals:
    """Per micro-batch: store its counts per product and arrival window, and
    append the total of every window that has closed since, or that had closed
    before and got a late message. Readers take a window's last message.

    A window closes when a message arrives after its end. Topic partitions are
    not read in step, so an earlier window can still grow; its corrected total
    follows. Counts are stored by spans of twelve windows, and a batch reads back only the
    span that was open before it and those that its late messages belong to. Its cost
    doesn't depend on how long the stream has run. Outputs are keyed by the
    batch, so a replay replaces them.
    """

    SPAN_WINDOWS = 12

    def __init__(self, spark: SparkSession, counts_dir: str, window_ms: int, append):
        self.spark, self.counts_dir = spark, counts_dir.rstrip("/")
        self.window_ms, self.append = window_ms, append

    def _latest_before(self, batch_id: int) -> int | None:
        """The latest arrival of all earlier batches."""
        try:
            return self.spark.read.schema("latest_ms bigint").parquet(f"{self.counts_dir}/latest/{batch_id - 1}").first()[0]
        except AnalysisException:  # the first batch
            return None

    def _earlier(self, span_ms: int, batch_id: int) -> DataFrame:
        schema = "product_id bigint, window_start_ms bigint, click_count bigint, batch_id bigint"
        try:
            stored = self.spark.read.schema(schema).parquet(f"{self.counts_dir}/counts/span_ms={span_ms}")
        except AnalysisException:  # the span has no count yet
            stored = self.spark.createDataFrame([], schema)
        return stored.where(F.col("batch_id") < batch_id).select(
            "product_id", "window_start_ms", "click_count", F.lit(False).alias("new"))

    def __call__(self, clicks: DataFrame, batch_id: int) -> None:
        arrival = F.unix_millis("arrival")
        counts = (clicks.groupBy("product_id", bucket_start_ms(arrival, self.window_ms).alias("window_start_ms"))
                  .agg(F.count(F.lit(1)).alias("click_count"), F.max(arrival).alias("latest_ms"))).persist()
        try:
            self._append_totals(counts, batch_id)
        finally:
            counts.unpersist()

    def _append_totals(self, counts: DataFrame, batch_id: int) -> None:
        before, latest = self._latest_before(batch_id), counts.agg(F.max("latest_ms")).first()[0]
        latest = max((x for x in (before, latest) if x is not None), default=None)
        self.spark.range(1).select(F.lit(latest).cast("bigint").alias("latest_ms")).coalesce(1).write.mode(
            "overwrite").parquet(f"{self.counts_dir}/latest/{batch_id}")
        counts = counts.where("product_id is not null").select("product_id", "window_start_ms", "click_count", F.lit(True).alias("new"))
        span_ms = self.SPAN_WINDOWS * self.window_ms
        spans = counts.withColumn("span_ms", bucket_start_ms("window_start_ms", span_ms))
        _append_by_window(spans.drop("new"), f"{self.counts_dir}/counts", "span_ms", batch_id)
        if latest is None:
            return
        if before is not None:
            # Later spans than the one that was open have no earlier counts.
            opened = before - before % span_ms
            late = spans.where(F.col("span_ms") < opened).select("span_ms").distinct().collect()
            for start in [opened, *(r.span_ms for r in late)]:
                counts = counts.unionByName(self._earlier(start, batch_id))
        end = F.col("window_start_ms") + self.window_ms
        totals = (counts.where(end <= latest).groupBy("product_id", "window_start_ms")
                  .agg(F.sum("click_count").alias("click_count"), F.max("new").alias("new")))
        closed = F.lit(True) if before is None else (F.col("new") | (end > before))
        self.append(totals.where(closed).select("product_id", "window_start_ms", end.alias("window_end_ms"), "click_count"),
                    batch_id)


def start_arrival_time_counts(spark: SparkSession, source, sink, checkpoint: str,
                              window_sec: int = 300, trigger: dict | None = None) -> StreamingQuery:
    """Clicks per product and window of their arrival time, whatever their
    own event time. No message is dropped as late: a closed window that
    still grows is appended again with its corrected total. Counts are kept
    under ``<checkpoint>-counts``."""
    clicks = decode_clicks_with_arrival(read_topic_stream(spark, source), dedupe=False)
    keyed = clicks.select("product_id", F.col("timestamp").alias("arrival"))
    counter = _CountArrivals(spark, f"{checkpoint.rstrip('/')}-counts", int(window_sec) * 1000, _count_sink(sink))
    return _start(keyed.where("arrival is not null"), "arrival_time_counts", checkpoint, counter, trigger)


def _run_counts(spark: SparkSession, starter, source, work: str | None, name: str, **kw) -> DataFrame:
    work = work or fresh_path(spark, name)
    topic = f"{work}/topic"
    query = starter(spark, source, topic, f"{work}/checkpoint", **kw)
    query.awaitTermination()
    decoded = decode_aggregates(read_topic_folder(spark, topic))
    # The last message of a product and window has its final count.
    return (decoded.groupBy("product_id", "window_start_ms", "window_end_ms")
            .agg(F.max_by("click_count", "offset").alias("click_count")).select(*schemas.WINDOW_COUNT_COLUMNS))


def click_window_stream_job(spark: SparkSession, source, work: str | None = None) -> DataFrame:
    """Run the counting job over what the source holds now; return the counts
    it appended to its topic folder."""
    return _run_counts(spark, start_click_window_stream, source, work, "click-window-stream")


def arrival_time_counts_job(spark: SparkSession, source, work: str | None = None,
                            window_sec: int = 300) -> DataFrame:
    """Run the arrival-time counter over what the source holds now; return
    the counts it appended."""
    return _run_counts(spark, start_arrival_time_counts, source, work, "arrival-time-counts",
                       window_sec=window_sec)


class _LandClicks:
    """Per micro-batch: decoded clicks to the raw table, the rest to the
    quarantine, each in a batch-keyed folder (replays overwrite themselves)."""

    def __init__(self, table_dir: str, quarantine_dir: str):
        self.table_dir = table_dir.rstrip("/")
        self.quarantine_dir = quarantine_dir.rstrip("/")

    def __call__(self, envelopes: DataFrame, batch_id: int) -> None:
        envelopes.persist()
        try:
            (decode_clicks(envelopes).select(*schemas.CLICK_COLUMNS)
             .write.mode("overwrite").parquet(f"{self.table_dir}/batch_id={batch_id}"))
            (invalid_click_messages(envelopes)
             .write.mode("overwrite").parquet(f"{self.quarantine_dir}/batch_id={batch_id}"))
        finally:
            envelopes.unpersist()


def start_land_raw_clicks(spark: SparkSession, source, table_dir: str, quarantine_dir: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land the click topic into the typed raw clicks table, quarantining
    messages that are not click objects together with the reason."""
    envelopes = read_topic_stream(spark, source)
    return _start(envelopes, "land_raw_clicks", checkpoint,
                  _LandClicks(table_dir, quarantine_dir), trigger)


def read_landed(spark: SparkSession, folder: str, schema) -> DataFrame:
    try:
        df = spark.read.parquet(folder)
    except AnalysisException:  # no batch landed yet
        return spark.createDataFrame([], schema)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def land_raw_clicks_job(spark: SparkSession, source, work: str | None = None) -> DataFrame:
    """Land everything the click topic holds now; return the raw clicks table."""
    work = work or fresh_path(spark, "land-raw-clicks")
    query = start_land_raw_clicks(spark, source, f"{work}/raw_clicks", f"{work}/quarantine",
                                  f"{work}/checkpoint")
    query.awaitTermination()
    return read_landed(spark, f"{work}/raw_clicks", schemas.CLICK)


class _RefreshMart:
    """Per refresh: store the batch's decoded counts, rank the newest window
    of everything stored against freshly read orders, and replace the mart
    and serving views when the ranking changed; otherwise only renew the
    list's expiry.

    Counts are stored under ``<log_dir>/window_end_ms=<end>/batch_id=<n>``, and
    a refresh lists and reads only the newest window's folder. Folders of older windows
    can be deleted at any time. The newest end only grows: it is carried
    from refresh to refresh and found among the stored folders once, on
    the first refresh after a start.
    """

    def __init__(self, spark: SparkSession, log_dir: str, tables_dir: str, warehouse: str,
                 writer: serving.ServingWriter, table: str, k: int,
                 weights: tuple[float, float]):
        self.spark = spark
        self.log_dir = log_dir.rstrip("/")
        self.tables_dir = tables_dir
        self.warehouse = warehouse
        self.writer = writer
        self.table = table
        self.k = k
        self.weights = weights
        self.published = f"{self.log_dir}-published"
        self.newest_end = None

    def _newest_stored_end(self) -> int | None:
        try:
            return self.spark.read.parquet(self.log_dir).agg(F.max("window_end_ms")).first()[0]
        except AnalysisException:  # nothing stored yet
            return None

    def __call__(self, envelopes: DataFrame, batch_id: int) -> None:
        if self.newest_end is None:
            self.newest_end = self._newest_stored_end()
        decoded = decode_aggregates(envelopes.where(F.col("value").isNotNull())).persist()
        try:
            batch_end = decoded.agg(F.max("window_end_ms")).first()[0]
            if batch_end is not None:  # an idle refresh stores nothing
                _append_by_window(decoded, self.log_dir, "window_end_ms", batch_id)
        finally:
            decoded.unpersist()
        self.newest_end = max((x for x in (self.newest_end, batch_end) if x is not None), default=None)
        if self.newest_end is None:
            return
        window = (self.spark.read.parquet(f"{self.log_dir}/window_end_ms={self.newest_end}").drop("batch_id")
                  .withColumn("window_end_ms", F.lit(self.newest_end).cast("bigint")))
        orders = read_order_lines(self.spark, self.tables_dir)
        ranked = rank_newest_window(window, orders, self.k, *self.weights, keep_ties=True).persist()
        try:
            if self._unchanged(ranked.select(*schemas.RANKED_COLUMNS)):
                self.writer.touch_list(serving.LIST_KEY, serving.LIST_TTL_SECONDS)
                return
            mart.overwrite_mart(ranked, self.warehouse, as_of_literal(None), self.table)
            serving.publish(ranked, self.writer, TIE_COLUMNS)
            # Written last: a refresh that failed halfway is published again.
            ranked.select(*schemas.RANKED_COLUMNS).write.mode("overwrite").parquet(self.published)
        finally:
            ranked.unpersist()

    def _unchanged(self, ranked: DataFrame) -> bool:
        """Whether the last ranking that reached the mart and both views is this
        one. Sums of money are compared in cents: their last digits depend on
        the order in which tasks finish."""
        try:
            current = self.spark.read.parquet(self.published)
        except AnalysisException:  # nothing published yet
            return False
        if not self.spark.catalog.tableExists(self.table):
            return False
        ranked, current = (df.withColumn("revenue", F.round("revenue", 2)) for df in (ranked, current))
        # Both sides hold at most k rows.
        return ranked.exceptAll(current).isEmpty() and current.exceptAll(ranked).isEmpty()


def _timer(spark: SparkSession) -> DataFrame:
    """Envelopes without a message, one a second."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    return ticks.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.ENVELOPE.fields])


def start_continuous_top_products(spark: SparkSession, source, tables_dir: str, work: str,
                                  warehouse: str | None = None,
                                  writer: serving.ServingWriter | None = None,
                                  table: str = mart.MART_TABLE, k: int = 10,
                                  trigger: dict | None = None,
                                  click_weight: float = DEFAULT_CLICK_WEIGHT,
                                  order_weight: float = DEFAULT_ORDER_WEIGHT,
                                  when_idle: bool | None = None) -> StreamingQuery:
    """Keep the mart and serving views current from the window-count stream,
    refreshing every 10 minutes by default. All received counts are kept in
    ``<work>/log`` and each refresh ranks from that table, so a window whose
    messages span refreshes is ranked whole; only the newest window's part
    of it is read. An idle refresh never clears the mart.

    With ``when_idle``, the default on the 10-minute schedule, a refresh also happens
    when no message came, driven by a timer stream beside the topic: it renews the
    list's expiry and takes up changed orders. The timer counts as a source of its
    own, so a checkpoint can't be continued with the other choice."""
    warehouse = warehouse or default_warehouse(spark)
    writer = writer or serving.TableServingWriter(spark, f"{work}/serving")
    envelopes = read_topic_stream(spark, source)
    if when_idle or (when_idle is None and trigger is None):
        envelopes = envelopes.unionByName(_timer(spark))
    fn = _RefreshMart(spark, f"{work}/log", tables_dir, warehouse, writer, table, k,
                      (click_weight, order_weight))
    return _start(envelopes, "continuous_top_products", f"{work}/checkpoint", fn,
                  trigger or {"processingTime": "10 minutes"})


def continuous_top_products_job(spark: SparkSession, source, tables_dir: str,
                                work: str | None = None, table: str = "dwh.top_products_live") -> DataFrame:
    """Run the continuous refresh over what the log holds now; return the mart."""
    work = work or fresh_path(spark, "continuous-top-products")
    query = start_continuous_top_products(spark, source, tables_dir, work,
                                          warehouse=f"{work}/warehouse", table=table,
                                          trigger={"availableNow": True})
    query.awaitTermination()
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], schemas.MART)
    return spark.table(table)


def click_window_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counting job over the click topic kept in a tables folder."""
    return click_window_stream_job(spark, table_path(tables_dir, "click_messages"))


def arrival_time_counts(spark: SparkSession, tables_dir: str, window_sec: int = 300) -> DataFrame:
    """The arrival-time counter over the click topic kept in a tables folder."""
    return arrival_time_counts_job(spark, table_path(tables_dir, "click_messages"),
                                   window_sec=window_sec)


def land_raw_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the click topic kept in a tables folder into a raw clicks table."""
    return land_raw_clicks_job(spark, table_path(tables_dir, "click_messages"))


def continuous_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continuous mart refresh over the count log kept in a tables folder."""
    return continuous_top_products_job(spark, table_path(tables_dir, "window_count_log"),
                                       tables_dir)



class _AppendBatch:
    """Per micro-batch: the rows to a batch-keyed folder (replays overwrite)."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")


def start_stream_clicks(spark: SparkSession, source, folder: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Read the click topic as an unbounded stream of message values and land
    them, unparsed, in a folder."""
    values = read_topic_stream(spark, source).select("value")
    return _start(values, "stream_clicks", checkpoint, _AppendBatch(folder), trigger)


def start_event_time_watermark(spark: SparkSession, source, folder: str, checkpoint: str,
                               delay: str = WATERMARK_DELAY,
                               trigger: dict | None = None) -> StreamingQuery:
    """Decoded clicks with ``event_time`` (their ``event_ts_ms`` as an
    instant) declared as event time with ``delay`` of allowed disorder. A
    stateless stream drops nothing; the watermark governs the stateful
    operators that follow it."""
    clicks = decode_clicks(read_topic_stream(spark, source), dedupe=False)
    timed = (clicks.withColumn("event_time", epoch_ms_to_timestamp("event_ts_ms"))
             .withWatermark("event_time", delay)
             .select("partition", "offset", "product_id", "event_ts_ms", "event_time"))
    return _start(timed, "event_time_watermark", checkpoint, _AppendBatch(folder), trigger)


def _run_to_folder(spark: SparkSession, starter, source, work: str | None, name: str,
                   schema: str) -> DataFrame:
    work = work or fresh_path(spark, name)
    query = starter(spark, source, f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    try:
        return spark.read.parquet(f"{work}/out").drop("batch_id")
    except AnalysisException:  # the source held nothing
        return spark.createDataFrame([], schema)


def stream_clicks(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Stream the click topic kept in a tables folder; return the values landed."""
    return _run_to_folder(spark, start_stream_clicks, table_path(tables_dir, "click_messages"),
                          work, "stream-clicks", "value string")


def event_time_watermark(spark: SparkSession, tables_dir: str,
                         work: str | None = None) -> DataFrame:
    """Stream the decoded clicks of a tables folder with their event time."""
    return _run_to_folder(
        spark, start_event_time_watermark, table_path(tables_dir, "click_messages"), work,
        "event-time-watermark", "partition int, offset bigint, product_id bigint, "
        "event_ts_ms bigint, event_time timestamp")

# Reference statements (DuckDB) for the jobs above, run over what the source
# held when they started, used by the tests.
CLICK_WINDOW_STREAM_SQL = f"""WITH {D.CLICK_OBJECTS}
SELECT product_id, {D.floor_to('event_ts_ms', 300000)} AS window_start_ms,
       {D.floor_to('event_ts_ms', 300000)} + 300000 AS window_end_ms, count(*) AS click_count
FROM click_objects WHERE product_id IS NOT NULL AND event_ts_ms IS NOT NULL
GROUP BY 1, 2, 3
HAVING {D.floor_to('event_ts_ms', 300000)} + 300000
       <= (SELECT max(event_ts_ms) FROM click_objects) - 5000"""

ARRIVAL_TIME_COUNTS_SQL = f"""WITH {D.CLICK_OBJECTS}
SELECT product_id, {D.floor_to('epoch_ms("timestamp")', 300000)} AS window_start_ms,
       {D.floor_to('epoch_ms("timestamp")', 300000)} + 300000 AS window_end_ms,
       count(*) AS click_count
FROM click_objects WHERE product_id IS NOT NULL
GROUP BY 1, 2, 3
HAVING ({D.floor_to('epoch_ms("timestamp")', 300000)} + 300000) * 1000
       <= (SELECT max(epoch_us("timestamp")) FROM click_objects)"""

LAND_RAW_CLICKS_SQL = f"""WITH {D.CLICK_OBJECTS}
SELECT event_id, user_id, product_id, category, event_ts_ms, event_ts FROM click_objects"""

STREAM_CLICKS_SQL = "SELECT value FROM click_messages"

EVENT_TIME_WATERMARK_SQL = f"""WITH {D.CLICK_OBJECTS}
SELECT "partition", "offset", product_id, event_ts_ms, epoch_ms(event_ts_ms) AS event_time
FROM click_objects"""
