"""Correcting the window-count topic after late clicks or outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.timefmt import bucket_start_ms
from clickrank.operators import ranking, reconcile, windows
from clickrank.plans import duckdb_text as D
from clickrank.plans.audits import WINDOW_COUNT_RECONCILIATION_SQL
from clickrank.plans.backfill import window_count_message
from clickrank.session import fresh_path, materialize
from clickrank.sources.messages import decode_aggregates, decode_clicks_with_arrival
from clickrank.sources.tables import read_click_messages, read_window_count_log
from clickrank.streaming.topics import TopicFolderWriter, kafka_sink_writer, read_topic, read_topic_folder


def repair_window_log(spark: SparkSession, tables_dir: str, topic=None, window_ms: int = windows.FIVE_MINUTES_MS,
                      delay_ms: int = 5000) -> DataFrame:
    """Append the right count wherever the window-count log disagrees with a recount of the click topic.

    Returns what was appended: ``product_id``, the window's bounds, ``click_count`` (the recount) and
    ``logged_count``, NULL if the log lacked it. Only closed windows are judged: those that end
    ``delay_ms`` before the newest click, or earlier. Counts without any click left in
    the topic stay as they are.

    Corrections go to ``topic``: Kafka options (``topic`` to write, ``subscribe`` to read), or
    a folder that continues the log kept in ``tables_dir``. Each is the last message of its product,
    so readers that take the last count see it. Running again appends nothing, and completes a run that failed.
    """
    topic = topic or fresh_path(spark, "window-count-corrections")
    if isinstance(topic, dict):
        log = read_topic(spark, {name: value for name, value in topic.items() if name != "topic"})
    else:
        log = read_window_count_log(spark, tables_dir).unionByName(read_topic_folder(spark, topic))
    decoded = decode_aggregates(log)

    # One pass over the click topic: clicks without a product don't count, but tell how far time has come.
    clicks = decode_clicks_with_arrival(read_click_messages(spark, tables_dir)).where("event_ts_ms is not null")
    counted = materialize(
        clicks.groupBy("product_id", (bucket_start_ms("event_ts_ms", window_ms) + window_ms).alias("window_end_ms"))
        .agg(F.count(F.lit(1)).alias("click_count"), F.max("event_ts_ms").alias("newest_ms")))
    newest_ms = counted.agg(F.max("newest_ms")).first()[0]
    recount = counted.where(F.col("product_id").isNotNull() & (F.col("window_end_ms") <= (newest_ms or 0) - delay_ms))

    found = reconcile.reconcile_counts(ranking.compact_window_log(decoded), recount)
    # A product's messages are compared by partition before offset, so its correction goes to its last partition.
    last = decoded.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.max("partition").alias("partition"))
    wrong = materialize(
        found.where(F.col("status").isin("mismatch", "missing_in_log")).join(last, "product_id", "left").select(
            "product_id", (F.col("window_end_ms") - window_ms).alias("window_start_ms"), "window_end_ms",
            F.col("recount").alias("click_count"), "logged_count", "partition"))

    value, keys = window_count_message(), ["product_id"]
    if isinstance(topic, dict):
        write = kafka_sink_writer({name: x for name, x in topic.items() if name != "subscribe"}, keys, value, "partition")
    else:
        write = TopicFolderWriter(topic, keys, value, order_cols=["window_start_ms"], partition_col="partition")
    newest_offset = log.agg(F.max("offset")).first()[0]
    write(wrong, TopicFolderWriter.batch_after(newest_offset))
    return wrong.drop("partition")


# Reference statement (DuckDB), used by the tests.
REPAIR_WINDOW_LOG_SQL = f"""WITH r AS ({WINDOW_COUNT_RECONCILIATION_SQL})
SELECT product_id, window_end_ms - 300000 AS window_start_ms, window_end_ms, recount AS click_count, logged_count
FROM r WHERE status IN ('mismatch', 'missing_in_log')
  AND window_end_ms <= (WITH {D.CLICK_OBJECTS} SELECT max(event_ts_ms) FROM click_objects) - 5000"""
