"""The whole service: from the live click topic to the mart and the serving views.

Two streams run side by side. One counts clicks into the window-count topic, and
appends every closed window once. The other refreshes the ranking on a schedule: it
reads the count topic from its beginning, ranks the newest window against all orders
and publishes the result as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickrank import schemas
from clickrank.functions.scoring import DEFAULT_CLICK_WEIGHT, DEFAULT_ORDER_WEIGHT
from clickrank.functions.timefmt import as_of_literal
from clickrank.plans.flagship import TIE_COLUMNS, newest_candidates
from clickrank.operators import ranking
from clickrank.session import fresh_path
from clickrank.sinks import serving
from clickrank.sinks.publication import Publisher
from clickrank.sources.messages import decode_aggregates
from clickrank.sources.tables import read_order_lines, table_path
from clickrank.streaming.jobs import start_click_window_stream
from clickrank.streaming.topics import read_topic, read_topic_folder

REFRESH_EVERY = "10 minutes"


class Refresher:
    """Refreshes the ranking from a count topic: Kafka options or a topic folder."""

    def __init__(self, spark: SparkSession, count_topic, tables_dir: str, publisher: Publisher, k: int = 10,
                 click_weight: float = DEFAULT_CLICK_WEIGHT, order_weight: float = DEFAULT_ORDER_WEIGHT):
        self.spark, self.count_topic, self.tables_dir = spark, count_topic, tables_dir
        self.publisher, self.k, self.weights = publisher, k, (click_weight, order_weight)

    def rank(self) -> DataFrame:
        """The top products of the newest window of the whole topic."""
        read = read_topic if isinstance(self.count_topic, dict) else read_topic_folder
        candidates = newest_candidates(decode_aggregates(read(self.spark, self.count_topic)))
        totals = ranking.order_totals(read_order_lines(self.spark, self.tables_dir))
        return ranking.top_k_by_score(ranking.enrich_with_orders(candidates, totals, *self.weights), self.k, TIE_COLUMNS)

    def refresh(self, name: str, as_of=None) -> None:
        """Publish the current ranking. A refresh that failed is completed by calling it again with its name."""
        self.publisher.publish(name, self.rank, TIE_COLUMNS, as_of)

    def __call__(self, ticks: DataFrame, batch_id: int) -> None:
        self.refresh(f"scheduled-{batch_id}")


def start_refreshes(refresher: Refresher, checkpoint: str, every: str = REFRESH_EVERY) -> StreamingQuery:
    """Refresh on a schedule, with or without new counts. A refresh that a failure
    interrupted is completed first after a restart from ``checkpoint``."""
    ticks = refresher.spark.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    return (ticks.writeStream.queryName("refresh_ranking").option("checkpointLocation", checkpoint)
            .foreachBatch(refresher).trigger(processingTime=every).start())


def start_service(spark: SparkSession, clicks, tables_dir: str, work: str, count_topic=None,
                  writer: serving.ServingWriter | None = None, table: str = "dwh.top_products_service",
                  count_every: str = "10 seconds", refresh_every: str = REFRESH_EVERY,
                  **ranking_options) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both streams of the service and return them: counting, refreshing.

    ``clicks`` and ``count_topic`` are Kafka options or folders; the count topic is ``<work>/counts``
    by default. With Kafka, ``count_topic`` needs ``topic`` to write and ``subscribe`` to read.
    ``work`` also holds the checkpoints, the warehouse and the mart's history.
    """
    count_topic = count_topic or f"{work}/counts"
    sink = count_topic
    if isinstance(count_topic, dict):
        sink = {name: value for name, value in count_topic.items() if name != "subscribe"}
        count_topic = {name: value for name, value in count_topic.items() if name != "topic"}
    counting = start_click_window_stream(spark, clicks, sink, f"{work}/counting", trigger={"processingTime": count_every})
    refresher = Refresher(spark, count_topic, tables_dir, _publisher(spark, work, writer, table), **ranking_options)
    return counting, start_refreshes(refresher, f"{work}/refreshing", refresh_every)


def _publisher(spark: SparkSession, work: str, writer: serving.ServingWriter | None, table: str) -> Publisher:
    return Publisher(spark, f"{work}/publication", f"{work}/warehouse", writer or serving.TableServingWriter(spark, f"{work}/serving"),
                     table, f"{work}/history")


def clicks_to_serving(spark: SparkSession, tables_dir: str, work: str | None = None, as_of=None,
                      writer: serving.ServingWriter | None = None, table: str = "dwh.top_products_service",
                      **ranking_options) -> DataFrame:
    """Run the service over the click topic kept in a tables folder, until every message is
    counted, with one refresh at the end; returns the mart.

    Run again with the same ``work`` folder it goes on where it stopped: only new messages are
    counted. A refresh that failed is completed by a run with its ``as_of``.
    """
    work = work or fresh_path(spark, "service")
    as_of = as_of_literal(as_of)
    start_click_window_stream(spark, table_path(tables_dir, "click_messages"), f"{work}/counts", f"{work}/counting").awaitTermination()
    refresher = Refresher(spark, f"{work}/counts", tables_dir, _publisher(spark, work, writer, table), **ranking_options)
    refresher.refresh(as_of.isoformat(), as_of)
    return spark.table(table).select([F.col(f.name).cast(f.dataType) for f in schemas.MART.fields])
