"""One scheduled ranking refresh, and the replay of past refreshes.

A refresh replays the window-count log from its beginning (reading commits
nothing, so every refresh sees the whole log), ranks the newest window
against the order export, and replaces the mart and both serving views.
The ranking (at most k rows) is kept in memory while the mart and both
serving views are written from it, so it is not recomputed per sink.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank import schemas
from clickrank.functions.scoring import DEFAULT_CLICK_WEIGHT, DEFAULT_ORDER_WEIGHT
from clickrank.functions.timefmt import as_of_literal, bound_to_timestamp, iso_utc_from_ms
from clickrank.operators import ranking
from clickrank.plans import duckdb_text as D
from clickrank.plans.flagship import TIE_COLUMNS, newest_candidates, rank_candidates
from clickrank.session import checkpoint_small, fresh_path, materialize, work_path
from clickrank.sinks import history, mart, serving
from clickrank.sinks.tables import default_warehouse, ensure_namespaces, overwrite_table
from clickrank.sources.messages import decode_aggregates, decoded_aggregates_with_flags
from clickrank.sources.orders_csv import read_orders_csv
from clickrank.sources.tables import read_order_lines, read_window_count_log
from clickrank.streaming.topics import read_topic

RAW_ORDERS_TABLE = "raw.orders"
TICK_MS = 600_000


def default_serving_root(spark: SparkSession) -> str:
    """Where the table-backed serving views live when no writer is given."""
    return work_path(spark, "serving")


def refresh_raw_orders(spark: SparkSession, csv_path: str, warehouse: str | None = None) -> DataFrame:
    """Create the ``raw`` and ``dwh`` namespaces if absent and replace
    ``raw.orders`` with the order CSV's rows; returns the stored table."""
    warehouse = warehouse or default_warehouse(spark)
    ensure_namespaces(spark, warehouse, "raw", "dwh")
    return overwrite_table(read_orders_csv(spark, csv_path), RAW_ORDERS_TABLE, warehouse)


def ranking_refresh(spark: SparkSession, tables_dir: str, orders_csv: str,
                    warehouse: str | None = None, as_of=None,
                    writer: serving.ServingWriter | None = None, k: int = 10,
                    click_weight: float = DEFAULT_CLICK_WEIGHT,
                    order_weight: float = DEFAULT_ORDER_WEIGHT, count_topic=None) -> DataFrame:
    """One refresh: rank the newest logged window against the order CSV and
    replace the mart (one ``updated_at`` = ``as_of``) and both serving views.

    The log is the stored table, or ``count_topic``: Kafka options or a topic
    folder, read from its beginning.

    When the newest window has no complete message the ranking is empty: the
    mart is emptied, both serving keys are deleted and orders are not
    reloaded. Returns the mart as stored.
    """
    as_of = as_of_literal(as_of)
    warehouse = warehouse or default_warehouse(spark)
    writer = writer or serving.TableServingWriter(spark, default_serving_root(spark))
    log = read_window_count_log(spark, tables_dir) if count_topic is None else read_topic(spark, count_topic)
    decoded = decode_aggregates(log)
    # Read twice (emptiness, then ranking): kept, at one row per product.
    candidates = checkpoint_small(newest_candidates(decoded))
    if candidates.isEmpty():
        orders = spark.createDataFrame([], schemas.ORDER_EXPORT)
    else:
        orders = refresh_raw_orders(spark, orders_csv, warehouse)
    # At most k rows, read by three sinks: kept rather than ranked three times.
    ranked = rank_candidates(candidates, orders, k, click_weight, order_weight,
                             keep_ties=True).persist()
    try:
        stored = mart.overwrite_mart(ranked, warehouse, as_of)
        serving.publish(ranked, writer, order_cols=TIE_COLUMNS)
    finally:
        ranked.unpersist()
    return stored


def _micros_tick(ts: F.Column) -> F.Column:
    """The first multiple of the tick at or after an instant, in epoch ms."""
    us = F.unix_micros(ts)
    step = F.lit(TICK_MS * 1000)
    return ((us + F.pmod(-us, step)) / F.lit(1000)).cast("bigint")


def _messages_by_tick(spark: SparkSession, tables_dir: str, tick_ms: int) -> DataFrame:
    """The log's messages with ``seen_tick``, the first refresh that sees each."""
    if tick_ms != TICK_MS:
        raise ValueError("past refreshes are known for the 10-minute schedule only")
    rows = decoded_aggregates_with_flags(read_window_count_log(spark, tables_dir))
    return rows.withColumn("seen_tick", _micros_tick(F.col("timestamp")))


def _newest_windows(rows: DataFrame, tick_ms: int) -> DataFrame:
    """The ticks ``t1`` to ``t2`` at which the window that ends at ``end`` was the newest, for
    every window that ever was. Its size is bounded by the time span, not by the data."""
    # One row per tick of arrival: the tick range (over every message) and
    # the largest end first seen at each tick (over JSON objects).
    per_tick = checkpoint_small(
        rows.groupBy("seen_tick")
        .agg(F.max(F.when(F.col("is_object"), F.col("window_end_ms"))).alias("tick_max")))
    span = per_tick.agg(F.min("seen_tick").alias("lo"), F.max("seen_tick").alias("hi"))
    ticks = span.select(F.explode(F.sequence("lo", "hi", F.lit(tick_ms).cast("bigint"))).alias("tick"))
    # Newest end per tick: a running maximum over the tick table.
    upto = Window.orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    newest = (ticks.join(per_tick, ticks.tick == per_tick.seen_tick, "left")
              .select("tick", F.max("tick_max").over(upto).alias("end"))
              .where(F.col("end").isNotNull()))
    return checkpoint_small(newest.groupBy("end").agg(F.min("tick").alias("t1"), F.max("tick").alias("t2")))


def _rankings_by_tick(spark: SparkSession, tables_dir: str, tick_ms: int, k: int,
                      click_weight: float, order_weight: float) -> DataFrame:
    """The ranking that every tick published, with its window's bounds in epoch ms.

    Ticks run from the first multiple of ``tick_ms`` at or after the earliest
    arrival to the first at or after the latest. At tick T the log is the
    rows that arrived at or before T, ranked as the flagship ranks the whole
    log. Rather than re-ranking every prefix, each message is given the first
    tick that sees it. A window is ranked only at the ticks that see new messages of it
    while it is the newest; the ticks until the next change repeat that
    ranking. Rows before ranking therefore grow with the log, not with idle time.
    """
    rows = _messages_by_tick(spark, tables_dir, tick_ms)
    spans = _newest_windows(rows, tick_ms)

    pos = F.struct(F.col("partition"), F.col("offset"))
    complete_pos = F.when(ranking.is_complete(), pos)
    step = F.lit(tick_ms).cast("bigint")

    # One pass over the log's objects per (end, tick of arrival, product):
    # last-write-wins over complete rows and the first row for the label.
    # Materialised, as both the labels and the candidates read it.
    grouped = materialize(
        rows.where("is_object")
        .groupBy("window_end_ms", "seen_tick", "product_id")
        .agg(F.max_by("click_count", complete_pos).alias("last_count"),
             F.max(complete_pos).alias("last_pos"),
             F.min(complete_pos).alias("first_pos"),
             F.min_by("window_start_ms", pos).alias("start"),
             F.min(pos).alias("p")))

    # The ticks at which the newest window gets messages, and the last tick before the next such one.
    following = F.lead("tick").over(Window.partitionBy("end").orderBy("tick"))
    changes = checkpoint_small(
        grouped.join(spans, grouped.window_end_ms == spans.end)
        .select("end", "t2", F.greatest("seen_tick", "t1").alias("tick")).where(F.col("tick") <= F.col("t2")).distinct()
        .select("end", "tick", F.coalesce(following - step, F.col("t2")).alias("until")))

    def carry(src: DataFrame) -> DataFrame:
        """Repeat each per-(end, seen_tick) aggregate at every change of its window from then on."""
        return src.join(changes, (src.window_end_ms == changes.end) & (src.seen_tick <= changes.tick))

    labels_src = (grouped.groupBy("window_end_ms", "seen_tick")
                  .agg(F.min_by("start", F.col("p")).alias("start"), F.min("p").alias("p")))
    labels = (carry(labels_src).groupBy("tick", "until")
              .agg(F.min_by("start", F.col("p")).alias("window_start_ms"),
                   F.max("end").alias("window_end_ms")))

    lww_src = grouped.where(F.col("last_pos").isNotNull())
    candidates = (carry(lww_src).groupBy("tick", "product_id")
                  .agg(F.max_by("last_count", F.col("last_pos")).alias("click_count"),
                       F.min("first_pos").alias("first_pos"))
                  .select("tick", "product_id", "click_count",
                          F.col("first_pos.partition").alias("first_partition"),
                          F.col("first_pos.offset").alias("first_offset")))
    totals = ranking.order_totals(read_order_lines(spark, tables_dir))
    scored = ranking.enrich_with_orders(candidates, totals, click_weight, order_weight)
    top = ranking.top_k_per_group(scored, ["tick"], k, ["first_partition", "first_offset"])
    return (top.join(labels, "tick", "left")
            .withColumn("tick", F.explode(F.sequence("tick", "until", step))).withColumn("tick", F.timestamp_millis("tick")))


def refresh_history(spark: SparkSession, tables_dir: str, tick_ms: int = TICK_MS, k: int = 10,
                    click_weight: float = DEFAULT_CLICK_WEIGHT,
                    order_weight: float = DEFAULT_ORDER_WEIGHT) -> DataFrame:
    """What each 10-minute refresh published, reconstructed from the log: one row per
    refresh (``tick``) and ranked product, with window bounds as ISO-8601 text."""
    return _rankings_by_tick(spark, tables_dir, tick_ms, k, click_weight, order_weight).select(
        "tick", F.col("rank").cast("int"), "product_id", "click_count", "total_orders", "revenue", "score",
        iso_utc_from_ms(F.col("window_start_ms")).alias("window_start"),
        iso_utc_from_ms(F.col("window_end_ms")).alias("window_end"))


def serving_freshness(spark: SparkSession, tables_dir: str, max_age_ms: int = TICK_MS) -> DataFrame:
    """How old the ranked window was at every past refresh, and whether that was too old.

    Counts that stop arriving don't stop the refreshes: they publish the last window again and
    again. One row per refresh that published anything; ``age_ms`` runs from the window's
    end to the refresh, and ``stale`` is true beyond ``max_age_ms``.
    """
    rows = _messages_by_tick(spark, tables_dir, TICK_MS)
    # A window is ranked from the first complete message on.
    complete = (rows.where(F.col("is_object") & ranking.is_complete()).groupBy("window_end_ms")
                .agg(F.min("seen_tick").alias("ranked_from")))
    spans = _newest_windows(rows, TICK_MS).join(complete, F.col("end") == F.col("window_end_ms"))
    first = F.greatest("t1", "ranked_from")
    ticks = F.sequence(first, F.col("t2"), F.lit(TICK_MS).cast("bigint"))
    age = F.col("tick") - F.col("window_end_ms")
    return (spans.where(first <= F.col("t2")).select("window_end_ms", F.explode(ticks).alias("tick"))
            .select(F.timestamp_millis("tick").alias("tick"), "window_end_ms", age.alias("age_ms"), (age > max_age_ms).alias("stale")))


def mart_history_append(spark: SparkSession, tables_dir: str, folder: str | None = None, k: int = 10,
                        click_weight: float = DEFAULT_CLICK_WEIGHT,
                        order_weight: float = DEFAULT_ORDER_WEIGHT) -> DataFrame:
    """Fill the mart's history with what every 10-minute refresh of the log's span
    published, and return the whole history.

    Refreshes that the history already has are written again with the same rows;
    others in it stay. Live refreshes append to the same layout (`sinks.publication`).
    """
    folder = folder or fresh_path(spark, "mart-history")
    rankings = _rankings_by_tick(spark, tables_dir, TICK_MS, k, click_weight, order_weight)
    history.append_refreshes(rankings.withColumnRenamed("tick", "updated_at").withColumns({
        "window_start": bound_to_timestamp("window_start_ms"), "window_end": bound_to_timestamp("window_end_ms")}), folder)
    return history.read_history(spark, folder)


# Reference statement (DuckDB) for refresh_history, used by the tests: a
# brute-force replay that ranks every tick's prefix of the log separately.
REFRESH_HISTORY_SQL = f"""WITH {D.AGG_OBJECTS}, {D.ORDER_TOTALS},
ticks AS (
  SELECT unnest(generate_series(lo, hi, 600000)) AS tick FROM (
    SELECT CAST(ceil(min(epoch_us("timestamp")) / 600000000.0) AS BIGINT) * 600000 AS lo,
           CAST(ceil(max(epoch_us("timestamp")) / 600000000.0) AS BIGINT) * 600000 AS hi
    FROM window_count_log) b),
vis AS (SELECT t.tick, a.* FROM ticks t JOIN agg_objects a
        ON epoch_us(a."timestamp") <= t.tick * 1000),
m AS (SELECT tick, max(window_end_ms) AS m FROM vis GROUP BY tick),
nw AS (SELECT vis.* FROM vis JOIN m ON vis.tick = m.tick AND vis.window_end_ms = m.m),
label AS (SELECT tick, window_start_ms, window_end_ms FROM (
  SELECT tick, window_start_ms, window_end_ms,
         row_number() OVER (PARTITION BY tick ORDER BY "partition", "offset") AS rn FROM nw) t
  WHERE rn = 1),
lww AS (SELECT tick, product_id, click_count, first_partition, first_offset FROM (
  SELECT tick, product_id, click_count,
    row_number() OVER (PARTITION BY tick, product_id ORDER BY "partition" DESC, "offset" DESC) AS rn,
    first_value("partition") OVER w AS first_partition,
    first_value("offset") OVER w AS first_offset
  FROM nw WHERE product_id IS NOT NULL AND click_count IS NOT NULL
  WINDOW w AS (PARTITION BY tick, product_id ORDER BY "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) t WHERE rn = 1),
scored AS (
  SELECT c.*, COALESCE(o.total_orders, 0) AS total_orders, COALESCE(o.revenue, 0.0) AS revenue,
         0.7::DOUBLE * c.click_count + 0.3::DOUBLE * COALESCE(o.total_orders, 0) AS score
  FROM lww c LEFT JOIN order_totals o ON c.product_id = o.product_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tick
           ORDER BY score DESC, first_partition, first_offset) AS rank FROM scored)
SELECT make_timestamp(r.tick * 1000) AS tick, CAST(r.rank AS INTEGER) AS rank, r.product_id,
       r.click_count, r.total_orders, r.revenue, r.score,
       {D.iso('l.window_start_ms')} AS window_start, {D.iso('l.window_end_ms')} AS window_end
FROM ranked r JOIN label l ON r.tick = l.tick WHERE r.rank <= 10"""


MART_HISTORY_SQL = f"""SELECT CAST(tick AS DATE) AS refresh_date, tick AS updated_at, product_id,
  CAST(window_start AS TIMESTAMPTZ) AS window_start, CAST(window_end AS TIMESTAMPTZ) AS window_end,
  click_count, total_orders, revenue, score FROM ({REFRESH_HISTORY_SQL}) history"""

SERVING_FRESHNESS_SQL = f"""WITH {D.AGG_OBJECTS},
ticks AS (
  SELECT unnest(generate_series(lo, hi, 600000)) AS tick FROM (
    SELECT CAST(ceil(min(epoch_us("timestamp")) / 600000000.0) AS BIGINT) * 600000 AS lo,
           CAST(ceil(max(epoch_us("timestamp")) / 600000000.0) AS BIGINT) * 600000 AS hi FROM window_count_log) b),
seen AS (SELECT t.tick, a.* FROM ticks t JOIN agg_objects a ON epoch_us(a."timestamp") <= t.tick * 1000),
newest AS (SELECT tick, max(window_end_ms) AS window_end_ms FROM seen GROUP BY tick)
SELECT make_timestamp(tick * 1000) AS tick, window_end_ms, tick - window_end_ms AS age_ms, tick - window_end_ms > 600000 AS stale
FROM newest n WHERE EXISTS (SELECT 1 FROM seen s WHERE s.tick = n.tick AND s.window_end_ms = n.window_end_ms
                            AND s.product_id IS NOT NULL AND s.click_count IS NOT NULL)"""
