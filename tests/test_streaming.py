"""Streaming jobs: watermark behaviour step by step, restarts, stream = batch."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickrank.plans import backfill
from clickrank.sinks import serving
from clickrank.sources.messages import decode_aggregates
from clickrank.streaming import jobs
from clickrank.streaming.topics import read_topic_folder
from tests import tables as tb
from tests.tables import T

A_END, B_END = T + 300_000, T + 600_000


def _click(offset, product, ms):
    value = json.dumps({"event_id": f"e{offset}", "user_id": 1, "product_id": product,
                        "category": "c", "event_ts_ms": ms, "event_ts": None})
    return {"value": value, "partition": 0, "offset": offset, "timestamp": tb.instant(T + offset)}


def _emitted(spark, topic):
    rows = decode_aggregates(read_topic_folder(spark, topic)).collect()
    return sorted((r.product_id, r.window_end_ms, r.click_count) for r in rows)


def test_watermark_step_by_step(spark, tmp_path):
    src, topic = tmp_path / "src", str(tmp_path / "topic")
    src.mkdir()
    steps = [
        [(35, 0), (35, 299_999), (98, 1000), (35, 300_000)],
        [(98, 304_999)],
        [(98, 200_000)],          # behind the watermark, but its window is open: counts
        [(66, 305_000)],          # window a closes
        [(35, 100_000)],          # late: dropped
        [(66, 605_000)],          # window b closes
    ]
    expected_after = [
        [], [], [],
        [(35, A_END, 2), (98, A_END, 2)],
        [(35, A_END, 2), (98, A_END, 2)],
        [(35, A_END, 2), (35, B_END, 1), (66, B_END, 1), (98, A_END, 2), (98, B_END, 1)],
    ]
    offset = 0
    query = None
    try:
        for i, step in enumerate(steps):
            rows = []
            for product, ms in step:
                rows.append(_click(offset, product, T + ms))
                offset += 1
            cols = {f.name: [r[f.name] for r in rows] for f in tb.ENVELOPE}
            pq.write_table(pa.table(cols, schema=tb.ENVELOPE), src / f"step{i}.parquet")
            if query is None:
                query = jobs.start_click_window_stream(
                    spark, str(src), topic, str(tmp_path / "ckpt"),
                    trigger={"processingTime": "0 seconds"})
            query.processAllAvailable()
            assert _emitted(spark, topic) == expected_after[i], f"after step {i + 1}"
    finally:
        if query is not None:
            query.stop()


def test_restart_neither_loses_nor_repeats(spark, sf_small, tmp_path):
    source = f"{sf_small}/click_messages.parquet"
    first = jobs.click_window_stream_job(spark, source, str(tmp_path)).collect()
    again = jobs.click_window_stream_job(spark, source, str(tmp_path)).collect()
    assert sorted(first) == sorted(again)
    assert len(first) == len({(r.product_id, r.window_start_ms) for r in first})
    positions = read_topic_folder(spark, str(tmp_path / "topic")).select("partition", "offset")
    assert positions.count() == positions.distinct().count() == len(first)


def test_stream_equals_batch_on_closed_windows(spark, sf_small, tmp_path):
    from pyspark.sql import functions as F
    from clickrank.operators.windows import tumbling_click_counts
    from clickrank.sources.messages import decode_clicks
    from clickrank.sources.tables import read_click_messages
    streamed = jobs.click_window_stream_job(
        spark, f"{sf_small}/click_messages.parquet", str(tmp_path))
    got = sorted(tuple(r) for r in streamed.collect())
    clicks = decode_clicks(read_click_messages(spark, sf_small))
    newest = clicks.agg(F.max("event_ts_ms")).first()[0]
    batch = tumbling_click_counts(clicks).where(F.col("window_end_ms") <= newest - 5000)
    assert got == sorted(tuple(r) for r in batch.collect())


def test_arrival_time_windows(spark, tmp_path):
    rows = [_click(0, 1, T + 1000), _click(1, 1, T + 299_000), _click(2, 2, T + 10_000),
            _click(3, None, T + 5000)]
    arrivals = [T + 2000, T + 301_000, T + 599_999, T + 6000]
    for r, a in zip(rows, arrivals):
        r["timestamp"] = tb.instant(a)
    tb.write(tmp_path / "src", "click_messages", rows, tb.ENVELOPE)
    got = jobs.arrival_time_counts_job(spark, str(tmp_path / "src" / "click_messages.parquet"),
                                       str(tmp_path / "work")).collect()
    # Window b holds the latest arrival and may stay open; window a is closed.
    assert sorted((r.product_id, r.window_start_ms, r.click_count) for r in got) == [(1, T, 1)]


def test_sink_messages_parse_back(spark, sf_small):
    rows = backfill.sink_window_counts(spark, sf_small).collect()
    assert rows
    for r in rows:
        assert json.loads(r.value) == {"product_id": r.product_id,
                                       "window_start_ms": r.window_start_ms,
                                       "window_end_ms": r.window_end_ms,
                                       "click_count": r.click_count}


def test_continuous_refresh_matches_batch_and_survives_restart(spark, sf_small, tmp_path):
    from clickrank.plans import flagship
    source = f"{sf_small}/window_count_log.parquet"
    table = "dwh.top_products_stream_test"
    mart = jobs.continuous_top_products_job(spark, source, sf_small, str(tmp_path), table)
    first = sorted(tuple(r)[:7] for r in mart.collect())
    batch = sorted(tuple(r) for r in flagship.top_products(spark, sf_small).collect())
    assert first == batch
    stamp = {r.updated_at for r in spark.table(table).collect()}
    again = jobs.continuous_top_products_job(spark, source, sf_small, str(tmp_path), table)
    assert sorted(tuple(r)[:7] for r in again.collect()) == batch
    assert {r.updated_at for r in again.collect()} == stamp


def test_landing_restart_neither_loses_nor_repeats(spark, odd, tmp_path):
    source = f"{odd}/click_messages.parquet"
    first = jobs.land_raw_clicks_job(spark, source, str(tmp_path)).collect()
    again = jobs.land_raw_clicks_job(spark, source, str(tmp_path)).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    messages = spark.read.parquet(source).count()
    assert len(first) + len(quarantine) == messages
    assert {r.reason for r in quarantine} <= {"null", "invalid_json", "not_object"}


def test_arrival_counts_over_several_batches(spark, tmp_path):
    src, topic = tmp_path / "src", str(tmp_path / "topic")
    src.mkdir()
    offset = 0
    expected = {}
    query = None
    try:
        for batch in range(4):
            rows = []
            for j in range(5):
                arrival = T + batch * 200_000 + j * 1000
                product = 1 + (offset % 3)
                rows.append(_click(offset, product, T - 7_200_000))  # event time: hours late
                rows[-1]["timestamp"] = tb.instant(arrival)
                start = arrival - arrival % 300_000
                expected[(product, start)] = expected.get((product, start), 0) + 1
                offset += 1
            cols = {f.name: [r[f.name] for r in rows] for f in tb.ENVELOPE}
            pq.write_table(pa.table(cols, schema=tb.ENVELOPE), src / f"b{batch}.parquet")
            if query is None:
                query = jobs.start_arrival_time_counts(
                    spark, str(src), topic, str(tmp_path / "ckpt"),
                    trigger={"processingTime": "0 seconds"})
            query.processAllAvailable()
    finally:
        if query is not None:
            query.stop()
    got = {(r.product_id, r.window_start_ms): r.click_count
           for r in decode_aggregates(read_topic_folder(spark, topic)).collect()}
    latest = T + 3 * 200_000 + 4000
    open_start = latest - latest % 300_000
    assert got == {key: n for key, n in expected.items() if key[1] != open_start}


def test_continuous_refresh_step_by_step(spark, sf_small, tmp_path):
    from clickrank.plans import flagship
    from clickrank.sources.tables import read_order_lines, read_window_count_log

    log = read_window_count_log(spark, sf_small).orderBy("timestamp", "partition", "offset")
    rows = log.collect()
    thirds = [rows[: len(rows) // 3], rows[len(rows) // 3: 2 * len(rows) // 3],
              rows[2 * len(rows) // 3:]]
    src = tmp_path / "src"
    src.mkdir()
    table = "dwh.top_products_steps_test"
    query = None
    seen = []
    try:
        for i, part in enumerate(thirds + [thirds[0]]):  # the last step re-sends old rows
            cols = {f.name: [r[f.name] for r in part] for f in tb.ENVELOPE}
            pq.write_table(pa.table(cols, schema=tb.ENVELOPE), src / f"part{i}.parquet")
            if query is None:
                query = jobs.start_continuous_top_products(
                    spark, str(src), sf_small, str(tmp_path / "work"),
                    warehouse=str(tmp_path / "wh"), table=table,
                    trigger={"processingTime": "0 seconds"})
            query.processAllAvailable()
            seen.extend(part)
            received = spark.createDataFrame(seen, log.schema)
            expected = sorted(tuple(r) for r in flagship.rank_newest_window(
                decode_aggregates(received), read_order_lines(spark, sf_small)).collect())
            stored = spark.table(table).collect()
            assert sorted(tuple(r)[:7] for r in stored) == expected, f"after step {i + 1}"
            stamps = {r.updated_at for r in stored}
            if i == 3:  # no change: the mart was not rewritten
                assert stamps == previous
            previous = stamps
    finally:
        if query is not None:
            query.stop()


def test_appends_follow_one_another(spark, sf_small, tmp_path):
    topic = str(tmp_path / "topic")
    first = backfill.sink_window_counts(spark, sf_small, topic).count()
    both = backfill.sink_window_counts(spark, sf_small, topic).collect()
    written = read_topic_folder(spark, topic)
    assert len(both) == 2 * first == written.select("partition", "offset").distinct().count()
    for r in both:
        assert json.loads(r.value)["click_count"] == r.click_count
    # Offsets follow the products' order within a topic partition.
    rows = decode_aggregates(written).where("offset < 4294967296").orderBy("partition", "offset").collect()
    keys = [(r.partition, r.product_id, r.window_start_ms) for r in rows]
    assert keys == sorted(keys)


def _feed(spark, tmp_path, start, batches):
    """Run a counting job over batches of (product, event ms, arrival ms), one after another."""
    src, topic = tmp_path / "src", str(tmp_path / "topic")
    src.mkdir()
    query, offset = None, 0
    try:
        for k, batch in enumerate(batches):
            rows = []
            for product, event, arrival in batch:
                rows.append(_click(offset, product, event) | {"timestamp": tb.instant(arrival)})
                offset += 1
            cols = {f.name: [r[f.name] for r in rows] for f in tb.ENVELOPE}
            pq.write_table(pa.table(cols, schema=tb.ENVELOPE), src / f"b{k}.parquet")
            if query is None or k == 2:  # the third batch meets a restarted job
                if query is not None:
                    query.stop()
                query = start(spark, str(src), topic, str(tmp_path / "ckpt"), trigger={"processingTime": "0 seconds"})
            query.processAllAvailable()
    finally:
        if query is not None:
            query.stop()
    return decode_aggregates(read_topic_folder(spark, topic)).orderBy("offset").collect()


def test_clicks_without_a_product_close_windows(spark, tmp_path):
    rows = _feed(spark, tmp_path, jobs.start_click_window_stream, [[(35, T, T)], [(None, T + 900_000, T)]])
    assert [(r.product_id, r.click_count) for r in rows] == [(35, 1)]


def test_impossible_event_times_do_not_stop_the_stream(spark, tmp_path):
    batches = [[(35, T, T), (35, T * 1_000_000, T)], [(66, T + 900_000, T)]]
    rows = _feed(spark, tmp_path, jobs.start_click_window_stream, batches)
    assert [(r.product_id, r.click_count) for r in rows] == [(35, 1)]


def test_late_arrivals_correct_a_closed_window(spark, tmp_path):
    batches = [[(1, T, T)], [(None, T, T + 300_000)], [(1, T, T + 10), (2, T, T + 20)], [(1, T, T + 300_005)]]
    rows = _feed(spark, tmp_path, jobs.start_arrival_time_counts, batches)
    found = [(r.product_id, r.window_start_ms, r.click_count) for r in rows]
    assert found[0] == (1, T, 1) and sorted(found[1:]) == [(1, T, 2), (2, T, 1)]


def test_a_half_published_ranking_is_published_again(spark, sf_small, tmp_path):
    class Failing(serving.TableServingWriter):
        def replace_hash(self, rows, key):
            raise RuntimeError("the store is down")

    log, table = f"{sf_small}/window_count_log.parquet", "dwh.half_published"
    start = lambda writer: jobs.start_continuous_top_products(
        spark, log, sf_small, str(tmp_path / "work"), str(tmp_path / "warehouse"), writer, table, trigger={"availableNow": True})
    with pytest.raises(Exception):
        start(Failing(spark, str(tmp_path / "serving"))).awaitTermination()
    writer = serving.TableServingWriter(spark, str(tmp_path / "serving"))
    start(writer).awaitTermination()
    assert writer.read_hash().count() == spark.table(table).count() > 0
    assert writer.read_list().count() == 1


def test_continuous_refresh_survives_batches_without_counts(spark, tmp_path):
    tables = tmp_path / "tables"
    tb.orders(tables, [(1, 2, 10.0)])
    src = tmp_path / "src"
    # Made-up log parts: first only non-objects, then counts, then junk again.
    parts = [["[1, 2]", "42"], [json.dumps(tb.count_msg(1, T, 5)),
                                json.dumps(tb.count_msg(2, T, 3))], ["null"]]
    query = None
    try:
        for i, part in enumerate(parts):
            tb.log(src, part, name=f"part{i}")
            if query is None:
                query = jobs.start_continuous_top_products(
                    spark, str(src), str(tables), str(tmp_path / "work"),
                    warehouse=str(tmp_path / "wh"), table="dwh.top_products_junk_test",
                    trigger={"processingTime": "0 seconds"})
            query.processAllAvailable()
    finally:
        if query is not None:
            query.stop()
    got = sorted(r.product_id for r in spark.table("dwh.top_products_junk_test").collect())
    assert got == [1, 2]


def test_counting_stream_can_drop_replayed_positions(spark, tmp_path):
    src, topic = tmp_path / "src", str(tmp_path / "topic")
    src.mkdir()
    rows = [_click(i, 1 + i % 2, T + i * 1000) for i in range(6)]
    rows.append(_click(99, 3, T + 900_000))  # a later click closes the first window
    cols = {f.name: [r[f.name] for r in rows] for f in tb.ENVELOPE}
    # The same made-up messages stored twice, as by a reloaded topic.
    pq.write_table(pa.table(cols, schema=tb.ENVELOPE), src / "copy1.parquet")
    pq.write_table(pa.table(cols, schema=tb.ENVELOPE), src / "copy2.parquet")
    query = jobs.start_click_window_stream(spark, str(src), topic, str(tmp_path / "ckpt"),
                                           dedupe_positions=True)
    query.awaitTermination()
    assert _emitted(spark, topic) == [(1, T + 300_000, 3), (2, T + 300_000, 3)]


def _put(folder, name, rows):
    folder.mkdir(parents=True, exist_ok=True)
    cols = {f.name: [r[f.name] for r in rows] for f in tb.ENVELOPE}
    pq.write_table(pa.table(cols, schema=tb.ENVELOPE), folder / f"{name}.parquet")


def _spoil(window):
    """Make a stored window unreadable, so that any job that still reads it fails."""
    assert window.is_dir()
    (window / "batch_id=0" / "spoiled.parquet").write_text("not a Parquet file")


def test_arrival_counts_do_not_read_old_windows_again(spark, tmp_path):
    src, arrivals = tmp_path / "src", [T, T + 3_600_000, T + 7_200_000, T + 7_500_000]
    query = None
    try:
        for k, arrival in enumerate(arrivals):
            _put(src, k, [_click(k, 1, T) | {"timestamp": tb.instant(arrival)}])
            if query is None:
                query = jobs.start_arrival_time_counts(spark, str(src), str(tmp_path / "topic"), str(tmp_path / "ckpt"),
                                                       trigger={"processingTime": "0 seconds"})
            query.processAllAvailable()
            if k == 1:
                _spoil(tmp_path / "ckpt-counts" / "counts" / f"span_ms={T}")
    finally:
        if query is not None:
            query.stop()
    assert _emitted(spark, str(tmp_path / "topic")) == [(1, x + 300_000, 1) for x in arrivals[:3]]


def test_a_refresh_reads_the_newest_window_only(spark, tmp_path):
    tb.orders(tmp_path / "tables", [])
    query = None
    try:
        for k in range(3):
            tb.log(tmp_path / "src", [json.dumps(tb.count_msg(k, T + k * 300_000, 5))], name=f"part{k}")
            if query is None:
                query = jobs.start_continuous_top_products(
                    spark, str(tmp_path / "src"), str(tmp_path / "tables"), str(tmp_path / "work"), warehouse=str(tmp_path / "wh"),
                    table="dwh.newest_window_test", trigger={"processingTime": "0 seconds"})
            query.processAllAvailable()
            if k == 0:
                _spoil(tmp_path / "work" / "log" / f"window_end_ms={A_END}")
    finally:
        if query is not None:
            query.stop()
    assert [r.product_id for r in spark.table("dwh.newest_window_test").collect()] == [2]
