"""Publishing to a key-value store through a client, with a fake client that
appends every call to a file (the store and its contents are made up)."""

import json
import time

import pyarrow as pa
import pyarrow.parquet as pq

from clickrank.plans import flagship
from clickrank.plans.refresh import ranking_refresh
from clickrank.sinks import serving
from clickrank.streaming import jobs
from tests import tables as tb
from tests.tables import T


def _fake_factory(log_path):
    # Defined inside a function so that it is shipped to the workers with
    # the task instead of being imported there.
    class FakeClient:
        def _log(self, *call):
            with open(log_path, "a", encoding="utf-8") as f:
                f.write(json.dumps(call) + "\n")

        def delete(self, key):
            self._log("delete", key)

        def hset(self, key, mapping):
            self._log("hset", key, mapping)

        def set(self, key, value, ex=None):
            self._log("set", key, value, ex)

        def expire(self, key, seconds):
            self._log("expire", key, seconds)

    return FakeClient


def test_publish_to_client(spark, sf_small, tmp_path):
    log_path = str(tmp_path / "calls.jsonl")
    client_cls = _fake_factory(log_path)
    ranked = flagship.top_products(spark, sf_small, keep_ties=True)
    serving.publish_to_client(ranked, client_cls, order_cols=flagship.TIE_COLUMNS)
    calls = [json.loads(line) for line in open(log_path, encoding="utf-8")]
    assert calls[:2] == [["delete", "top_products"], ["delete", "top_products_list"]]
    fields = {}
    for call in calls:
        if call[0] == "hset":
            fields.update(call[2])
    expected = {str(r.product_id): r for r in ranked.collect()}
    assert set(fields) == set(expected)
    lists = [c for c in calls if c[0] == "set"]
    assert len(lists) == 1 and lists[0][1] == "top_products_list" and lists[0][3] == 600
    items = json.loads(lists[0][2])
    assert [i["product_id"] for i in items] == [
        r.product_id for r in sorted(expected.values(),
                                     key=lambda r: (-r.score, r.first_partition, r.first_offset))]


def _calls(log_path):
    try:
        with open(log_path, encoding="utf-8") as f:
            return [json.loads(line) for line in f if line.endswith("\n")]
    except FileNotFoundError:
        return []


def test_from_click_messages_to_the_client(spark, tmp_path):
    clicks, topic, tables = tmp_path / "clicks", str(tmp_path / "counts"), tmp_path / "tables"
    clicks.mkdir()
    tb.orders(tables, [(2, 3, 10.0)])
    (tmp_path / "orders.csv").write_text("price,product_id,quantity\n10.0,2,30\n")
    # Made-up clicks: two on product 1, one on product 2, and a later one that closes their window.
    rows = [{"value": json.dumps({"product_id": product, "event_ts_ms": ms}), "partition": 0, "offset": k,
             "timestamp": tb.instant(ms)} for k, (product, ms) in enumerate([(1, T), (1, T + 1), (2, T + 2), (3, T + 900_000)])]
    pq.write_table(pa.table({f.name: [r[f.name] for r in rows] for f in tb.ENVELOPE}, schema=tb.ENVELOPE), clicks / "a.parquet")
    jobs.start_click_window_stream(spark, str(clicks), topic, str(tmp_path / "checkpoint")).awaitTermination()
    log_path = str(tmp_path / "calls.jsonl")
    writer = serving.ClientServingWriter(_fake_factory(log_path))
    mart = ranking_refresh(spark, str(tables), str(tmp_path / "orders.csv"), str(tmp_path / "warehouse"),
                           writer=writer, count_topic=topic).collect()
    assert {(r.product_id, r.click_count, r.total_orders) for r in mart} == {(1, 2, 0), (2, 1, 30)}
    lists = [c for c in _calls(log_path) if c[0] == "set"]
    assert [i["product_id"] for i in json.loads(lists[0][2])] == [2, 1]
    assert {f for c in _calls(log_path) if c[0] == "hset" for f in c[2]} == {"1", "2"}


def test_an_idle_refresh_renews_the_list(spark, tmp_path):
    tables, log, log_path = tmp_path / "tables", tmp_path / "log", str(tmp_path / "calls.jsonl")
    tb.orders(tables, [(1, 2, 10.0)])
    tb.log(log, [json.dumps(tb.count_msg(1, T, 5))], name="counts")
    query = jobs.start_continuous_top_products(
        spark, str(log), str(tables), str(tmp_path / "work"), str(tmp_path / "warehouse"),
        serving.ClientServingWriter(_fake_factory(log_path)), "dwh.idle_refresh",
        trigger={"processingTime": "1 second"}, when_idle=True)
    try:
        deadline = time.monotonic() + 90
        while not any(c[0] == "expire" for c in _calls(log_path)) and time.monotonic() < deadline and query.isActive:
            time.sleep(0.5)
    finally:
        query.stop()
    kinds = [c[0] for c in _calls(log_path)]
    assert kinds.count("set") == 1 and "expire" in kinds
