"""The service as a whole: failures between its writes, restarts, the schedule."""

import json
import time

import pytest

from clickrank import schemas
from clickrank.plans import flagship
from clickrank.sinks import history, serving
from clickrank.sources.messages import decode_aggregates
from clickrank.streaming import service
from clickrank.streaming.topics import read_topic_folder
from tests import tables as tb
from tests.tables import T

TABLE = "dwh.service_test"


def _click(product, ms):
    return {"event_id": "e", "user_id": 1, "product_id": product, "category": "c", "event_ts_ms": T + ms}


@pytest.fixture
def tables_dir(tmp_path):
    """Products 1 (twice) and 2 in a closed window, 3 in one that is still open."""
    folder = tmp_path / "tables"
    tb.log(folder, [_click(1, 0), "{broken", None, _click(1, 1000), _click(2, 5000), _click(3, 400_000)], name="click_messages")
    tb.orders(folder, [(1, 1, 2.0)])
    return folder


class FailingWriter(serving.TableServingWriter):
    """Fails once, before or after a given write."""

    def __init__(self, spark, root, fail):
        super().__init__(spark, root)
        self.fail = fail

    def _maybe_fail(self, point):
        if point == self.fail:
            self.fail = None
            raise RuntimeError(point)

    def replace_hash(self, rows, key):
        self._maybe_fail("after the mart")
        super().replace_hash(rows, key)
        self._maybe_fail("after the hash, not noted")

    def replace_list(self, rows, key):
        self._maybe_fail("after the hash")
        super().replace_list(rows, key)
        self._maybe_fail("after the list")


def _everywhere(spark, work, writer):
    """The published rows as every store has them: product, clicks, score."""
    rows = {(r.product_id, r.click_count, r.score) for r in spark.table(TABLE).collect()}
    hashed = [json.loads(r.value) for r in writer.read_hash().collect()]
    listed = [item for r in writer.read_list().collect() for item in json.loads(r.value)]
    assert rows == {tuple(x[c] for c in ("product_id", "click_count", "score")) for x in hashed}
    assert hashed == [] or sorted(hashed, key=str) == sorted(listed, key=str)
    return rows


@pytest.mark.parametrize("point", ["after the mart", "after the hash, not noted", "after the hash", "after the list"])
def test_a_refresh_that_failed_is_completed_with_its_first_ranking(spark, tables_dir, tmp_path, point):
    work = str(tmp_path / "work")
    writer = FailingWriter(spark, f"{work}/serving", point)
    run = lambda as_of: service.clicks_to_serving(spark, str(tables_dir), work, as_of, writer, TABLE)
    with pytest.raises(RuntimeError, match=point):
        run("2026-01-01T00:00:00Z")
    tb.orders(tables_dir, [(2, 100, 1.0)])  # the orders change before the next try
    run("2026-01-01T00:00:00Z")
    first = {(1, 2, 0.7 * 2 + 0.3), (2, 1, 0.7)}
    assert _everywhere(spark, work, writer) == first
    run("2026-01-01T00:10:00Z")
    assert _everywhere(spark, work, writer) == {(1, 2, 0.7 * 2), (2, 1, 0.7 + 0.3 * 100)}
    kept = history.read_history(spark, f"{work}/history").collect()
    assert sorted((r.updated_at.minute, r.product_id) for r in kept) == [(0, 1), (0, 2), (10, 1), (10, 2)]
    assert {(r.product_id, r.click_count, r.score) for r in kept if r.updated_at.minute == 0} == first


def test_restarts_count_every_window_once(spark, tables_dir, tmp_path):
    work = str(tmp_path / "work")
    run = lambda: service.clicks_to_serving(spark, str(tables_dir), work, table=TABLE).collect()
    assert {(r.product_id, r.click_count) for r in run()} == {(1, 2), (2, 1)}
    assert {(r.product_id, r.click_count) for r in run()} == {(1, 2), (2, 1)}
    counts = decode_aggregates(read_topic_folder(spark, f"{work}/counts")).collect()
    assert sorted((r.product_id, r.window_start_ms, r.click_count) for r in counts) == [(1, T, 2), (2, T, 1)]


def test_the_mart_equals_a_ranking_of_the_count_topic(spark, sf_small, tmp_path):
    found = service.clicks_to_serving(spark, sf_small, str(tmp_path), table=TABLE)
    assert found.schema == schemas.MART
    counts = decode_aggregates(read_topic_folder(spark, str(tmp_path / "counts")))
    expected = flagship.rank_newest_window(counts, spark.read.parquet(f"{sf_small}/order_lines.parquet"))
    assert sorted(tuple(r)[:7] for r in found.collect()) == sorted(map(tuple, expected.collect()))
    assert 0 < found.count() <= 10


def test_nothing_to_rank(spark, tmp_path):
    tb.log(tmp_path / "tables", [None, "[]"], name="click_messages")
    tb.orders(tmp_path / "tables", [])
    assert service.clicks_to_serving(spark, str(tmp_path / "tables"), str(tmp_path / "work"), table=TABLE).count() == 0


def test_both_streams_keep_the_mart_current(spark, tables_dir, tmp_path):
    (tables_dir / "topic").mkdir()
    (tables_dir / "click_messages.parquet").rename(tables_dir / "topic" / "0.parquet")
    queries = service.start_service(spark, str(tables_dir / "topic"), str(tables_dir), str(tmp_path / "work"), table=TABLE,
                                    count_every="1 second", refresh_every="1 second")
    writer = serving.TableServingWriter(spark, str(tmp_path / "work" / "serving"))
    try:
        end = time.time() + 90
        while time.time() < end and not writer.read_list().count():
            time.sleep(1)
            assert all(query.exception() is None for query in queries)
    finally:
        for query in queries:
            query.stop()
    assert {item["product_id"] for item in json.loads(writer.read_list().first().value)} == {1, 2}
