"""Hand-built cases, on made-up messages and orders, for edges the generated
tables do not pin down: repeats, malformed messages, ties, empty logs and
window boundaries."""

import datetime as dt
import json

import pytest

from clickrank.plans import flagship, trailing
from clickrank.plans.refresh import ranking_refresh
from clickrank.sinks import serving
from tests import tables as tb
from tests.tables import A, B, T, count_msg

G1_ORDERS = [(1, 2, 10.0), (1, 3, 20.0), (2, 7, 5.5), (3, None, 9.0), (4, 4, None), (9, 100, 1.0)]
G1_LOG = [
    count_msg(9, A, 50),                       # older window
    count_msg(1, B, 9),                        # replaced at offset 5
    count_msg(6, B, 3),                        # ties with product 5
    count_msg(2, B, 4),
    [1, 2],                                    # not an object
    count_msg(1, B, 6),                        # last value wins, though smaller
    count_msg("3", B, 1),                      # id as a quoted number
    count_msg(4, B, 2),
    count_msg(7, B),                           # incomplete: no count
    count_msg(5, B, 3),
    count_msg(8, B, 7),                        # ties with product 2 in decimal, not in double
    count_msg(9, A, 99),                       # older window arriving last
]
G1_EXPECTED = [
    (1, 6, 5, 80.0, 5.699999999999999),
    (2, 4, 7, 38.5, 4.9),
    (8, 7, 0, 0.0, 4.8999999999999995),
    (4, 2, 4, 0.0, 2.5999999999999996),
    (6, 3, 0, 0.0, 2.0999999999999996),
    (5, 3, 0, 0.0, 2.0999999999999996),
    (3, 1, 0, 0.0, 0.7),
]


@pytest.fixture
def g1(tmp_path):
    tb.orders(tmp_path, G1_ORDERS)
    tb.log(tmp_path, G1_LOG)
    return str(tmp_path)


def test_messy_log_ranking_in_order(spark, g1):
    rows = flagship.top_products(spark, g1).collect()
    got = [(r.product_id, r.click_count, r.total_orders, r.revenue, r.score) for r in rows]
    assert got == G1_EXPECTED
    assert {(r.window_start, r.window_end) for r in rows} == {
        ("2024-03-09T16:05:00+00:00", "2024-03-09T16:10:00+00:00")}


def test_top_k_cuts_at_k(spark, g1):
    rows = flagship.top_products(spark, g1, k=3).collect()
    assert [r.product_id for r in rows] == [1, 2, 8]


@pytest.mark.parametrize("log, expected", [
    ([], []),
    (G1_LOG + [{"window_end_ms": T + 900_000}], []),
    ([{"product_id": 1, "click_count": 2}], [(1, None, None)]),
])
def test_degenerate_logs(spark, tmp_path, log, expected):
    tb.orders(tmp_path, G1_ORDERS)
    tb.log(tmp_path, log)
    rows = flagship.top_products(spark, str(tmp_path)).collect()
    assert [(r.product_id, r.window_start, r.window_end) for r in rows] == expected


def test_latest_window_bounds_label_from_first_row(spark, tmp_path):
    tb.orders(tmp_path, G1_ORDERS)
    tb.log(tmp_path, [{"product_id": 1, "window_end_ms": B + 300_000, "click_count": 1},
                      count_msg(2, B, 1)])
    row = flagship.latest_window_bounds(spark, str(tmp_path)).collect()
    assert [(r.window_start_ms, r.window_end_ms) for r in row] == [(None, B + 300_000)]


def test_trailing_window(spark, tmp_path):
    tb.clicks(tmp_path, [(1, T + 299_999), (1, T + 300_000), (1, T + 450_000),
                         (2, T + 600_000), (2, T + 700_000), (None, T + 400_000)])
    tb.orders(tmp_path, G1_ORDERS)
    as_of = tb.instant(T + 600_000)
    pop = trailing.popular_products(spark, str(tmp_path), as_of).collect()
    got = {(r.product_id, r.click_count,
            int(r.last_click_ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)) for r in pop}
    assert got == {(1, 2, T + 450_000), (2, 2, T + 700_000), (None, 1, T + 400_000)}
    checks = {r.model: (r.failures, r.passed)
              for r in trailing.not_null_check(spark, str(tmp_path), as_of).collect()}
    assert checks == {"popular_products": (1, False), "top_products": (1, False)}
    top = trailing.top_products_trailing(spark, str(tmp_path), as_of).collect()
    by_id = {r.product_id: r for r in top}
    assert by_id[1].total_orders == 5 and by_id[1].revenue == 80.0
    assert by_id[None].total_orders == 0 and by_id[None].revenue == 0.0
    assert {r.updated_at.replace(tzinfo=dt.timezone.utc) for r in top} == {as_of}


def _write_csv(path, rows):
    lines = ["price,product_id,quantity"]
    for p, q, pr in rows:
        lines.append(",".join("" if v is None else repr(v) if isinstance(v, float) else str(v)
                              for v in (pr, p, q)))
    path.write_text("\n".join(lines) + "\n")


def test_publishing_and_empty_refresh(spark, tmp_path):
    tables = tmp_path / "tables"
    tb.orders(tables, G1_ORDERS)
    tb.log(tables, G1_LOG)
    csv = tmp_path / "orders.csv"
    _write_csv(csv, G1_ORDERS)
    writer = serving.TableServingWriter(spark, str(tmp_path / "serving"))
    wh = str(tmp_path / "warehouse")
    as_of = dt.datetime(2024, 3, 9, 16, 11, tzinfo=dt.timezone.utc)
    for _ in range(2):  # publishing twice adds nothing
        stored = ranking_refresh(spark, str(tables), str(csv), wh, as_of, writer).collect()
        assert len(stored) == 7
        assert {r.updated_at.replace(tzinfo=dt.timezone.utc) for r in stored} == {as_of}
        hash_rows = writer.read_hash().collect()
        assert len(hash_rows) == 7
        items = {r.field: json.loads(r.value) for r in hash_rows}
        assert items["1"] == {"product_id": 1, "click_count": 6, "total_orders": 5,
                              "revenue": 80.0, "score": 5.699999999999999,
                              "window_start": "2024-03-09T16:05:00+00:00",
                              "window_end": "2024-03-09T16:10:00+00:00"}
        lst = writer.read_list().collect()
        assert len(lst) == 1 and lst[0].ttl_seconds == 600
        assert [i["product_id"] for i in json.loads(lst[0].value)] == [1, 2, 8, 4, 6, 5, 3]
    # An empty ranking empties the mart and deletes both keys.
    tb.log(tables, G1_LOG + [{"window_end_ms": T + 900_000}])
    stored = ranking_refresh(spark, str(tables), str(csv), wh, as_of, writer).collect()
    assert stored == []
    assert writer.read_hash().collect() == []
    assert writer.read_list().collect() == []
