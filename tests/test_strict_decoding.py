"""Message text that looks like a click but isn't one, and categories."""

import pytest

from clickrank.plans import backfill, flagship
from clickrank.sources.messages import decode_clicks, invalid_click_messages
from tests import tables as tb

TEXTS = {
    '{"product_id": 3}': None,
    ' {"product_id": [1, 2], "x": "]"} ': None,
    '{"product_id": 3}}': "invalid_json",
    '{"product_id": 3} {"product_id": 4}': "invalid_json",
    '{"product_id": 3}, {"product_id": 4}': "invalid_json",
    '{"product_id": 3}], [1': "invalid_json",
    '{"product_id": 3': "invalid_json",
    "": "invalid_json",
    "[1, 2]": "not_object",
    "null": "not_object",
    "42": "not_object",
}


def _envelopes(spark, texts):
    return spark.createDataFrame([(t, 0, k, None) for k, t in enumerate(texts)],
                                 "value string, partition int, offset bigint, timestamp timestamp")


def test_only_single_objects_are_clicks(spark):
    envelopes = _envelopes(spark, TEXTS)
    reasons = {r.value: r.reason for r in invalid_click_messages(envelopes).collect()}
    assert reasons == {text: reason for text, reason in TEXTS.items() if reason}
    assert decode_clicks(envelopes).count() == sum(reason is None for reason in TEXTS.values())


@pytest.mark.parametrize("text,valid", [
    ("2026-05-31T10:00:00.123000+00:00", True), ("2026-05-31T10:00:00Z", True), ("2026-05-31 10:00+02:00", True),
    ("2024", False), ("2026-05-31", False), ("2026-05-31T10:00:00", False), ("2026-13-31T10:00:00Z", False)])
def test_event_times_need_a_time_and_an_offset(spark, text, valid):
    row = decode_clicks(_envelopes(spark, [f'{{"event_ts": "{text}"}}'])).first()
    assert (row.event_ts is not None) == valid


def test_categories_written_differently_count_together(spark, tmp_path):
    click = lambda product, category, ms=tb.A: {"event_id": "e", "product_id": product, "category": category, "event_ts_ms": ms}
    tb.write(tmp_path, "click_events", [click(1, "Cat"), click(1, "\u00a0cat "), click(2, "CAT"), click(2, None), click(3, " "),
                                        click(1, "cat", tb.B), click(None, "cat")], tb.CLICK)
    tb.write(tmp_path, "order_lines", [{"product_id": 1, "quantity": 4}, {"product_id": 1, "quantity": 4},
                                       {"product_id": 2, "quantity": 5}], tb.ORDERS)
    rows = {(r.category, r.window_start_ms): (r.click_count, r.total_orders)
            for r in backfill.category_popularity(spark, str(tmp_path)).collect()}
    assert rows == {("cat", tb.A): (3, 13), (None, tb.A): (1, 5), ("", tb.A): (1, 0), ("cat", tb.B): (1, 8)}


def test_impossible_window_ends_do_not_stop_a_ranking(spark, tmp_path):
    end = tb.B * 1_000_000  # sent in nanoseconds
    tb.write(tmp_path, "window_count_log", [{
        "value": f'{{"product_id": 1, "window_start_ms": {tb.A}, "window_end_ms": {end}, "click_count": 2}}',
        "partition": 0, "offset": 0, "timestamp": tb.instant(tb.B)}], tb.ENVELOPE)
    tb.write(tmp_path, "order_lines", [], tb.ORDERS)
    row = flagship.top_products(spark, str(tmp_path)).first()
    assert (row.product_id, row.window_end) == (1, None)
