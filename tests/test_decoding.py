"""Decoding loosely typed messages: every rule on one small made-up topic."""

import datetime as dt

from clickrank.sources import messages
from clickrank.sources.tables import read_click_messages, read_window_count_log
from tests import tables as tb


def test_aggregate_coercion(spark, tmp_path):
    tb.log(tmp_path, [
        '{"product_id": 1, "window_start_ms": 0, "window_end_ms": 300000, "click_count": 2.9}',
        '{"product_id": "7", "window_end_ms": 300000, "click_count": -2.9}',
        '{"product_id": "7.5", "click_count": true, "source": "x"}',
        '{"product_id": null, "window_end_ms": null, "click_count": "abc"}',
        '[1, 2]', '42', 'null', '{"product_id": 1', None,
    ])
    df = read_window_count_log(spark, str(tmp_path))
    got = sorted((r.offset, r.product_id, r.window_start_ms, r.window_end_ms, r.click_count)
                 for r in messages.decode_aggregates(df).collect())
    assert got == [(0, 1, 0, 300000, 2), (1, 7, None, 300000, -2), (2, None, None, 0, None),
                   (3, None, None, 0, None)]
    bad = sorted((r.offset, r.reason) for r in messages.invalid_aggregate_messages(df).collect())
    assert bad == [(2, "incomplete"), (3, "incomplete"), (4, "not_object"), (5, "not_object"),
                   (6, "not_object"), (7, "not_object"), (8, "not_object")]


def test_click_decoding_and_quarantine(spark, tmp_path):
    # Made-up messages, several deliberately malformed.
    tb.log(tmp_path, [
        '{"event_id": " E1 ", "user_id": "12", "product_id": 3, "category": "Cat é",'
        ' "event_ts_ms": 1000, "event_ts": "2024-03-09T16:00:00.123000+00:00", "referrer": "x"}',
        '{"event_id": "e2", "user_id": 1.5, "product_id": "x", "event_ts_ms": "2000",'
        ' "event_ts": "not a time"}',
        '[1, 2]', '{"event_id": "e3", "product_', None, '"text"',
        '{"event_id": "e4", "product_id": 4} and more', '[1, 2] x', ' {"event_id": "e5"} ',
    ], name="click_messages")
    df = read_click_messages(spark, str(tmp_path))
    rows = {r.offset: r for r in messages.decode_clicks(df).collect()}
    assert set(rows) == {0, 1, 8}
    r0, r1 = rows[0], rows[1]
    assert (r0.event_id, r0.user_id, r0.product_id, r0.category, r0.event_ts_ms) == (
        " E1 ", 12, 3, "Cat é", 1000)
    assert r0.event_ts.replace(tzinfo=dt.timezone.utc) == dt.datetime(
        2024, 3, 9, 16, 0, 0, 123000, tzinfo=dt.timezone.utc)
    assert (r1.user_id, r1.product_id, r1.event_ts_ms, r1.event_ts) == (None, None, 2000, None)
    bad = sorted((r.offset, r.reason) for r in messages.invalid_click_messages(df).collect())
    assert bad == [(2, "not_object"), (3, "invalid_json"), (4, "null"), (5, "not_object"),
                   (6, "invalid_json"), (7, "invalid_json")]


def test_repeated_positions_give_one_row(spark, tmp_path):
    tb.log(tmp_path, ['{"product_id": 1, "click_count": 1}'] * 2, name="click_messages")
    df = read_click_messages(spark, str(tmp_path))
    copies = df.unionByName(df)
    assert messages.decode_clicks(copies, dedupe=True).count() == 2
    assert messages.decode_clicks(copies).count() == 4


def test_duplicate_keys_take_the_last_value(spark, tmp_path):
    # A made-up message naming product_id twice.
    tb.log(tmp_path, ['{"product_id": 1, "window_end_ms": 300000, "product_id": 2, '
                      '"click_count": 3}'])
    rows = messages.decode_aggregates(read_window_count_log(spark, str(tmp_path))).collect()
    assert [(r.product_id, r.click_count) for r in rows] == [(2, 3)]
