"""Corrections of the count log and the backtest, on rows worked out by hand."""

from clickrank.operators import ranking
from clickrank.plans import backtest, repair
from clickrank.sources.messages import decode_aggregates
from clickrank.sources.tables import read_window_count_log
from clickrank.streaming.topics import read_topic_folder
from tests import tables as tb
from tests.tables import A, B, T, count_msg


def _click(product, ms):
    return {"event_id": "e", "product_id": product, "event_ts_ms": ms}


def test_corrections_by_hand(spark, tmp_path):
    tables_dir = str(tmp_path / "tables")
    tb.log(tmp_path / "tables", [_click(1, A), _click(1, A + 1), _click(2, A), _click(3, A), _click(1, B), _click(None, B + 305_000)],
           name="click_messages")
    # Product 1 was counted too high, 2 rightly; 3 is absent; the clicks of 4 are gone.
    tb.log(tmp_path / "tables", [count_msg(1, A, 5), count_msg(2, A, 1), count_msg(4, A, 8)])
    run = lambda: {tuple(r) for r in repair.repair_window_log(spark, tables_dir, str(tmp_path / "topic")).collect()}
    assert run() == {(1, A, B, 2, 5), (3, A, B, 1, None), (1, B, B + 300_000, 1, None)}
    assert run() == set()


def test_corrections_are_the_last_counts(spark, odd, sf_small, tmp_path):
    for number, tables_dir in enumerate((odd, sf_small)):
        log = read_window_count_log(spark, tables_dir)
        topic = str(tmp_path / str(number))
        current = lambda rows: {(r.product_id, r.window_end_ms): r.click_count
                                for r in ranking.compact_window_log(decode_aggregates(rows)).collect()}
        before = current(log)
        fixed = {(r.product_id, r.window_end_ms): r.click_count for r in repair.repair_window_log(spark, tables_dir, topic).collect()}
        assert fixed
        assert current(log.unionByName(read_topic_folder(spark, topic))) == before | fixed
        assert repair.repair_window_log(spark, tables_dir, topic).count() == 0


def test_backtest_by_hand(spark, tmp_path):
    # The second window has one click on the product that was clicked most, three on the one ordered most.
    tb.clicks(tmp_path, [(1, A), (1, A), (2, A), (1, B), (2, B), (2, B), (2, B), (None, B), (3, B + 900_000)])
    tb.orders(tmp_path, [(2, 10, 1.0)])
    found = backtest.ranking_backtest(spark, str(tmp_path), [(1, 0), (0, 1), (1, 0)], k=1)
    assert {tuple(r) for r in found.collect()} == {(1.0, 0.0, 1, 4, 1, 0.25), (0.0, 1.0, 1, 4, 3, 0.75)}


def test_backtest_without_clicks(spark, tmp_path):
    tb.clicks(tmp_path, [(1, T)])
    tb.orders(tmp_path, [])
    assert {tuple(r)[2:] for r in backtest.ranking_backtest(spark, str(tmp_path)).collect()} == {(0, 0, 0, None)}
    assert backtest.ranking_backtest(spark, str(tmp_path)).count() == len(backtest.DEFAULT_SETTINGS)


def test_clicks_are_read_once_for_all_settings(spark, sf_small):
    plan = backtest.ranking_backtest(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "event_ts_ms" not in plan
