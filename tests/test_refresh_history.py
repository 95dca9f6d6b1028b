"""The refresh replay against its brute-force reference on a made-up log:
arrivals exactly on a tick, a window that stays newest for several ticks,
re-emissions that lower a count, and an incomplete newest window."""

from clickrank.plans import refresh
from tests import tables as tb
from tests.oracle_compare import diff
from tests.tables import count_msg

TICK = 600_000
BASE = 1_710_000_000_000 - 1_710_000_000_000 % TICK  # a tick instant


def test_refresh_history_edges(spark, tmp_path):
    w1, w2 = BASE - 600_000, BASE - 300_000
    values = [
        count_msg(1, w1, 5),             # arrives exactly on the first tick
        count_msg(2, w1, 3),
        count_msg(1, w1, 2),             # re-emitted, smaller: last write wins
        count_msg(3, w2),                # newer window, incomplete
        count_msg(3, w2, 4),             # completes it at a later tick
        [1, 2],                          # not an object
        count_msg(2, w2, 9),
        count_msg(1, w1, 7),             # old window: never newest again
    ]
    arrivals = [BASE, BASE + 1000, BASE + TICK, BASE + TICK + 1, BASE + 3 * TICK,
                BASE + 3 * TICK + 5, BASE + 4 * TICK, BASE + 6 * TICK]
    tb.log(tmp_path, values, arrivals=arrivals)
    tb.orders(tmp_path, [(1, 2, 10.0), (2, 1, 1.5), (None, 5, 1.0)])
    tb.clicks(tmp_path, [])
    tb.log(tmp_path, [], name="click_messages")
    got = refresh.refresh_history(spark, str(tmp_path))
    assert got.count() > 0
    problem = diff(got, str(tmp_path), refresh.REFRESH_HISTORY_SQL)
    assert problem is None, problem


def test_refresh_history_of_whole_tables(spark, sf_small, odd):
    for tables_dir in (sf_small, odd):
        problem = diff(refresh.refresh_history(spark, tables_dir), tables_dir,
                       refresh.REFRESH_HISTORY_SQL)
        assert problem is None, problem
