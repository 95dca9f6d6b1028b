"""Laws the jobs keep on the generated tables."""

import pytest
from pyspark.sql import functions as F

from clickrank.operators import windows
from clickrank.plans.flagship import rank_newest_window
from clickrank.sources.messages import decode_aggregates
from clickrank.sources.tables import read_click_events, read_order_lines, read_window_count_log


@pytest.mark.parametrize("dataset", ["sf_small", "odd"])
def test_counts_sum_to_keyed_clicks(spark, request, dataset):
    clicks = read_click_events(spark, request.getfixturevalue(dataset))
    keyed = clicks.where(F.col("product_id").isNotNull() & F.col("event_ts_ms").isNotNull())
    for size in (windows.FIVE_MINUTES_MS, windows.ONE_DAY_MS):
        counts = windows.tumbling_click_counts(clicks, size)
        assert counts.agg(F.sum("click_count")).first()[0] == keyed.count()
        assert counts.where("click_count <= 0").count() == 0


@pytest.mark.parametrize("dataset", ["sf_small", "odd"])
def test_ranking_ignores_replays_and_partitioning(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    log = read_window_count_log(spark, tables_dir)
    orders = read_order_lines(spark, tables_dir)

    def rank(envelopes):
        return sorted(tuple(r) for r in rank_newest_window(decode_aggregates(envelopes),
                                                           orders).collect())

    once = rank(log)
    assert once
    assert rank(log.unionByName(log)) == once          # the log replayed twice
    assert rank(log.repartition(7, "value")) == once   # another partitioning
