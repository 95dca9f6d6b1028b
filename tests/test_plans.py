"""The physical plans keep the properties the jobs are designed for."""

from clickrank.plans import backfill, flagship, trailing
from tests.test_reference_sql import AS_OF


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_and_takes_ordered(spark, sf_small):
    df = flagship.top_products(spark, sf_small)
    df.collect()
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastExchange" in plan


def test_trailing_filter_reaches_the_scan(spark, sf_small):
    df = trailing.filter_trailing(spark, sf_small, AS_OF)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(event_ts_ms), GreaterThanOrEqual(event_ts_ms," in plan


def test_counts_prune_columns_and_combine_map_side(spark, sf_small):
    df = backfill.tumbling_click_counts(spark, sf_small)
    plan = _plan(df)
    assert "ReadSchema: struct<product_id:bigint,event_ts_ms:bigint>" in plan
    assert "partial_count" in plan


def test_appended_messages_are_read_once_and_not_broadcast(spark, sf_small):
    plan = _plan(backfill.sink_window_counts(spark, sf_small))
    assert plan.count("FileScan") == 1 and "Broadcast" not in plan and "Join" not in plan


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    return plan.split("== Initial Plan ==")[0]


def test_flagship_scans_the_log_twice(spark, sf_small):
    plan = _final_plan(flagship.top_products(spark, sf_small))
    scans = [line for line in plan.split("\n")
             if "FileScan" in line and "window_count_log" in line]
    assert len(scans) == 2


def test_late_audit_parses_after_the_range_exchange(spark, sf_small):
    from clickrank.sources.messages import decode_clicks_with_arrival
    from clickrank.sources.tables import read_click_messages
    # The audit range-partitions raw messages and decodes them afterwards:
    # in the plan (printed top-down) the parse sits above the exchange.
    ordered = (read_click_messages(spark, sf_small)
               .select("value", "timestamp", "partition", "offset")
               .repartitionByRange(4, "timestamp", "partition", "offset"))
    plan = _plan(decode_clicks_with_arrival(ordered))
    assert plan.index("Generate") < plan.index("Exchange rangepartitioning")


def test_daily_ranking_pushes_its_day_bound_to_the_scan(spark, sf_small):
    plan = _final_plan(backfill.top_products_daily(spark, sf_small))
    scans = [line for line in plan.split("\n") if "FileScan" in line and "click_events" in line]
    assert scans and all("GreaterThanOrEqual(event_ts_ms," in line for line in scans)
