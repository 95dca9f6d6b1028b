"""Audits checked by their laws and against brute force on made-up rows."""

import itertools
import json

import pytest

from pyspark.sql import functions as F

from clickrank.operators import dedup, heavy_hitters
from clickrank.sources.tables import read_click_events
from tests import tables as tb
from tests.tables import T


def test_dedup_laws(spark, odd):
    clicks = read_click_events(spark, odd)
    out = dedup.dedup_click_events(clicks)
    ids = out.where(F.col("event_id").isNotNull()).groupBy("event_id").count()
    assert ids.where("count > 1").count() == 0
    # Every output row occurs in the input.
    assert out.exceptAll(clicks.distinct()).count() == 0
    assert out.select("event_id").distinct().count() == clicks.select("event_id").distinct().count()


@pytest.mark.parametrize("dataset", ["sf_small", "odd"])
@pytest.mark.parametrize("exact", [False, True])
@pytest.mark.parametrize("parts", [1, 5, 40])
def test_frequent_products_error_bound(spark, request, dataset, exact, parts):
    clicks = read_click_events(spark, request.getfixturevalue(dataset)).repartition(parts)
    named = clicks.where(F.col("product_id").isNotNull())
    n = named.count()
    true = {r.product_id: r["count"] for r in named.groupBy("product_id").count().collect()}
    got = {r.product_id: r.estimate
           for r in heavy_hitters.frequent_products(clicks, exact=exact).collect()}
    assert None not in got
    for p, c in true.items():
        if c >= 0.001 * n:
            assert p in got
    for p, est in got.items():
        assert abs(est - true[p]) <= 0.0005 * n


def test_duplicate_report_counts_copies_and_variants(spark, tmp_path):
    base = {"user_id": 1, "product_id": 2, "category": "c", "event_ts_ms": T,
            "event_ts": tb.instant(T)}
    # Made-up ids: "a" repeated exactly, "b" with two variants, "c" once.
    rows = [dict(base, event_id="a"), dict(base, event_id="a"), dict(base, event_id="b"),
            dict(base, event_id="b", category=None), dict(base, event_id="c"),
            dict(base, event_id=None), dict(base, event_id=None)]
    tb.write(tmp_path, "click_events", rows, tb.CLICK)
    got = sorted(tuple(r) for r in dedup.duplicate_click_report(
        read_click_events(spark, str(tmp_path))).collect())
    assert got == [("a", 2, 1), ("b", 2, 2)]
    kept = dedup.dedup_click_events(read_click_events(spark, str(tmp_path))).collect()
    assert sorted(r.event_id or "" for r in kept) == ["", "a", "b", "c"]
    assert len(list(itertools.filterfalse(lambda r: r.event_id, kept))) == 1


def test_frequent_products_bound_holds_when_tasks_prune(spark):
    from tests.conftest import data_root
    clicks = read_click_events(spark, str(data_root() / "sf0.1")).repartition(4)
    named = clicks.where(F.col("product_id").isNotNull())
    n = named.count()
    true = {r.product_id: r["count"] for r in named.groupBy("product_id").count().collect()}
    got = {r.product_id: r.estimate for r in heavy_hitters.frequent_products(clicks).collect()}
    heavy = {p for p, c in true.items() if c >= 0.001 * n}
    assert heavy <= set(got)
    assert all(abs(est - true[p]) <= 0.0005 * n for p, est in got.items())
    # Pruning happened: some light product is absent or underestimated.
    assert len(got) < len(true) or any(got[p] < true[p] for p in got)
