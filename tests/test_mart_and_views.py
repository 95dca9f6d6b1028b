"""The mart and serving views hold exactly the ranking they were given:
checked by round trip against the flagship ranking on generated tables."""

import datetime as dt
import json

import pytest

from clickrank import schemas
from clickrank.plans import flagship, publishing
from clickrank.sinks import mart, serving

AS_OF = dt.datetime(2026, 6, 1, 0, 10, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("dataset", ["sf_small", "odd"])
def test_mart_round_trip_and_latest_read(spark, request, tmp_path, dataset):
    tables_dir = request.getfixturevalue(dataset)
    ranked = sorted(tuple(r) for r in flagship.top_products(spark, tables_dir).collect())
    warehouse = str(tmp_path / "wh")
    for _ in range(2):  # writing the same input twice gives the same table
        stored = publishing.overwrite_mart(spark, tables_dir, warehouse, AS_OF).collect()
        assert sorted(tuple(r)[:7] for r in stored) == ranked
        assert {r.updated_at.replace(tzinfo=dt.timezone.utc) for r in stored} == {AS_OF}
    latest = mart.read_mart_latest(spark).collect()
    assert [r.product_id for r in latest] == sorted(r[0] for r in ranked)[:10]
    assert list(latest[0].asDict()) == schemas.MART_COLUMNS


def test_serving_views_parse_back_to_the_ranking(spark, sf_small, tmp_path):
    writer = serving.TableServingWriter(spark, str(tmp_path / "serving"))
    ranked = flagship.top_products(spark, sf_small, keep_ties=True).collect()
    items = {str(r.product_id): {c: r[c] for c in schemas.RANKED_COLUMNS} for r in ranked}
    hashed = publishing.publish_product_hash(spark, sf_small, writer).collect()
    assert {r.field: json.loads(r.value) for r in hashed} == items
    assert {r.key for r in hashed} == {"top_products"}
    (row,) = publishing.publish_ranked_list(spark, sf_small, writer).collect()
    order = sorted(ranked, key=lambda r: (-r.score, r.first_partition, r.first_offset))
    assert json.loads(row.value) == [items[str(r.product_id)] for r in order]
    assert (row.key, row.ttl_seconds) == ("top_products_list", 600)
