"""Recommendation lists and product statistics on small made-up tables."""

import json

from clickrank.plans import shopping
from clickrank.sinks import serving
from tests import tables as tb
from tests.tables import A, B, T


def test_lists_of_users_who_lost_theirs_are_deleted(spark, tmp_path):
    store = tmp_path / "store"
    store.mkdir()

    def factory():
        # Defined here so that it is shipped to the workers. A key is a file in a made-up store.
        class Client:
            def set(self, key, value, ex=None):
                (store / key).write_text(value)

            def delete(self, key):
                (store / key).unlink(missing_ok=True)

        return Client()

    writer = serving.ClientServingWriter(factory, str(tmp_path / "keys"))
    lists = lambda *users: spark.createDataFrame([(u, 2, 7 * u) for u in users] + [(u, 1, u) for u in users], "user_id long, rank int, product_id long")
    writer.replace_group(serving.user_list_rows(lists(1, 2)), "r")
    writer.replace_group(serving.user_list_rows(lists(2, 3)), "r")
    assert {path.name for path in store.iterdir()} == {"recommendations:2", "recommendations:3"}
    assert json.loads((store / "recommendations:2").read_text()) == [{"rank": 1, "product_id": 2}, {"rank": 2, "product_id": 14}]
    writer.replace_group(serving.user_list_rows(lists().limit(0)), "r")
    assert not list(store.iterdir())


def test_published_lists_are_the_returned_rows(spark, sf_small, tmp_path):
    writer = serving.TableServingWriter(spark, str(tmp_path))
    rows = shopping.personal_recommendations(spark, sf_small, writer=writer).collect()
    expected = {}
    for r in sorted(rows, key=lambda r: (r.user_id, r["rank"])):
        expected.setdefault(f"recommendations:{r.user_id}", []).append(r.product_id)
    published = {r.key: [x["product_id"] for x in json.loads(r.value)] for r in writer.read_group(serving.USER_LISTS).collect()}
    assert published == expected and expected


def test_rises_count_absent_windows_as_zero(spark, tmp_path):
    hour = [(1, A - 3_600_000)] * 12 + [(1, A - 3_600_001)] * 50
    tb.clicks(tmp_path, [*hour, (1, A), (1, A), (2, A), (3, B)])
    found = {(r.window_start_ms, r["rank"]): (r.product_id, r.click_count, r.baseline_clicks, r.rise)
             for r in shopping.rising_products(spark, str(tmp_path)).collect() if r.window_start_ms >= T}
    assert found == {(A, 1): (1, 2, 12, 1.0), (A, 2): (2, 1, 0, 1.0), (B, 1): (3, 1, 0, 1.0)}
