"""Excerpts of benchmark items, wherever they start, and short items."""

import random

from clickrank.llm import decontamination


def _words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(count))


def test_excerpts_are_found_wherever_they_start(spark):
    rng = random.Random(8)
    item = _words(rng, 60)
    excerpts = [item[k:k + 100] for k in range(len(item) - 99)]
    docs = spark.createDataFrame([(k, f"{_words(rng, 20)} {x} {_words(rng, 20)}") for k, x in enumerate(excerpts)], "doc_id int, text string")
    items = spark.createDataFrame([(7, item), (8, _words(rng, 60))], "item_id bigint, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert all([x.item_id for x in r.leaks] == [7] for r in found)
    assert all(r.text.encode()[r.leaks[0].start:r.leaks[0].end].decode() in r.text for r in found)


def test_short_items_are_found_as_whole_words(spark):
    texts = ["Why is the sky blue?", "so: why is\nthe sky BLUE? Because", "why is the sky blues", "xwhy is the sky blue?", "seven", "seventh", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(1, "Why is the sky blue?"), (2, "Seven"), (3, " "), (4, "")], "item_id bigint, text string")
    found = {r.doc_id: [(x.item_id, x.start, x.end) for x in r.leaks] for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {0: [(1, 0, 20)], 1: [(1, 4, 24)], 2: [], 3: [], 4: [(2, 0, 5)], 5: [], 6: [], 7: []}


def test_items_keep_their_ids(spark):
    """Ids that are text, NULL or repeated; the texts are made up."""
    long = "The quick brown fox jumps over the lazy dog near the old stone bridge at noon."
    items = spark.createDataFrame([("q-1", "Seven"), (None, "Eight"), ("q-1", long)], "item_id string, text string")
    docs = spark.createDataFrame([(1, f"seven eight {long}")], "doc_id int, text string")
    found = decontamination.find_leaks(docs, items).first().leaks
    assert sorted((x.item_id or "", x.start) for x in found) == [("", 6), ("q-1", 0), ("q-1", 12)]
