"""Exact copies, similar documents and repeated passages against brute force."""

import hashlib
import random
import re

import pytest

from clickrank.llm import exact_dedup, repeated_spans, shingle_join
from clickrank.llm.components import components
from clickrank.session import fresh_path


def _texts(seed: int, count: int) -> list[tuple[int, str]]:
    """Made-up documents that copy parts of one another with small changes."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    texts = [" ".join(word() for _ in range(rng.choice([1, 3, 5, 8, 14, 16, 60, 200]))) for _ in range(count // 3)]
    while len(texts) < count:
        words = rng.choice(texts).split()
        if rng.random() < 0.3:
            words = words[:rng.randint(0, len(words))] + rng.choice(texts).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words).upper() if rng.random() < 0.1 else " ".join(words))
    rng.shuffle(texts)
    return list(enumerate(texts))


def _shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def _groups(rows, size: int, percent: int) -> dict:
    sets = {key: _shingles(text, size) for key, text in rows}
    least = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if a < b and x and y and 100 * len(x & y) >= percent * len(x | y) and least[a] != least[b]:
                    least[a] = least[b] = min(least[a], least[b])
                    changed = True
    return {key: (len(sets[key]), least[key]) for key in sets}


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (2, 60)])
def test_similar_groups_match_brute_force(spark, words, percent):
    rows = _texts(words, 150)
    found = shingle_join.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(rows, words, percent)


def test_many_short_sets_are_compared_in_blocks(spark):
    sets = spark.range(9000).selectExpr("id as node", "3L as size", "array(1L, 2L, id + 3) as shingles")
    pairs = shingle_join._block_pairs(sets, sets.selectExpr("node", "0L as component"))
    assert max(r["count"] for r in pairs.groupBy("component", "first", "second").count().collect()) < 2.2 * shingle_join.BLOCK_SETS


@pytest.mark.parametrize("bound,most", [("BLOCK_SHINGLES", 500), ("BLOCK_SETS", 10)])
def test_a_pool_of_several_blocks_gives_the_same_groups(spark, monkeypatch, bound, most):
    monkeypatch.setattr(shingle_join, bound, most)
    rows = _texts(9, 120)
    found = shingle_join.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 70).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(rows, 3, 70)


def test_similar_groups_of_odd_texts(odd_docs, no_docs):
    found = shingle_join.similar_groups(odd_docs).collect()
    assert len(found) == odd_docs.count()
    groups = {r.doc_id: (r.n_shingles, r.component_id) for r in found}
    assert groups[0] == (0, 0) and groups[1] == (0, 1) and groups[2] == (0, 2)
    assert groups[8] == groups[9] == (1, 8)
    assert shingle_join.similar_groups(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("id as a", "id + 1 as b").union(spark.range(300, 302).selectExpr("id as a", "300L as b"))
    found = {r.node: r.component for r in components(chain).collect()}
    assert all(found[k] == 0 for k in range(201)) and found[301] == 300


def _without_repeats(rows, length):
    """What each text keeps, found by comparing all strings of ``length`` bytes."""
    first, expected = {}, {}
    for key, text in rows:
        data = text.encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            if first.setdefault(data[k:k + length], key) < key:
                gone[k:k + length] = [True] * length
        expected[key] = bytes(b for b, g in zip(data, gone) if not g)
    return expected


def test_repeated_bytes_match_brute_force(spark):
    rows = _texts(4, 90)
    expected = _without_repeats(rows, 50)
    found = repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    assert any(len(expected[k]) < len(t.encode()) for k, t in rows)


@pytest.mark.parametrize("length", [50, 37])
def test_strings_of_one_passage_in_many_surroundings(spark, monkeypatch, length):
    """Cuts of one passage, just too short or long enough to count, at every offset from its anchors."""
    monkeypatch.setattr(repeated_spans, "_SORTED_PIECES", 40)
    draw = random.Random(5)
    letters = lambda n: "".join(draw.choice("abcdefgh") for _ in range(n))
    passage, rows = letters(130), []
    for key in range(400):
        start = draw.randrange(0, 80)
        rows.append((key, letters(draw.randrange(30)) + passage[start:start + length + draw.randrange(-2, 4)] + letters(draw.randrange(30))))
    expected = _without_repeats(rows, length)
    found = repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), length).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    assert 50 < sum(len(expected[k]) < len(t) for k, t in rows) < 400


def test_repeated_bytes_of_odd_texts(odd_docs, no_docs):
    found = repeated_spans.remove_repeats(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert all(bytes(r.kept).decode() == (r.text or "") for r in found)
    assert repeated_spans.remove_repeats(no_docs).count() == 0


def test_exact_copies_and_a_second_load(spark, odd_docs, no_docs):
    index = exact_dedup.DigestIndex(spark, fresh_path(spark, "index"), buckets=4)
    labels = exact_dedup.label_copies(odd_docs, index).collect()
    assert len(labels) == odd_docs.count()
    by_key = {r.doc_id: r for r in labels}
    assert (by_key[8].keep_id, by_key[8].kept, by_key[8].group_size) == (9, False, 3)
    assert (by_key[0].keep_id, by_key[0].text_sha256) == (1, hashlib.sha256(b"").hexdigest())
    again = exact_dedup.DigestIndex(spark, fresh_path(spark, "index"), buckets=4)
    kept = exact_dedup.drop_copies(odd_docs, again)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 2, 3, 4, 5, 6, 7, 9, None]
    more = spark.createDataFrame([(50, "the same text", None, 1), (51, "a new text", None, 1)], odd_docs.schema)
    assert [r.doc_id for r in exact_dedup.drop_copies(more, again).collect()] == [51]
    assert exact_dedup.drop_copies(no_docs, again).count() == 0


def test_a_load_that_is_tried_again_keeps_its_documents(spark):
    index = exact_dedup.DigestIndex(spark, fresh_path(spark, "index"), buckets=4)
    docs = lambda *texts: spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kept = lambda df, load: sorted(r.text for r in exact_dedup.drop_copies(df, index, load=load).collect())
    assert kept(docs("a", "a", "b"), "monday") == kept(docs("a", "a", "b"), "monday") == ["a", "b"]
    assert kept(docs("b", "c"), "tuesday") == kept(docs("b", "c"), "tuesday") == ["c"]
    assert index.read().count() == 3


def test_more_batches_do_not_mean_more_shuffled_rows(spark):
    rows = [(" ".join(f"w{k}x{n}" for n in range(60)),) for k in range(1000)]
    docs = spark.createDataFrame(rows, "text string").coalesce(1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        assert shingle_join.postings(docs, 4, 85, buckets=30).count() == 30
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
