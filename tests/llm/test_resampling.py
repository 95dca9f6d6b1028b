"""The draw against a plain version over lists."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from clickrank.llm import queries, resampling, wordruns


def _features(text: str | None) -> tuple[int, list[int]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def _expected(docs: list[tuple[int, str]], target: list[str]) -> dict:
    found = {key: _features(text) for key, text in docs}
    s, t = Counter(b for _, x in found.values() for b in x), Counter(b for text in target for b in _features(text)[1])
    total_s, total_t = s.total() + 10000, t.total() + 10000
    rows = {}
    for key, (words, buckets) in found.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in buckets)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        rows[key] = [words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    long = sorted((key for key in rows if rows[key][0] >= 20), key=lambda key: (-rows[key][3], key))
    drawn = {key: place for place, key in enumerate(long[:5 * len(long) // 100], 1)}
    return {key: (*row[1:], drawn.get(key)) for key, row in rows.items()}


def _texts(seed: int, count: int) -> list[str]:
    """Made-up texts."""
    rng = random.Random(seed)
    return [rng.choice([" ", "_", "\n- "]).join(rng.choice("aBcdé9") * rng.randint(1, 4) for _ in range(rng.choice([2, 19, 20, 60])))
            for _ in range(count)]


def test_the_draw_matches_a_plain_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resampling, "PIVOTS", 3)
    docs = list(enumerate([None, "", "...", "a b", *_texts(3, 600)]))
    target = [None, "", *_texts(4, 5)]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(None, x) for x in target], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = queries.target_sample(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == _expected(docs, target)


def test_key_at_every_position(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIVOTS", 2)
    rows = [(5, "b"), (5, "a"), (5, "a"), (5, None), (7, "z"), (1, None), (1, "c"), (1, "c"), (1, "c")]
    frame = spark.createDataFrame(rows, "score bigint, name string").select(resampling._order_key("name").alias("place"))
    ordered = [(-score, name is None, name) for score, name in sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or ""))]
    assert [tuple(resampling.key_at(frame, k)) for k in range(1, len(rows) + 1)] == ordered


def test_copies_at_the_cut_are_drawn_one_by_one(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(1, text)] * 40 + [(None, text)] * 20, "doc_id bigint, text string")
    ranks = [r["rank"] for r in resampling.resample(docs, docs, percent=50).collect()]
    assert len(ranks) == 60 and sorted(x for x in ranks if x) == list(range(1, 31))


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = " ".join(_texts(5, 20))
    words, buckets = _features(text)
    for size in (1, 1 << 18):
        monkeypatch.setattr(wordruns, "BLOCK_BYTES", size)
        blocks = list(resampling.features(text.encode()))
        assert sum(n for n, _ in blocks) == words
        assert sorted(x for _, part in blocks for x in part.tolist()) == sorted(buckets)


def test_odd_texts(odd_docs, no_docs):
    found = resampling.resample(odd_docs, odd_docs, percent=50).collect()
    assert len(found) == odd_docs.count()
    assert {r.n_features for r in found if r.doc_id in (0, 1, 2, 3)} == {0}
    assert [r.doc_id for r in found if r["rank"]] == []  # one text has 20 words, half of which is none
    assert resampling.resample(no_docs, no_docs).count() == 0
