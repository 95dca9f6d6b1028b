"""Fingerprints and their links against a plain version that compares all pairs."""

import random
import re

import pytest
import xxhash

from clickrank.llm import fingerprints, queries, wordruns


def _fingerprint(text: str | None, size: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + size]) for k in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    least, changed = {key: key for key in prints}, True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if least[b] < least[a] and (x ^ y).bit_count() <= distance:
                    least[a], changed = least[b], True
    return least


def _texts(seed: int) -> list[str]:
    """Made-up texts, some of them near copies of others."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice("abcdefgé") * rng.randint(1, 3) for _ in range(rng.choice([1, 3, 4, 30, 200]))) for _ in range(60)]
    for _ in range(60):
        words = rng.choice(texts).split(" ")
        words[rng.randrange(len(words))] = "New"
        texts.append("\t ".join(words))
    return texts


@pytest.mark.parametrize("members", [16, 1000])
def test_documents_match_a_comparison_of_all_pairs(spark, tmp_path, monkeypatch, members):
    monkeypatch.setattr(fingerprints, "BUCKET_MEMBERS", members)
    rows = list(enumerate([None, "", " \n", "...", "x" * 9000, *_texts(1)]))
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.near_copies(spark, str(tmp_path)).collect()
    prints = {key: _fingerprint(text, 4) for key, text in rows}
    assert {r.doc_id: r.fingerprint for r in found} == {key: f"{x:016x}" for key, x in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == _groups(prints, 4)


@pytest.mark.parametrize("distance", [0, 1, 4])
def test_crowded_buckets_lose_no_link(spark, monkeypatch, distance):
    """Most fingerprints agree on most bits, so buckets are divided several times."""
    monkeypatch.setattr(fingerprints, "BUCKET_MEMBERS", 40)
    rng = random.Random(distance)
    prints = {rng.getrandbits(14) << 20 | 5 for _ in range(150)} | {rng.getrandbits(64) for _ in range(50)}
    rows = [(x - (1 << 64) if x >> 63 else x,) for x in prints]
    edges = fingerprints.links(spark.createDataFrame(rows, "fingerprint bigint"), distance).collect()
    least = {x: x for (x,) in rows}
    for _ in rows:
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    expected = _groups({x: x % (1 << 64) for (x,) in rows}, distance)
    assert least == expected


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = " ".join(_texts(2)).encode()
    whole = fingerprints.fingerprint(text, 4)
    monkeypatch.setattr(wordruns, "BLOCK_BYTES", 10)
    assert fingerprints.fingerprint(text, 4) == whole == _fingerprint(text.decode(), 4)


def test_odd_texts(odd_docs, no_docs):
    found = fingerprints.near_copies(odd_docs).collect()
    assert len(found) == odd_docs.count()
    groups = {r.doc_id: (r.fingerprint, r.component_id) for r in found}
    assert groups[0] == groups[1] == groups[2] == (0, 0)
    assert groups[8] == groups[9] and groups[8][1] == 8
    assert fingerprints.near_copies(no_docs).count() == 0
