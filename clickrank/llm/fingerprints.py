"""Near copies by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit among the hashes of
a text's word shingles, so texts with mostly equal shingles differ in few
bits. Fingerprints that differ in at most ``distance`` bits are linked.

To find the links, the bits are cut into one block more than may differ: a
linked pair then agrees on a whole block. Fingerprints are therefore brought
together in buckets by block and value, and only compared within those. A bucket
with too many members is divided again by blocks of the bits that its members
don't share yet, so a common block value costs more rounds, never a large task.
Buckets return a forest of links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickrank.llm.components import components
from clickrank.llm.corpus import extended, stored
from clickrank.llm.wordruns import raw_texts, word_blocks

#: Fingerprints that are compared with one another in a task.
BUCKET_MEMBERS = 1000
#: Seed of the shingles' hashes.
SEED = 42

_WHITE_SPACE = bytes(0x20 if k in range(0x09, 0x0E) else k for k in range(256))
_LOWER_CASE = bytes(ord(chr(k).lower()) if k < 128 else k for k in _WHITE_SPACE)


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of a text's ``words``-word shingles, repeats included."""
    votes, count = np.zeros(64, np.int64), 0
    tail: list[bytes] = []
    for tail in word_blocks(text, _LOWER_CASE, words):
        shingles = map(b" ".join, zip(*(tail[k:] for k in range(words))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        count += len(hashes)
    if not count and tail:
        return xxh64_intdigest(b" ".join(tail), SEED)
    return int(np.packbits(2 * votes > count).view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, words: int = 5, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``fingerprint`` (a signed 64-bit number). A text with fewer words
    is one shingle; the fingerprint of a NULL text or one without words is 0."""
    schema = extended(docs.drop(text).schema, {"fingerprint": "bigint"})

    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(x, words) for x in raw_texts(batch.column(text))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in schema.names[:-1]), pa.array(prints.view(np.int64))], schema.names)

    return docs.mapInArrow(run, schema)


def _narrower(mask: int, blocks: int) -> list[int]:
    """Masks that add one of ``blocks`` blocks of the missing bits to ``mask``."""
    missing = [bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(1 << int(bit) for bit in part) for part in np.array_split(missing, blocks) if len(part)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _buckets(prints: DataFrame, distance: int) -> DataFrame:
    """Buckets ``(mask, shared, members)`` of at most `BUCKET_MEMBERS` distinct fingerprints that agree
    on the mask's bits. Any two within ``distance`` bits of each other meet in a bucket."""
    spark, bucket = prints.sparkSession, ["mask", "shared"]
    # A bucket whose members can't differ in more bits than that needs no division.
    most = max(BUCKET_MEMBERS, 1 << distance)
    first = F.array(*(F.lit(_signed(x)) for x in _narrower(0, distance + 1)))
    rows, ready = prints.select(F.explode(first).alias("mask"), "fingerprint"), []
    while True:
        rows = rows.withColumn("shared", F.col("mask").bitwiseAND(F.col("fingerprint")))
        crowded = stored(rows.groupBy(bucket).count().where(F.col("count") > most).select(bucket), "crowded-buckets")
        ready.append(rows.join(crowded, bucket, "left_anti"))
        masks = [r.mask % (1 << 64) for r in crowded.select("mask").distinct().collect()]
        if not masks:
            break
        steps = [(_signed(mask), _signed(x)) for mask in masks for x in _narrower(mask, distance + 1)]
        narrower = F.broadcast(spark.createDataFrame(steps, "mask bigint, narrower bigint"))
        rows = rows.join(crowded, bucket, "left_semi").join(narrower, "mask").select(F.col("narrower").alias("mask"), "fingerprint")
        if len({x for _, x in steps}) < len(steps):
            rows = rows.distinct()
    return reduce(DataFrame.union, ready).groupBy(bucket).agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)


def _forest(members: np.ndarray, distance: int) -> Iterable[tuple[int, int]]:
    """Links that connect the members which are connected by differences of at most ``distance`` bits."""
    bits = members.view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= distance
    left = near.sum(axis=1) > 1
    while left.any():
        root = int(left.argmax())
        group = near[root]
        while (wider := near[group].any(axis=0)).sum() > group.sum():
            group = wider
        left &= ~group
        yield from ((int(members[root]), int(x)) for x in members[group] if x != members[root])


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints of ``prints`` as all pairs within ``distance`` bits would."""
    def run(batches):
        for batch in batches:
            found = [link for members in batch.column("members")
                     for link in _forest(members.values.to_numpy(), distance)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return _buckets(prints, distance).select("members").mapInArrow(run, "a bigint, b bigint")


def near_copies(docs: DataFrame, words: int = 5, distance: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The fingerprint and group of every document.

    Returns one row per input row: ``key``, ``fingerprint`` and ``component_id``,
    the smallest key reachable over fingerprints that differ in at most ``distance`` bits.
    Texts that are NULL or have no words share the fingerprint 0 and are linked like any
    other. Repeated rows and equal texts share a group. A NULL key takes part in links
    and is a group's id only if the group has no other key. Other columns are ignored.
    """
    prints = stored(add_fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), words), "fingerprints")
    least = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("least")), "distinct-fingerprints")
    groups = components(links(least.select("fingerprint"), distance))
    placed = least.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    heads = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(placed.join(heads, "component").select("fingerprint", "component_id"), "fingerprint").select(
        F.col("key").alias(key), "fingerprint", "component_id")
