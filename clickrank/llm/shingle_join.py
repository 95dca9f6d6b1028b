"""Groups of documents whose word-shingle sets are similar (Jaccard join).

The join treats sets by size. Small sets enumerate their subsets: two similar
small sets share a subset of a fixed size, which its hash finds directly.
Large sets are found through inverted lists: two similar sets share one of
their rarest shingles, so only a short, rarest-first part of each set is listed.
A size is small while enumerating its subsets moves no more records than
listing its shingles would.

The lists name sets that may be similar. Sets connected by lists form a pool,
whose members are compared exactly, block against block, by matrix products.
Only a spanning forest of the links leaves a task, never all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm import packed
from clickrank.llm.components import components
from clickrank.llm.corpus import extended
from clickrank.llm.textbytes import mix, shingle_sets, slices, text_buffer
from clickrank.session import shared_dir

#: Shingles and sets that a comparison block holds; larger pools are cut into blocks.
BLOCK_SHINGLES, BLOCK_SETS = 2_000_000, 2000
#: Shared shingles that one matrix product covers.
_PRODUCT_WIDTH = 4096


def _partners(size: int, percent: int) -> range:
    """Sizes of the sets that can be similar to a set of ``size``."""
    return range(-(-percent * size // 100), 100 * size // percent + 1)


def _overlap(a: int, b: int, percent: int) -> int:
    """The least intersection of similar sets of sizes ``a`` and ``b``."""
    return -(-percent * (a + b) // (100 + percent))


def _subset_sizes(size: int, largest_partner: int, percent: int) -> list[int]:
    """Sizes of the subsets that a set shares with similar sets up to a size."""
    return sorted({_overlap(size, other, percent) for other in _partners(size, percent)
                   if 0 < other <= largest_partner and _overlap(size, other, percent) <= min(size, other)})


@cache
def small_size(percent: int) -> int:
    """The largest set size for which enumerating subsets is the cheaper way:
    they are no more than the shingles to count and to list."""
    size = 1
    while True:
        following = size + 1
        subsets = sum(math.comb(following, k) for k in _subset_sizes(following, following * 2, percent))
        if subsets > following + _listed(following, percent):
            return size
        size = following


def _listed(size: int, percent: int) -> int:
    """How many of its rarest shingles a set lists: similar sets share one of them."""
    return size - -(-percent * size // 100) + 1


@cache
def _choices(size: int, chosen: int) -> np.ndarray:
    return np.array(list(combinations(range(size), chosen)), dtype=np.int64)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit id of a set; equal sets have equal ids."""
    return int(mix(shingles).sum(dtype=np.uint64).astype(np.int64))


def _sets(batch: pa.RecordBatch, column: str, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    data, bounds = text_buffer(batch.column(column))
    for start, end in slices(bounds):
        part = data[bounds[start]:bounds[end]]
        yield start, shingle_sets(part, bounds[start:end + 1] - bounds[start], words)


def describe_sets(docs: DataFrame, words: int, percent: int, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``n_shingles`` and ``set_id`` (NULL for an empty set).

    ``keys`` and ``shingles`` are filled for small sets, and for the larger ones that can be similar
    to one: the hashes of their subsets, and the set itself. Copies in one batch have them once.
    """
    limit = small_size(percent)
    added = {"n_shingles": "bigint", "set_id": "bigint", "keys": "array<bigint>", "shingles": "array<bigint>"}
    schema = extended(docs.drop(text).schema, added)
    kept = [name for name in schema.names if name not in added]

    def subsets(shingles: np.ndarray) -> np.ndarray | None:
        size = len(shingles)
        if not size or _partners(size, percent).start > limit:
            return None
        mixed = mix(shingles)
        keys = [mixed[_choices(size, k)].sum(axis=1, dtype=np.uint64)
                for k in _subset_sizes(size, limit if size > limit else 2 * size, percent)]
        return np.concatenate(keys).view(np.int64) if keys else None

    def run(batches):
        for batch in batches:
            sizes, ids, keys, sets, seen = [], [], [], [], set()
            for _, part in _sets(batch, text, words):
                for shingles in part:
                    node = set_id(shingles) if len(shingles) else None
                    found = None if node in seen else subsets(shingles)
                    seen.add(node)
                    sizes.append(len(shingles))
                    ids.append(node)
                    keys.append(found)
                    sets.append(None if found is None else shingles.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(sets, pa.list_(pa.int64()))], schema.names)

    return docs.mapInArrow(run, schema)


def postings(docs: DataFrame, words: int, percent: int, buckets: int, text: str = "text") -> DataFrame:
    """The shingles of every large set, dealt over ``buckets``, in packed rows."""
    limit = small_size(percent)

    def dealt(held: dict[int, np.ndarray]) -> pa.RecordBatch:
        # Each row lists a bucket's sets once, with how many shingles follow from each.
        joined = np.concatenate(list(held.values()))
        nodes, sizes = np.array(list(held), np.int64), np.array([len(x) for x in held.values()], np.int32)
        bucket = (joined % np.uint64(buckets)).astype(np.uint16 if buckets <= 1 << 16 else np.int32)
        order = np.argsort(bucket, kind="stable")
        bucket, joined = bucket[order].astype(np.int32), joined[order]
        owner = np.repeat(np.arange(len(nodes), dtype=np.int32), sizes)[order]
        run_start = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1])])
        counts = np.diff(np.r_[run_start, len(bucket)]).astype(np.int32)
        owner = owner[run_start]
        owners = packed.pack(bucket[run_start], [nodes[owner], sizes[owner], counts])
        values = packed.pack(bucket, [joined])
        return pa.RecordBatch.from_arrays([*owners.columns, values.column(1)], ["bucket", "c0", "c1", "c2", "c3"])

    def spread(batches):
        # Many sets are dealt at once: with more buckets, rows would otherwise be more and smaller.
        held, records = {}, 0
        for batch in batches:
            for _, part in _sets(batch, text, words):
                for shingles in part:
                    if len(shingles) > limit and (node := set_id(shingles)) not in held:
                        held[node] = shingles
                        records += len(shingles)
                if records >= packed.FLUSH_RECORDS:
                    yield dealt(held)
                    held, records = {}, 0
        if held:
            yield dealt(held)

    return docs.select(text).mapInArrow(spread, packed.schema(4))


def _large_set_keys(docs: DataFrame, words: int, percent: int, text: str) -> DataFrame:
    """The rarest shared shingles of every large set, and all its shared ones.

    A first exchange brings equal shingles together and counts the sets that
    have them; the shared ones go back to their sets in a second exchange.
    A shingle that no other set has can't be in an intersection, so it goes no further.
    """
    # A task holds its partition in memory, so there are more than the session's shuffle partitions.
    buckets = 2 * packed.bucket_count(docs.sparkSession)

    def count(batches):
        nodes, sizes, counts, hashes = packed.unpack(batches, [np.int64, np.int32, np.int32, np.uint64])
        owner = np.repeat(np.arange(len(nodes), dtype=np.int32), counts)
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], owner[order]
        new = np.r_[True, hashes[1:] != hashes[:-1]] if len(hashes) else np.zeros(0, bool)
        group = np.cumsum(new) - 1
        shared = np.bincount(group)[group] > 1 if len(hashes) else new
        hashes, owner = hashes[shared], owner[shared]
        # Copies of a set in several batches count once.
        order = np.lexsort((nodes[owner], hashes))
        hashes, owner = hashes[order], owner[order]
        if len(hashes):
            fresh = np.r_[True, (hashes[1:] != hashes[:-1]) | (nodes[owner[1:]] != nodes[owner[:-1]])]
            hashes, owner = hashes[fresh], owner[fresh]
            group = np.cumsum(np.r_[True, hashes[1:] != hashes[:-1]]) - 1
            sets = np.bincount(group)[group]
            hashes, owner, sets = hashes[sets > 1], owner[sets > 1], sets[sets > 1]
            node = nodes[owner]
            yield from packed.flushed(iter([((node % buckets).astype(np.int64), [
                node, sizes[owner], hashes, np.minimum(sets, 65535).astype(np.uint16)])]))

    def choose(batches):
        nodes, sizes, hashes, sets = packed.unpack(batches, [np.int64, np.int32, np.uint64, np.uint16])
        order = np.lexsort((hashes, sets, nodes))
        nodes, sizes, hashes = nodes[order], sizes[order], hashes[order].view(np.int64)
        starts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]]) if len(nodes) else np.zeros(0, int)
        rows = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(nodes)]):
            size = int(sizes[start])
            listed = _listed(size, percent) - (size - (end - start))
            if listed > 0:
                rows.append((int(nodes[start]), size, hashes[start:start + listed], hashes[start:end]))
        for k in range(0, len(rows), 1000):
            part = list(zip(*rows[k:k + 1000]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[0], pa.int64()), pa.array(part[1], pa.int64()), pa.array(part[2], pa.list_(pa.int64())),
                 pa.array(part[3], pa.list_(pa.int64()))], ["node", "size", "keys", "shingles"])

    shared = packed.exchange(postings(docs, words, percent, buckets, text), count, packed.schema(4), buckets)
    return packed.exchange(shared, choose, "node bigint, size bigint, keys array<bigint>, shingles array<bigint>", buckets)


def _links(nodes: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest of links, node to node, that spans the similar sets among these."""
    count = len(nodes)
    owner = np.repeat(np.arange(count), [len(x) for x in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    common = np.zeros((count, count), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, width, _PRODUCT_WIDTH):
        a, b = np.searchsorted(column, [start, start + _PRODUCT_WIDTH])
        present = np.zeros((count, min(_PRODUCT_WIDTH, width - start)), np.float32)
        present[owner[a:b], column[a:b] - start] = 1
        common += present @ present.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    label = np.arange(count)
    while True:
        least = np.where(linked, label[None, :], count).min(axis=1)
        least = least[least]
        if (least == label).all():
            break
        label = least
    moved = label != np.arange(count)
    return nodes[moved], nodes[label[moved]]


def _block_pairs(candidates: DataFrame, pools: DataFrame) -> DataFrame:
    """The sets of every two blocks of a pool that are compared: ``component``,
    ``first`` and ``second`` name the blocks. A task holds a number for each two of its sets."""
    members = candidates.join(pools, "node")
    blocks = pools.join(candidates.select("node", F.size("shingles").alias("n")), "node").groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks"))
    placed = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # A block meets every other block of its pool; a pool of one block stays alone.
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("block")))
    return placed.withColumn("other", F.explode(others)).select(
        "component", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        "node", "size", "shingles")


def _compare(candidates: DataFrame, pools: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that span the similar sets of every pool."""
    def run(table: pa.Table) -> pa.Table:
        lengths = np.array([len(x) for x in table["shingles"]])
        order = np.lexsort((-lengths, table["node"].to_numpy()))
        nodes = table["node"].to_numpy()[order]
        first = np.r_[True, nodes[1:] != nodes[:-1]]  # a set listed both ways: keep its longer row
        order = order[first]
        a, b = _links(nodes[first], table["size"].to_numpy()[order],
                      [table["shingles"][int(k)].values.to_numpy() for k in order], percent)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return _block_pairs(candidates, pools).groupBy("component", "first", "second").applyInArrow(run, "a bigint, b bigint")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The group of every document under similarity of its shingle sets.

    Two documents are linked when their sets of distinct ``words``-word
    shingles (ASCII letters in lower case) have a Jaccard similarity of at
    least ``percent`` / 100. Returns one row per input row: ``key``,
    ``n_shingles`` and ``component_id``, the smallest key reachable by links.
    A text with fewer words is one shingle; a NULL text or one without words
    has an empty set and links with nothing, so its group is itself. Rows with
    equal texts always share a group; a NULL key takes part in links and is
    never a group's id unless all its keys are NULL. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    described = describe_sets(docs, words, percent).checkpoint()
    small = described.where("keys is not null").select(
        F.col("set_id").alias("node"), F.col("n_shingles").alias("size"), "keys", "shingles")
    candidates = _large_set_keys(docs, words, percent, "text").union(small).checkpoint()
    described = described.drop("keys", "shingles")
    listed = candidates.select("node", F.explode("keys").alias("shared")).distinct()
    heads = listed.groupBy("shared").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    pools = components(listed.join(heads, "shared").select(F.col("node").alias("a"), F.col("head").alias("b")))
    groups = components(_compare(candidates, pools, percent))
    labelled = described.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    least = labelled.where("component is not null").groupBy("component").agg(F.min("key").alias("least"))
    return labelled.join(least, "component", "left").select(
        F.col("key").alias(key), "n_shingles",
        F.when(F.col("component").isNull(), F.col("key")).otherwise(F.col("least")).alias("component_id"))
