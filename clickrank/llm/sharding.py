"""Stable placement of documents in shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is a prime. Shards take turns, each claiming its next free slot, until
the table is full. A document's key hashes to a slot, whose owner is its
shard. Shares are almost equal, and adding or removing a shard moves few
documents besides those that have to move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of a placement table: a prime well over a hundred times the usual number of shards.
SLOTS = 65537


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The owner (position in ``shards``) of every slot. ``slots`` must be a
    prime no smaller than the number of shards, and names must differ."""
    if not 0 < len(set(shards)) == len(shards) <= slots or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("placement needs distinct shard names and a prime number of slots, one or more for each shard")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    offset = [int.from_bytes(d[:8], "big") % slots for d in digests]
    # Any step below a prime visits every slot once.
    step = [int.from_bytes(d[8:16], "big") % max(1, slots - 1) + 1 for d in digests]
    owner = np.full(slots, -1, np.int32)
    free = slots
    while free:
        for shard in range(len(shards)):
            while owner[offset[shard]] >= 0:
                offset[shard] = (offset[shard] + step[shard]) % slots
            owner[offset[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def place(docs: DataFrame, shards: Sequence[str], keys: Sequence[str] = ("doc_id",), slots: int = SLOTS) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard`` (existing ones are replaced).

    Rows with equal keys share a shard. NULL is a key like any other; add more
    columns to ``keys`` where one value may hold a large share of the rows. The lookup
    table has ``slots`` rows whatever the input's size, so it is broadcast.
    """
    spark: SparkSession = docs.sparkSession
    owner = fill_table(shards, slots)
    table = spark.createDataFrame([(k, shards[x]) for k, x in enumerate(owner.tolist())], "slot int, shard string")
    slot = F.pmod(F.xxhash64(*(F.coalesce(F.col(k).cast("string"), F.lit("\0")) for k in keys)), F.lit(slots)).cast("int")
    placed = docs.drop("slot", "shard").withColumn("slot", slot)
    return placed.join(F.broadcast(table), "slot").select(*(c for c in docs.columns if c not in ("slot", "shard")),
                                                          "slot", "shard")


def write_shards(docs: DataFrame, path: str, shards: Sequence[str], keys: Sequence[str] = ("doc_id",),
                 parts: int = 8) -> None:
    """Write ``docs`` to ``path``, one folder ``shard=...`` for each shard, with up
    to ``parts`` files in each, so that a shard is written by several tasks."""
    placed = place(docs, shards, keys)
    placed.repartition(len(shards) * parts, "shard", F.col("slot") % parts).drop("slot").write.partitionBy("shard").parquet(path)
