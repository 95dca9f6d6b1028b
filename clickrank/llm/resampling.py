"""Draw documents that resemble a target collection.

Importance resampling over hashed word n-grams: a feature that is more frequent in the
target than in the corpus raises a document's weight, and random noise on the
weights turns taking the highest scores into a draw without replacement.

The draw never sorts the corpus. A distributed quickselect finds the key of
the last document drawn: random pivot keys divide the candidates, exact
counts tell which part holds the wanted position, and only that part goes on. The
drawn documents alone are then sorted and ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickrank.llm.corpus import stored
from clickrank.llm.wordruns import raw_texts, separators, word_blocks

#: Buckets that features are hashed into; also bounds what tasks and the driver hold.
BUCKETS = 10_000
#: Longest feature, in words.
LONGEST = 3
#: Pivot keys of a quickselect pass: each pass leaves about one candidate in as many.
PIVOTS = 64

_LETTERS_AND_DIGITS = separators("0123456789abcdefghijklmnopqrstuvwxyz")


def features(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The features of a text, block by block: how many further words a block has, and
    the buckets of its features, which are all runs of 1 to `LONGEST` words, joined
    by spaces, repeats included."""
    repeated = 0
    for block in word_blocks(text, _LETTERS_AND_DIGITS, LONGEST):
        spaced = [b" " + word for word in block]
        hashes = list(map(crc32, block))
        found = hashes[repeated:]
        for length in range(1, LONGEST):
            # The hash of a run goes on from the hash of the run without its last word.
            hashes = list(map(crc32, spaced[length:], hashes))
            found += hashes[max(0, repeated - length):]
        yield len(block) - repeated, np.array(found, np.int64) % BUCKETS
        repeated = min(len(block), LONGEST - 1)


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts together fall into each bucket."""
    def run(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for raw in raw_texts(batch.column(0)):
                for _, buckets in features(raw):
                    np.add.at(total, buckets, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in docs.select(text).mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: the logarithm, in
    thousandths, of how much more frequent the bucket is in the target."""
    corpus_total, target_total = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * corpus_total / ((s + 1) * target_total)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight``, the sum of the features' gains."""
    def run(batches):
        for batch in batches:
            sums = np.zeros((batch.num_rows, 3), np.int64)
            for row, raw in zip(sums, raw_texts(batch.column(1))):
                for words, buckets in features(raw):
                    row += (words, len(buckets), gain[buckets].sum())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums.T.copy())], [key, "n_words", "n_features", "weight"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint"
    return docs.select(key, text).mapInArrow(run, schema)


def noise(key: str, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the row's key."""
    drawn = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / float(1 << 32))))


def _order_key(key: str) -> Column:
    """Orders rows by falling score, then by key, a NULL key last."""
    return F.struct((-F.col("score")).alias("fall"), F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"))


def _constant(place: Row, kind: str) -> Column:
    return F.struct(F.lit(place.fall).alias("fall"), F.lit(place.unnamed).alias("unnamed"), F.lit(place.key).cast(kind).alias("key"))


def key_at(rows: DataFrame, position: int) -> Row:
    """The value at a position (from 1) of the sorted column ``place`` of ``rows``, without sorting them."""
    kind = rows.schema["place"].dataType["key"].dataType.simpleString()
    turn = 0
    while True:
        drawn = rows.orderBy(F.xxhash64("place", F.lit(turn)), "place").limit(PIVOTS).distinct().orderBy("place").collect()
        pivots = F.array(*(_constant(r.place, kind) for r in drawn))
        parts = rows.select(F.size(F.filter(pivots, lambda pivot: pivot < F.col("place"))).alias("below"),
                            F.array_contains(pivots, F.col("place")).alias("equal"))
        for part in parts.groupBy("below", "equal").count().orderBy("below", "equal").collect():
            if position <= part["count"]:
                break
            position -= part["count"]
        if part.equal:
            return drawn[part.below].place
        # Rows above as many pivots as the part, and below the next one.
        if part.below:
            rows = rows.where(F.col("place") > _constant(drawn[part.below - 1].place, kind))
        if part.below < len(drawn):
            rows = rows.where(F.col("place") < _constant(drawn[part.below].place, kind))
        turn += 1


def ranked(rows: DataFrame, order: Column) -> DataFrame:
    """``rows`` with their ``rank`` (1, 2, ...) in an order, sorted and counted in parallel."""
    # The generated ids hold the sorted partition in their upper bits and the row's place in it below.
    placed = stored(rows.orderBy(order).withColumn("rank", F.monotonically_increasing_id()), "sorted-rows")
    partition = F.shiftrightunsigned("rank", 33)
    before, offsets = 0, []
    for row in placed.groupBy(partition.alias("part")).count().orderBy("part").collect():
        offsets.append((row.part, before + 1 - (row.part << 33)))
        before += row["count"]
    shifts = F.broadcast(rows.sparkSession.createDataFrame(offsets, "part bigint, shift bigint"))
    return placed.join(shifts, partition == F.col("part")).withColumn("rank", F.col("rank") + F.col("shift")).drop("part", "shift")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, shortest: int = 20, seed: int = 42,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``shortest`` words, likelier the
    more they resemble the texts of ``target``.

    Returns one row per input row: ``key``, ``n_words``, ``n_features``, ``weight``, ``score``
    and ``rank``, which is NULL for documents that aren't drawn. Words are runs of letters (ASCII ones
    in lower case), digits and characters outside ASCII. A text that is NULL or has no
    words weighs 0. Ties go to the smaller key, a NULL key last; repeated rows are drawn one by one.
    Without a target text, weights only correct for the corpus. Other columns are ignored.
    """
    gain = gains(bucket_counts(docs, text), bucket_counts(target, text))
    scored = stored(weigh(docs, gain, key, text).withColumn("score", F.col("weight") + noise(key, seed)), "resampling-scores")
    candidates = F.col("n_words") >= shortest
    wanted = percent * scored.where(candidates).count() // 100
    undrawn = scored.withColumn("rank", F.lit(None).cast("bigint"))
    if not wanted:
        return undrawn
    place = _order_key(key)
    last = _constant(key_at(scored.where(candidates).select(place.alias("place")), wanted), scored.schema[key].dataType.simpleString())
    # Copies of the last row may stand on both sides of the cut.
    drawn = ranked(scored.where(candidates & (place <= last)), place).withColumn(
        "rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return drawn.union(undrawn.where(~candidates | (place > last)))
