"""Finding passages of benchmark items in documents, allowing for small edits.

Every stretch of an item as long as a passage counts, wherever it starts. A passage within ``e`` edits of a part of a
document shares at least ``n - q + 1 - q * e`` of its q-grams with it (the
q-gram lemma), and they lie near one diagonal. So a task first looks for stretches
of a document with enough benchmark q-grams, sorts them by item in overlapping bands
of diagonals, and aligns the passages that reach the bound within the band.

Short items are matched exactly, as whole words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.corpus import extended
from clickrank.llm.textbytes import mix, slices, text_buffer

#: Bytes of a q-gram: one 64-bit number.
Q = 8
#: Bytes of a passage; an item up to this long is one passage.
PASSAGE_BYTES = 100
#: Items with fewer bytes match only exactly and at word boundaries.
SHORTEST_ITEM = 40
#: Edits allowed for each hundred bytes of a passage.
EDIT_PERCENT = 5
#: Bytes of benchmark text that are searched for at once; a larger benchmark is searched for in blocks.
BLOCK_BYTES = 8 << 20

LEAKS = "array<struct<item_id: {}, start: int, end: int, edits: int>>"

#: Bytes as compared: ASCII letters in lower case, white space as a space.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_FOLDED[9:14] = 32
_FILTER_BITS = 22
#: Bytes of words: letters, digits and everything beyond ASCII.
_WORD = np.array([k >= 128 or chr(k).isalnum() for k in range(256)])
#: Factor of the sums that short items are looked up by, and its inverse modulo 2^64.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _codes(data: np.ndarray) -> np.ndarray:
    """The q-gram that starts at each byte but the last ``Q - 1``, as a number."""
    codes = data.astype(np.uint64)
    for width in (1, 2, 4):
        codes = codes[:-width] << np.uint64(8 * width) | codes[width:]
    return codes


def _edits(length: np.ndarray) -> np.ndarray:
    return length * EDIT_PERCENT // 100


def _bound(length: np.ndarray) -> np.ndarray:
    """The least number of q-grams that a passage shares with a match."""
    return length - Q + 1 - Q * _edits(length)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


@dataclass
class ShortItems:
    """Items that match exactly, by length: the sums of their bytes, in order, and their names and texts."""

    lengths: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, items: list[tuple[int, np.ndarray]]) -> ShortItems:
        lengths = {}
        for size in {len(data) for _, data in items}:
            names, texts = zip(*((name, data) for name, data in items if len(data) == size))
            texts = np.array(texts)
            sums = (texts * _powers(_FACTOR, size)).sum(axis=1, dtype=np.uint64)
            order = np.argsort(sums, kind="stable")
            lengths[size] = sums[order], np.array(names, np.int64)[order], texts[order]
        return cls(lengths)

    def search(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """As :meth:`PassageIndex.search`, of folded ``data``."""
        found = [[np.zeros(0, np.int64)] * 5]
        if self.lengths and len(data):
            inner = np.r_[False, _WORD[data[1:]] & _WORD[data[:-1]], False]
            inner[bounds] = False
            starts = np.flatnonzero(~inner[:-1])
            row = np.searchsorted(bounds, starts, "right") - 1
            sums = np.r_[np.uint64(0), np.cumsum(data * _powers(_FACTOR, len(data)), dtype=np.uint64)]
            back = _powers(_INVERSE, len(data))
            for size, (known, names, texts) in self.lengths.items():
                fits = starts + size <= bounds[row + 1]
                at, own = starts[fits], row[fits]
                at, own = at[~inner[at + size]], own[~inner[at + size]]
                wanted = (sums[at + size] - sums[at]) * back[at]
                first, last = (np.searchsorted(known, wanted, side) for side in ("left", "right"))
                times = last - first
                place = np.repeat(np.arange(len(at)), times)
                item = np.repeat(first - (np.cumsum(times) - times), times) + np.arange(int(times.sum()))
                same = (data[at[place][:, None] + np.arange(size)] == texts[item]).all(axis=1)
                place, item = place[same], item[same]
                start = at[place] - bounds[own[place]]
                found.append([own[place], names[item], start, start + size, np.zeros(len(place), np.int64)])
        return [np.concatenate(x) for x in zip(*found)]


@dataclass
class PassageIndex:
    """Benchmark items and the places of their q-grams. ``length`` is that of an item's passages."""

    item: np.ndarray
    size: np.ndarray
    length: np.ndarray
    begin: np.ndarray
    text: np.ndarray
    codes: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    present: np.ndarray
    short: ShortItems

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> PassageIndex:
        folded = [(name, _FOLDED[np.frombuffer((words or "").encode(), np.uint8)]) for name, words in items]
        short = ShortItems.of([(name, data) for name, data in folded if len(data) < SHORTEST_ITEM and _WORD[data].any()])
        folded = [(name, data) for name, data in folded if len(data) >= SHORTEST_ITEM]
        size = np.array([len(data) for _, data in folded], np.int64)
        codes = np.concatenate([*(_codes(data) for _, data in folded), np.zeros(0, np.uint64)])
        count = size - Q + 1
        owner = np.repeat(np.arange(len(folded)), count)
        offset = np.arange(len(codes)) - np.repeat(np.cumsum(count) - count, count)
        order = np.argsort(codes, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[mix(codes) >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(np.array([name for name, _ in folded], np.int64), size, np.minimum(size, PASSAGE_BYTES), np.cumsum(size) - size,
                   np.concatenate([*(data for _, data in folded), np.zeros(PASSAGE_BYTES, np.uint8)]),
                   codes[order], owner[order], offset[order], present, short)

    def search(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Matches of passages and short items in the rows of ``data``: row, item, start and end in the row, edits."""
        data = _FOLDED[data]
        return [np.concatenate(x) for x in zip(self._passages(data, bounds), self.short.search(data, bounds))]

    def _passages(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        if not len(self.item) or len(data) < Q:
            return [np.zeros(0, np.int64)] * 5
        codes = _codes(data)
        hit = self.present[mix(codes) >> np.uint64(64 - _FILTER_BITS)]
        # Stretches as long as the longest match, with as many hits as the lowest bound asks for.
        stretch = int((self.length + _edits(self.length)).max())
        before = np.r_[0, np.cumsum(hit)]
        ends = np.minimum(np.arange(len(codes)) + stretch, len(codes))
        dense = np.flatnonzero(before[ends] - before[:-1] >= int(_bound(self.length).min()))
        if not len(dense):
            return [np.zeros(0, np.int64)] * 5
        change = np.zeros(len(codes) + 1, np.int64)
        np.add.at(change, dense, 1)
        np.add.at(change, ends[dense], -1)
        place = np.flatnonzero(hit & (np.cumsum(change[:-1]) > 0))
        first, last = (np.searchsorted(self.codes, codes[place], side) for side in ("left", "right"))
        times = last - first
        posting = np.repeat(first - (np.cumsum(times) - times), times) + np.arange(int(times.sum()))
        place = np.repeat(place, times)
        item, offset = self.owner[posting], self.offset[posting]
        # A match drifts by its edits at most, so two neighbouring bands hold all its q-grams.
        shift = int(self.size.max())
        band = (place - offset + shift) // (2 * _edits(self.length)[item] + 1)
        keys, offset = np.concatenate([item << 40 | band + 1, item << 40 | band]), np.r_[offset, offset]
        order = np.lexsort((offset, keys))
        keys, offset = keys[order], offset[order]
        # The passages that hold a q-gram and as many after it as the bound asks for start between ``low`` and ``high``.
        last = np.arange(len(keys)) + _bound(self.length)[keys >> 40] - 1
        first = np.flatnonzero(last < len(keys))
        first = first[keys[last[first]] == keys[first]]
        keys, low, high = keys[first], offset[last[first]], offset[first]
        item = keys >> 40
        low, high = np.maximum(low - self.length[item] + Q, 0), np.minimum(high, (self.size - self.length)[item])
        some = low <= high
        keys, low, high = keys[some], low[some], high[some]
        # Both grow within a band, so each start is taken once.
        low[1:] = np.where(keys[1:] == keys[:-1], np.maximum(low[1:], high[:-1] + 1), low[1:])
        times = np.maximum(high - low + 1, 0)
        start = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(int(times.sum()))
        keys = np.repeat(keys, times)
        item, band = keys >> 40, keys & ((1 << 40) - 1)
        width = 2 * _edits(self.length)[item] + 1
        return self._align(data, bounds, item, start, (band - 1) * width - shift + start, 2 * width)

    def _align(self, data, bounds, passage, begin, lowest, width) -> list[np.ndarray]:
        """Edit distance of each passage (an item from byte ``begin`` on) to the best part
        of its band, row by row of the alignment; all candidates advance together."""
        found = []
        for k in range(0, len(passage), 4096):
            p, low, wide = passage[k:k + 4096], lowest[k:k + 4096], width[k:k + 4096]
            text = self.begin[p] + begin[k:k + 4096]
            column = np.arange(int(wide.max()))
            cost = np.where(column < wide[:, None], 0, 1000)
            final = cost
            length = self.length[p]
            for step in range(int(length.max())):
                at = low[:, None] + column + step
                same = (data[np.clip(at, 0, len(data) - 1)] == self.text[text + step][:, None]) & (at >= 0) & (at < len(data))
                skipped = np.c_[cost[:, 1:], np.full(len(cost), 1000)] + 1
                new = np.minimum(cost + ~same, skipped)
                new = np.minimum.accumulate(new - column, axis=1) + column
                cost = np.where(column < wide[:, None], new, 1000)
                final = np.where((length == step + 1)[:, None], cost, final)
            best = final.argmin(axis=1)
            edits = final[np.arange(len(p)), best]
            end = low + best + length
            start = np.maximum(end - length, 0)
            row = np.searchsorted(bounds, start + length // 2, "right") - 1
            inside = (edits <= _edits(length)) & (row >= 0) & (row < len(bounds) - 1)
            row = np.clip(row, 0, len(bounds) - 2)
            # A match that runs over a document's edge by more than its edits isn't one.
            slack = _edits(length)
            inside &= (start + slack >= bounds[row]) & (end - slack <= bounds[row + 1])
            start, end = np.maximum(start, bounds[row]) - bounds[row], np.minimum(end, bounds[row + 1]) - bounds[row]
            found.append([x[inside] for x in (row, self.item[p], start, end, edits)])
        return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 5


def _blocks(benchmark: DataFrame, item: str, text: str):
    """The benchmark's items in blocks of a bounded size."""
    rows = benchmark.where(F.col(text).isNotNull()).select(item, text)
    size = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = -(-size // BLOCK_BYTES)
    for k in range(count):
        yield [tuple(r) for r in rows.where(F.pmod(F.xxhash64(item, text), F.lit(count)) == k).orderBy(item, text).collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """``docs`` with the array column ``leaks`` (replaced if it exists): for each stretch
    of a benchmark item in the text its ``item_id``, its bytes ``[start, end)`` and the fewest
    edits of a passage in it.

    Letter case (ASCII) and the kind of white space don't matter. NULL and empty texts
    have no leaks; an empty benchmark finds none. Items under
    :data:`SHORTEST_ITEM` bytes are found as exact copies between word boundaries.
    Item ids can be of any type, NULL or repeated.
    """
    leaks = LEAKS.format(benchmark.schema[item].dataType.simpleString())
    out = docs.drop("leaks").withColumn("leaks", F.array().cast(leaks))
    schema = extended(out.schema, {"leaks": leaks})
    for items in _blocks(benchmark, item, item_text):
        # The index knows items by their number in the block.
        shared = docs.sparkSession.sparkContext.broadcast(PassageIndex.of(list(enumerate(words for _, words in items))))

        def run(batches, shared=shared, names=[name for name, _ in items]):
            for batch in batches:
                data, bounds = text_buffer(batch.column(text))
                leaks, last = batch.column("leaks").to_pylist(), None
                for a, b in slices(bounds):
                    found = shared.value.search(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
                    for row, number, start, end, edits in sorted(set(zip(*(x.tolist() for x in found)))):
                        own, before, last = leaks[a + row], last, (a + row, number)
                        if last == before and start <= own[-1]["end"]:
                            own[-1].update(end=max(end, own[-1]["end"]), edits=min(edits, own[-1]["edits"]))
                        else:
                            own.append({"item_id": names[number], "start": start, "end": end, "edits": edits})
                yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in schema.names[:-1]),
                                                  pa.array(leaks, batch.column("leaks").type)], schema.names)

        out = out.mapInArrow(run, schema)
    return out
