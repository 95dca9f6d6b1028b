"""Removing long passages that repeat an earlier document, byte by byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller key. Such strings are found in groups: every string has
an anchor, the short substring in it with the lowest hash, and equal strings have
equal anchors. Neighbouring strings with one anchor travel as one piece of text,
so a document costs a few pieces for every hundred bytes.

A task receives all different pieces around its anchors and builds a suffix
array of what follows each anchor. It is a mergesort: two suffixes are compared by
their longest common extension, which a binary search over prefix polynomial hashes
finds in a logarithmic number of steps. Only pieces that also share half of a string's
other bytes, on one side of the anchor, are sorted together, which keeps a frequent anchor's groups small. Strings that share their bytes from the anchor
on are then neighbours, and the hash of the bytes before it completes the match. Every
match is verified against the bytes, so a hash collision can't remove text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm import packed
from clickrank.llm.corpus import extended
from clickrank.llm.textbytes import PrefixHashes, mix, slices, text_buffer

#: Bytes of an anchor.
ANCHOR = 12
#: Pieces that a task gathers before it sends them; the more, the better they compress.
_FLUSH_PIECES = 600_000
#: How hard pieces are compressed for the shuffle, which is the larger part of the disk used.
_LEVEL = 6
#: Buckets for each of the session's shuffle partitions: a task holds the text of all its pieces.
_FINER = 4
#: Bytes of text that are cut into pieces at once; the index arrays for it take a few hundred times as much.
_CUT_BYTES = 1 << 17
#: Pieces that are sorted at once, besides those that share an anchor with them.
_SORTED_PIECES = 25_000
_LAST = np.iinfo(np.int64).max
_PIECES = "bucket int, document binary, text_key binary, start binary, shape binary, bytes binary"


def _anchors(data: np.ndarray, length: int) -> np.ndarray:
    """For the string of ``length`` bytes that starts at each place, the place of its anchor."""
    places = np.arange(len(data) - ANCHOR + 1)
    hashes = mix(PrefixHashes(data).of(places, places + ANCHOR))
    best, span, window = places, 1, length - ANCHOR + 1
    while span < window:
        step = min(span, window - span)
        left, right = best[:-step], best[step:]
        best = np.where(hashes[right] < hashes[left], right, left)
        span += step
    return best


def _pieces(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: row, first place, last place and anchor's place."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    anchor = _anchors(data, length)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(anchor)]
    whole = np.flatnonzero(np.arange(len(anchor)) + length <= bounds[row + 1])
    anchor, row = anchor[whole], row[whole]
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])][:len(whole)])
    last = np.r_[first[1:], len(whole)][:len(first)] - 1
    return row[first], whole[first], whole[last], anchor[first]


def _rows(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """The strings as rows of a matrix, padded with zeros."""
    column = np.arange(width)
    rows = data[np.minimum(starts[:, None] + column, len(data) - 1)]
    rows[column >= lengths[:, None]] = 0
    return rows


def _row_keys(rows: np.ndarray, shape: np.ndarray) -> np.ndarray:
    """A hash of each row of bytes together with its shape."""
    words = np.ascontiguousarray(rows).view(np.uint64)
    key = mix(shape.astype(np.uint64))
    for k in range(words.shape[1]):
        key = mix(key ^ words[:, k])
    return key


def _first_of_each(keys: np.ndarray, rows: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """For every row, the row equal to it whose document comes first."""
    order = np.lexsort((documents, keys))
    new = np.r_[True, keys[order][1:] != keys[order][:-1]][:len(order)]
    first = np.empty(len(order), np.int64)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    wrong = np.flatnonzero(np.concatenate([np.zeros(0, bool), *(
        (rows[k:k + _SORTED_PIECES] != rows[first[k:k + _SORTED_PIECES]]).any(axis=1) for k in range(0, len(rows), _SORTED_PIECES))]))
    first[wrong] = wrong
    return first


class _Suffixes:
    """Suffixes of padded rows, compared through their prefix hashes."""

    def __init__(self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.text = rows.ravel()
        self.hashes = PrefixHashes(self.text)
        base = np.arange(len(rows)) * rows.shape[1]
        self.starts, self.ends = base + starts, base + ends

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length of the longest common extension of suffixes ``a`` and ``b``."""
        low = np.zeros(len(a), np.int64)
        high = np.minimum(self.ends[a] - self.starts[a], self.ends[b] - self.starts[b])
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes.of(self.starts[a], self.starts[a] + middle) == self.hashes.of(self.starts[b], self.starts[b] + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts after suffix ``b``; a prefix sorts first."""
        common = self.common(a, b)
        at_a, at_b = self.starts[a] + common, self.starts[b] + common
        last = len(self.text) - 1
        byte_a = np.where(at_a < self.ends[a], self.text[np.minimum(at_a, last)].astype(np.int16), -1)
        byte_b = np.where(at_b < self.ends[b], self.text[np.minimum(at_b, last)].astype(np.int16), -1)
        return byte_a > byte_b

    def sort(self, group: np.ndarray) -> np.ndarray:
        """The order of all suffixes by group, then by bytes: a mergesort whose
        runs double in every round, in all groups at once."""
        order = np.argsort(group, kind="stable")
        new = np.r_[True, group[order][1:] != group[order][:-1]][:len(order)]
        first = np.flatnonzero(new)
        start = first[np.cumsum(new) - 1]
        end = np.r_[first[1:], len(order)][:len(first)][np.cumsum(new) - 1]
        width, longest = 1, int((end - start).max(initial=1))
        while width < longest:
            moving = np.flatnonzero(end - start > width)
            place = moving - start[moving]
            run = place // width
            mine = start[moving] + run * width
            other = start[moving] + (run ^ 1) * width
            low = np.minimum(other, end[moving])
            top = np.minimum(other + width, end[moving])
            high, from_left = top.copy(), run % 2 == 0
            # How many suffixes of the neighbouring run come before each one; of equals the left run's come first.
            base = low.copy()
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                own, met = order[moving[open_]], order[middle]
                before = np.where(from_left[open_], self.after(own, met), ~self.after(met, own))
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            target = np.minimum(mine, np.where(from_left, mine, other)) + (moving - mine) + (low - base)
            merged = order.copy()
            merged[target] = order[moving]
            order, width = merged, width * 2
        return order


def _shared_strings(rows: np.ndarray, left: np.ndarray, size: np.ndarray, documents: np.ndarray,
                    candidates: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last string of each piece that occurs in a candidate piece of an earlier document.

    Strings are numbered by the place in the piece where they start; the last one is -1 if there
    is none. All strings of a piece contain its anchor, so what they cover together has no gap.
    """
    low, high = np.full(len(rows), length, np.int16), np.full(len(rows), -1, np.int16)
    # Of the bytes of a string besides its anchor, at least half follow the anchor, or more than half come before it.
    after = (length - ANCHOR) // 2
    before = length - ANCHOR - after + 1
    for back, forward, places in ((0, after, range(before)), (before, 0, range(before, length - ANCHOR + 1))):
        own = candidates[(left[candidates] >= back) & (size[candidates] - left[candidates] >= ANCHOR + forward)]
        shared = back + ANCHOR + forward
        group = np.concatenate([np.zeros(0, np.uint64), *(
            _context_keys(rows, part, left[part] - back, shared) for part in _parts(own))])
        order = np.argsort(group, kind="stable")
        own, group = own[order], group[order]
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][:len(own)])
        times = np.diff(np.r_[first, len(own)])
        repeated = np.repeat(times > 1, times)
        own, group, ends = own[repeated], group[repeated], np.cumsum(times[times > 1])
        start = 0
        while start < len(own):
            # Whole groups, as many as memory allows.
            end = int(ends[min(np.searchsorted(ends, start + _SORTED_PIECES), len(ends) - 1)])
            part = own[start:end]
            a, b = _matches_in_groups(rows[part], left[part], size[part], documents[part], group[start:end], places, length)
            low[part], high[part] = np.minimum(low[part], a), np.maximum(high[part], b)
            start = end
    return low, high


def _parts(items: np.ndarray) -> Iterator[np.ndarray]:
    return (items[k:k + _SORTED_PIECES] for k in range(0, len(items), _SORTED_PIECES))


def _context_keys(rows: np.ndarray, part: np.ndarray, starts: np.ndarray, shared: int) -> np.ndarray:
    """A hash of ``shared`` bytes from the given place on in some of the rows."""
    text, base = rows[part].ravel(), np.arange(len(part)) * rows.shape[1]
    return _row_keys(_rows(text, base + starts, np.full(len(part), shared), -(-shared // 8) * 8), np.zeros(1))


def _matches_in_groups(rows, left, size, documents, group, places: range, length: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``_shared_strings``, for strings with as many bytes before the anchor as ``places`` has."""
    low, high = np.full(len(rows), length, np.int16), np.full(len(rows), -1, np.int16)
    suffixes = _Suffixes(rows, left, size)
    order = suffixes.sort(group)
    common = np.r_[0, suffixes.common(order[1:], order[:-1])]
    common[1:][group[order][1:] != group[order][:-1]] = 0
    base = np.arange(len(rows)) * rows.shape[1]
    for before in places:
        # Strings with so many bytes before the anchor: equal from there on where neighbours share enough.
        interval = np.cumsum(common < length - before)
        has = (left[order] >= before) & (size[order] - left[order] >= length - before)
        own, interval = order[has], interval[has]
        if len(own) < 2:
            continue
        at = base[own] + left[own]
        key = mix(suffixes.hashes.of(at - before, at) + mix(interval.astype(np.uint64)))
        ranked = np.lexsort((documents[own], key))
        own, key = own[ranked], key[ranked]
        new = np.r_[True, key[1:] != key[:-1]]
        first = own[np.flatnonzero(new)][np.cumsum(new) - 1]
        later = documents[first] < documents[own]
        own, first = own[later], first[later]
        for k in range(0, len(own), _SORTED_PIECES):
            mine, met = own[k:k + _SORTED_PIECES], first[k:k + _SORTED_PIECES]
            span = np.arange(length) - before
            same = (suffixes.text[(base[mine] + left[mine])[:, None] + span]
                    == suffixes.text[(base[met] + left[met])[:, None] + span]).all(axis=1)
            mine = mine[same]
            low[mine] = np.minimum(low[mine], left[mine] - before)
            high[mine] = np.maximum(high[mine], left[mine] - before)
    return low, high


def _bucket(text_key: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(text_key.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)


def _merged(document, text_key, start, end) -> tuple[np.ndarray, ...]:
    """Unite overlapping and touching spans of the same text."""
    order = np.lexsort((start, text_key, document))
    document, text_key, start, end = document[order], text_key[order], start[order], end[order]
    if not len(order):
        return document, text_key, start, end
    text = np.cumsum(np.r_[0, (document[1:] != document[:-1]) | (text_key[1:] != text_key[:-1])])
    reach = np.maximum.accumulate(end + text * (1 << 40)) - text * (1 << 40)
    new = np.r_[True, (text[1:] != text[:-1]) | (start[1:] > reach[:-1])]
    first = np.flatnonzero(new)
    return document[first], text_key[first], start[first], reach[np.r_[first[1:], len(order)] - 1]


def repeated_spans(docs: DataFrame, length: int = 50, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The bytes of each text that repeat a document with a smaller key.

    Returns ``document`` (the key; the largest number stands for NULL, which comes last),
    ``text_key`` (a hash of the text) and the arrays ``starts`` and ``ends`` of the spans, for
    texts that have any. Equal rows have one entry.
    """
    buckets = _FINER * packed.bucket_count(docs.sparkSession)
    width = -(-(2 * length - ANCHOR) // 8) * 8

    def spread(batches):
        held: list[tuple] = []

        def out() -> Iterator[pa.RecordBatch]:
            columns = list(zip(*held))
            held.clear()
            # Each column's parts are freed once they are joined.
            document, text_key, start, shape, rows, bucket = (np.concatenate(columns.pop(0)) for _ in range(6))
            first = _first_of_each(_row_keys(rows, shape), rows, document)
            # A piece that an earlier document of this task has is settled; its spans only pass through.
            later = document[first] < document
            size = shape[later] & 255
            spans = _merged(document[later], text_key[later], start[later], start[later] + size)
            yield named(packed.pack(_bucket(spans[1], buckets),
                                    [*spans[:2], spans[2].astype(np.int32), spans[3].astype(np.int32)]), True)
            yield named(packed.pack(bucket, [document, text_key, start.astype(np.int32), shape.astype(np.int32), rows],
                                    np.flatnonzero(~later), _LEVEL), False)

        def named(batch: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
            columns = batch.columns + [pa.nulls(batch.num_rows, pa.binary())] * settled
            return pa.RecordBatch.from_arrays(columns, ["bucket", "document", "text_key", "start", "shape", "bytes"])

        for batch in batches:
            data, bounds = text_buffer(batch.column(0))
            documents = batch.column(1).fill_null(_LAST).to_numpy()
            text_keys = batch.column(2).to_numpy()
            for a, b in slices(bounds, _CUT_BYTES):
                part = data[bounds[a]:bounds[b]]
                row, first, last, anchor = _pieces(part, bounds[a:b + 1] - bounds[a], length)
                for k in range(0, len(row), _FLUSH_PIECES):
                    r, f, z, at = (x[k:k + _FLUSH_PIECES] for x in (row, first, last, anchor))
                    rows = _rows(part, f, z - f + length, width)
                    group = mix(PrefixHashes(part).of(at, at + ANCHOR)) >> np.uint64(8)
                    held.append((documents[a + r], text_keys[a + r], f - (bounds[a + r] - bounds[a]),
                                 (at - f) << 8 | z - f + length, rows, (group % np.uint64(buckets)).astype(np.int32)))
                    if sum(len(x[0]) for x in held) >= _FLUSH_PIECES:
                        yield from out()
        if held:
            yield from out()

    def resolve(batches):
        held = []
        for batch in batches:
            settled = np.flatnonzero(batch.column(5).is_null().to_numpy(zero_copy_only=False))
            if len(settled):
                yield batch.take(pa.array(settled)).select([0, 1, 2, 3, 4]).rename_columns(["bucket", "c0", "c1", "c2", "c3"])
            held += [[batch.column(c + 1)[k] for c in range(5)]
                     for k in np.setdiff1d(np.arange(batch.num_rows), settled).tolist()]
        if not held:
            return
        document, text_key, start, shape, rows = (
            packed.joined(parts, kind) for parts, kind in zip(zip(*held), [np.int64, np.int32, np.int32, np.int32, np.uint8]))
        held.clear()
        rows = rows.reshape(-1, width)
        left, size = (shape >> 8).astype(np.int64), (shape & 255).astype(np.int64)
        first = _first_of_each(_row_keys(rows, shape), rows, document)
        whole = document[first] < document
        spans = [(document[whole], text_key[whole], start[whole].astype(np.int64), (start + size)[whole])]
        low, high = _shared_strings(rows, left, size, document, np.flatnonzero(first == np.arange(len(first))), length)
        # The first document of a piece may have it several times.
        own = np.flatnonzero(~whole & (high[first] >= 0))
        spans.append((document[own], text_key[own], start[own] + low[first[own]].astype(np.int64),
                      start[own] + high[first[own]].astype(np.int64) + length))
        document, text_key, start, end = _merged(*(np.concatenate(x) for x in zip(*spans)))
        if len(document):
            yield packed.pack(_bucket(text_key, buckets),
                              [document, text_key, start.astype(np.int32), end.astype(np.int32)])

    def unite(batches):
        document, text_key, start, end = packed.unpack(batches, [np.int64, np.int32, np.int32, np.int32])
        document, text_key, start, end = _merged(document, text_key, start.astype(np.int64), end.astype(np.int64))
        new = np.flatnonzero(np.r_[True, (document[1:] != document[:-1]) | (text_key[1:] != text_key[:-1])][:len(document)])
        offsets = pa.array(np.r_[new, len(document)].astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(document[new]), pa.array(text_key[new]), pa.ListArray.from_arrays(offsets, pa.array(start)),
             pa.ListArray.from_arrays(offsets, pa.array(end))], ["document", "text_key", "starts", "ends"])

    pieces = docs.select(text, F.col(key).cast("bigint"), F.hash(text)).mapInArrow(spread, _PIECES)
    spans = packed.exchange(pieces, resolve, packed.schema(4), buckets)
    return packed.exchange(spans, unite, "document bigint, text_key int, starts array<bigint>, ends array<bigint>", buckets)


def remove_repeats(docs: DataFrame, length: int = 50, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with the columns ``starts`` and ``ends`` (byte spans that repeat a document with
    a smaller key) and ``kept``, the remaining bytes; existing ones are replaced.

    Spans are judged on the input as it is, overlaps count, and no string crosses texts.
    Texts shorter than ``length``, empty and NULL ones keep all their bytes (none). Rows
    with equal keys don't count as repeats of one another, and a NULL key comes after all others.
    """
    spans = repeated_spans(docs, length, text, key)
    # The text crosses the shuffle of this join compressed.
    marked = packed.squeeze_text(docs.drop("starts", "ends", "kept").withColumns({
        "_document": F.coalesce(F.col(key).cast("bigint"), F.lit(int(_LAST))), "_text_key": F.hash(text)}), text)
    joined = marked.join(spans.withColumnsRenamed({"document": "_document", "text_key": "_text_key"}),
                         ["_document", "_text_key"], "left").drop("_document", "_text_key")
    schema = extended(docs.drop("starts", "ends", "kept").schema, {
        "starts": "array<bigint>", "ends": "array<bigint>", "kept": "binary"})

    def run(batches):
        for batch in batches:
            texts = [packed.restore_text(value) for value in batch.column(text)]
            kept = []
            for data, starts, ends in zip(texts, batch.column("starts").to_pylist(), batch.column("ends").to_pylist()):
                data = data or b""
                edges = [0, *(x for pair in zip(starts or (), ends or ()) for x in pair), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            columns = {name: batch.column(name) for name in schema.names[:-1]}
            columns[text] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(kept, pa.binary())], schema.names)

    return joined.mapInArrow(run, schema)
