"""Numpy views of Arrow text columns, and hashes of the words and substrings in them.

Tasks work on the UTF-8 bytes of many texts laid end to end. A prefix
polynomial hash (modulo 2^64) gives the hash of any substring in constant
time, so equal substrings can be found without comparing their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that a task's numpy steps take at once; a longer text is taken alone.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.RandomState(20).randint(1, 1 << 62, 256).astype(np.uint64)
_powers = np.ones((2, 1), np.uint64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column's rows laid end to end, and the rows' bounds
    (one more than there are rows). NULL counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(bounds: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``limit`` bytes together, or one row."""
    start, rows = 0, len(bounds) - 1
    while start < rows:
        end = int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        end = min(max(end, start + 1), rows)
        yield start, end
        start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one, so that sums and orders of them are random."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _powers_to(count: int) -> np.ndarray:
    """The first powers of the hash's base and of its inverse."""
    global _powers
    if _powers.shape[1] < count:
        steps = np.ones((2, max(count, 2 * SLICE_BYTES)), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _BASE_INVERSE
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


class PrefixHashes:
    """Hashes of all prefixes of a byte array, from which any substring's follows."""

    def __init__(self, data: np.ndarray):
        grow, self._shrink = _powers_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * grow[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the substrings ``[start, end)``; equal strings have equal hashes."""
        return (self._sums[ends] - self._sums[starts]) * self._shrink[starts]


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every white-space separated word, ASCII letters in lower
    case, and for each row the number of words before it (one entry more)."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    edge = bounds[:-1][filled]
    first[edge] = inside[edge]
    edge = bounds[1:][filled] - 1
    last[edge] = inside[edge]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashed = mix(PrefixHashes(_LOWER[data]).of(starts, ends) + (ends - starts).astype(np.uint64))
    return hashed, np.searchsorted(starts, bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Each row's set of distinct ``size``-word shingles as sorted hashes. A row
    with fewer words has its whole word sequence as its one shingle; a row
    without words has none."""
    hashed, before = words(data, bounds)
    rolled = np.zeros(max(0, len(hashed) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * _BASE + hashed[k:k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for start, end in zip(before[:-1].tolist(), before[1:].tolist()):
        if end - start >= size:
            sets.append(np.unique(rolled[start:end - size + 1]))
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for k in range(start, end):
                whole = whole * _BASE + hashed[k:k + 1]
            sets.append(mix(whole))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
