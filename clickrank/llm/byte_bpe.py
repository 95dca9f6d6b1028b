"""Byte-level BPE: encoding texts to token ids, and ids back to bytes.

A text is cut by the tokenizer's split pattern. Pieces of words not met before
are encoded together: pieces of similar length form the rows of a padded matrix of
token ids. In every round each row merges its leftmost pair of lowest rank,
found in a hash table of pairs, and closes the gap. Rows without a pair are
done. The vocabulary is a rank file (``base64-token rank`` on each line).
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.corpus import extended
from clickrank.llm.textbytes import slices, text_buffer

#: The split pattern that the rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of the words whose ids a task remembers before it starts anew, counting 200 for each word's objects.
REMEMBERED_BYTES = 60_000_000
#: Longer pieces, rare in any text, are merged one at a time with a heap: a
#: matrix takes time in proportion to the square of a piece's length.
LONGEST_ROW = 512
_NONE = np.int32(2**31 - 1)
_DOUBLE_SPACE = re.compile(r"\s\s")


class PairRanks:
    """Hash table from pairs of token ids to the id that they merge to."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(np.ceil(np.log2(4 * len(left) + 1))))
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, _NONE, np.int32)
        keys = left.astype(np.int64) << 32 | right
        slot, waiting = self._slots(keys), np.arange(len(keys))
        while len(waiting):
            free = waiting[self.keys[slot[waiting]] < 0]
            _, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            self.keys[slot[placed]], self.values[slot[placed]] = keys[placed], merged[placed]
            waiting = np.setdiff1d(waiting, placed, assume_unique=True)
            slot[waiting] = (slot[waiting] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids that the pairs merge to; a very large number where they don't."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slot = self._slots(keys)
        found = np.where(self.keys[slot] == keys, self.values[slot], _NONE)
        other = np.nonzero((self.keys[slot] != keys) & (self.keys[slot] >= 0) & (left >= 0) & (right >= 0))
        keys, slot = keys[other], slot[other]
        while len(slot):
            slot = (slot + 1) & (len(self.keys) - 1)
            hit = self.keys[slot] == keys
            found[tuple(x[hit] for x in other)] = self.values[slot[hit]]
            more = ~hit & (self.keys[slot] >= 0)
            other, keys, slot = tuple(x[more] for x in other), keys[more], slot[more]
        return found


class BytePairEncoder:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairEncoder:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)

    def __getstate__(self):
        return {"ranks": self.ranks, "pattern": self.pattern, "_known": {}, "_known_bytes": 0}

    @cached_property
    def _split(self):
        return regex.compile(self.pattern)

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)

    @cached_property
    def _pairs(self) -> PairRanks:
        halves = [(self.ranks[t[:k]], self.ranks[t[k:]], rank) for t, rank in self.ranks.items()
                  for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        return PairRanks(*np.array(halves, np.int32).reshape(-1, 3).T)

    @cached_property
    def _tokens(self) -> list[bytes]:
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return tokens

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The token ids of each text. Special tokens are ordinary text.

        Where single spaces part the words, no piece of the split pattern spans
        two of them, so words are looked up whole among those met before.
        """
        # Each text is a first part, taken as it is, and the words that follow a space.
        cut = [[text] if _DOUBLE_SPACE.search(text) else text.split(" ") for text in texts]
        first, rest = [words[0] for words in cut], [words[1:] for words in cut]
        if self._known_bytes > REMEMBERED_BYTES:
            self._known.clear()
            self._known_bytes = 0
        known = self._known
        missing = list(set(chain.from_iterable(rest)).difference(known))
        pieces = [self._split.findall(" " + word) for word in missing]
        opening = [self._split.findall(part) for part in first]
        distinct = list(set(chain(chain.from_iterable(pieces), chain.from_iterable(opening))))
        ids = dict(zip(distinct, self._encode_pieces([p.encode() for p in distinct]))).__getitem__
        known.update((word, b"".join(map(ids, p))) for word, p in zip(missing, pieces))
        self._known_bytes += sum(200 + 5 * len(word) for word in missing)
        return [np.frombuffer(b"".join(chain(map(ids, start), map(known.__getitem__, words))), np.int32)
                for start, words in zip(opening, rest)]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, as the bytes of 32-bit numbers."""
        done = [b""] * len(pieces)
        by_length: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            if piece in self.ranks:
                done[k] = np.int32(self.ranks[piece]).tobytes()
            elif len(piece) > LONGEST_ROW:
                done[k] = np.array(self._merge_long(piece), np.int32).tobytes()
            else:
                by_length.setdefault(len(piece).bit_length(), []).append(k)
        for rows in by_length.values():
            step = max(1, 1_000_000 // max(len(pieces[k]) for k in rows))
            for start in range(0, len(rows), step):
                part = rows[start:start + step]
                for k, ids in zip(part, self._merge_rows([pieces[k] for k in part])):
                    done[k] = ids
        return done

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        lengths = np.array([len(p) for p in pieces])
        # Two columns more than the longest piece, so that every pair has neighbours.
        matrix = np.full((len(pieces), int(lengths.max()) + 2), -1, np.int32)
        matrix[:, 1:-1][np.arange(matrix.shape[1] - 2) < lengths[:, None]] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        merged = self._pairs.find(matrix[:, :-1], matrix[:, 1:])
        done = [b""] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            line = np.arange(len(rows))
            at = merged.argmin(axis=1)
            lowest = merged[line, at]
            ended = lowest == _NONE
            if ended.any():
                for k, ids, length in zip(rows[ended].tolist(), matrix[ended], lengths[ended].tolist()):
                    done[k] = ids[1:1 + length].tobytes()
                going = ~ended
                rows, at, lowest, lengths, matrix, merged = (x[going] for x in (rows, at, lowest, lengths, matrix, merged))
                line = np.arange(len(rows))
                if not len(rows):
                    break
            # Close the gap behind each merged pair; only the pairs beside it change.
            lengths = lengths - 1
            column = np.arange(int(lengths.max()) + 2)
            matrix[line, at] = lowest
            matrix = np.take_along_axis(matrix, column + (column > at[:, None]), axis=1)
            merged = np.take_along_axis(merged, column[:-1] + (column[:-1] > at[:, None]), axis=1)
            merged[line, at] = self._pairs.find(matrix[line, at], matrix[line, at + 1])
            merged[line, at - 1] = self._pairs.find(matrix[line, at - 1], matrix[line, at])
        return done

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one piece pair by pair: lowest rank first, then leftmost."""
        bounds = list(range(len(piece) + 1))  # start of the part that follows the part at each start
        following = [*range(1, len(piece) + 1), len(piece)]
        before = [-1, *range(len(piece))]

        def pair(start: int) -> tuple[int, int, int] | None:
            middle = following[start]
            if middle < len(piece) and (rank := self.ranks.get(piece[start:following[middle]])) is not None:
                return rank, start, following[middle]
            return None

        heap = [p for start in bounds[:-1] if (p := pair(start))]
        heapq.heapify(heap)
        gone = bytearray(len(piece) + 1)
        while heap:
            rank, start, end = heapq.heappop(heap)
            if gone[start] or pair(start) != (rank, start, end):
                continue
            gone[following[start]] = 1
            following[start] = end
            before[end] = start
            for other in (before[start], start):
                if other >= 0 and (p := pair(other)):
                    heapq.heappush(heap, p)
        return [self.ranks[piece[k:following[k]]] for k in range(len(piece)) if not gone[k]]


def encode_documents(docs: DataFrame, encoder: BytePairEncoder, text: str = "text", ids: str = "token_ids",
                     checked: str | None = None) -> DataFrame:
    """``docs`` with the token ids of every whole text in the array column
    ``ids`` (replaced if it exists). NULL and empty texts have no tokens.

    With ``checked``, a column of that name tells whether the ids decode to the text."""
    schema = extended(docs.schema, {ids: "array<int>"} | ({checked: "boolean"} if checked else {}))
    kept = [name for name in schema.names if name not in (ids, checked)]
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def run(batches):
        for batch in batches:
            _, bounds = text_buffer(batch.column(text))
            for start, end in slices(bounds):
                part = batch.slice(start, end - start)
                texts = [x or "" for x in part.column(text).to_pylist()]
                encoded = shared.value.encode(texts)
                offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
                values = np.concatenate(encoded)
                columns = [*(part.column(name) for name in kept), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))]
                if checked:
                    columns.append(pa.array([shared.value.decode(x.tolist()) == y.encode() for x, y in zip(encoded, texts)], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(run, schema)


def decode_documents(docs: DataFrame, encoder: BytePairEncoder, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids stand for in the binary column
    ``decoded`` (replaced if it exists). A NULL array gives no bytes."""
    schema = extended(docs.schema, {decoded: "binary"})
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def run(batches):
        for batch in batches:
            texts = [shared.value.decode(x.values.to_numpy().tolist() if x.is_valid else ()) for x in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in schema.names[:-1]),
                                              pa.array(texts, pa.binary())], schema.names)

    return docs.mapInArrow(run, schema)


def ids_digest(ids: str = "token_ids"):
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), ",").cast("binary"), 256)
