"""Runs of consecutive words of long texts, a block of words at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Bytes of text that are split into words at once, so that a very long text needs little memory.
BLOCK_BYTES = 1 << 18


def separators(inside: str) -> bytes:
    """A byte table for `word_blocks`: ASCII letters in lower case, and a space for every
    ASCII character that is not in ``inside``. Other bytes of UTF-8 belong to words."""
    kept = set(inside.lower().encode())
    return bytes(low if (low := ord(chr(k).lower())) in kept else 0x20 for k in range(128)) + bytes(range(128, 256))


def raw_texts(column: pa.Array) -> list[bytes]:
    """A text column's rows as UTF-8; NULL counts as an empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def word_blocks(text: bytes, table: bytes, size: int) -> Iterator[list[bytes]]:
    """The words of a text in blocks. Each block repeats the last ``size - 1`` words of the
    one before, so that every run of ``size`` words is whole in exactly one block."""
    text = text.translate(table)
    start, held = 0, []
    while start < len(text):
        end = text.find(b" ", start + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        words = held + text[start:end].split()
        yield words
        held, start = words[max(0, len(words) - size + 1):] if size > 1 else [], end
