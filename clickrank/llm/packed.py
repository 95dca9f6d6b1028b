"""Shuffles of large arrays of numbers in packed form.

Billions of small fixed-width records (hashes, positions) cost more as Spark
rows than as data. A task therefore sorts its records by bucket and sends each
bucket's arrays as one row of compressed binary columns. Spark shuffles those rows, and
the receiving task works on the arrays of its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

#: Records that a task gathers before it sends them.
FLUSH_RECORDS = 2_000_000


def bucket_count(spark: SparkSession) -> int:
    """As many buckets as the session has shuffle partitions."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def schema(columns: int) -> str:
    return ", ".join(["bucket int", *(f"c{k} binary" for k in range(columns))])


def squeezed(values: np.ndarray, level: int = 3) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).data, level) if values.size else b""


def restored(data: pa.Scalar, kind) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data.as_buffer()) if len(data.as_buffer()) else b"", kind)


def joined(parts: Iterable[pa.Scalar], kind) -> np.ndarray:
    """All parts of a column in one array, with only one part at a time unpacked beside it."""
    parts = [part.as_buffer() for part in parts]
    sizes = [zstandard.frame_content_size(part) if len(part) else 0 for part in parts]
    whole = np.empty(sum(sizes), np.uint8)
    end = 0
    for part, size in zip(parts, sizes):
        if size:
            whole[end:end + size] = np.frombuffer(zstandard.decompress(part), np.uint8)
            end += size
    return whole.view(kind)


def squeeze_text(df: DataFrame, text: str) -> DataFrame:
    """``df`` with the text column compressed, for a shuffle of whole texts."""
    schema = StructType([StructField(f.name, BinaryType()) if f.name == text else f for f in df.schema.fields])

    def run(batches):
        for batch in batches:
            texts = [zstandard.compress(x.as_buffer(), 3) if x.is_valid else None for x in batch.column(text)]
            yield batch.set_column(batch.schema.get_field_index(text), text, pa.array(texts, pa.binary()))

    return df.mapInArrow(run, schema)


def restore_text(value: pa.Scalar) -> bytes | None:
    return zstandard.decompress(value.as_buffer()) if value.is_valid else None


def pack(bucket: np.ndarray, columns: list[np.ndarray], rows: np.ndarray | None = None, level: int = 3) -> pa.RecordBatch:
    """One row for each bucket that occurs, holding its part of every column
    (rows of a two-dimensional column stay together); of some ``rows`` only, if given."""
    order = np.argsort(bucket if rows is None else bucket[rows], kind="stable")
    order = order if rows is None else rows[order]
    bucket = bucket[order]
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, int)
    parts = [order[a:b] for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(bucket)])]
    arrays = [pa.array(bucket[starts], pa.int32())]
    arrays += [pa.array([squeezed(column[part], level) for part in parts], pa.binary()) for column in columns]
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *(f"c{k}" for k in range(len(columns)))])


def flushed(records: Iterator[tuple[np.ndarray, list[np.ndarray]]]) -> Iterator[pa.RecordBatch]:
    """Pack records (buckets, columns), joining small pieces into larger rows."""
    held: list[tuple[np.ndarray, list[np.ndarray]]] = []
    count = 0

    def out() -> pa.RecordBatch:
        return pack(np.concatenate([b for b, _ in held]),
                    [np.concatenate(parts) for parts in zip(*(c for _, c in held))])

    for bucket, columns in records:
        if len(bucket):
            held.append((bucket, columns))
            count += len(bucket)
        if count >= FLUSH_RECORDS:
            yield out()
            held, count = [], 0
    if held:
        yield out()


def unpack(batches: Iterator[pa.RecordBatch], types: list) -> list[np.ndarray]:
    """All of a partition's records, column by column."""
    parts: list[list[np.ndarray]] = [[] for _ in types]
    for batch in batches:
        for k, kind in enumerate(types):
            parts[k] += [restored(x, kind) for x in batch.column(k + 1)]
    return [np.concatenate(p) if p else np.zeros(0, kind) for p, kind in zip(parts, types)]


def exchange(packed: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
             result: str, buckets: int | None = None) -> DataFrame:
    """Bring each bucket's rows together and run ``work`` over every partition,
    of which there are as many as ``buckets``."""
    count = buckets or bucket_count(packed.sparkSession)
    return packed.repartition(count, "bucket").mapInArrow(work, result)
