"""Reading the corpus tables, and what several operators need of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.session import fresh_path

#: Rows of an Arrow batch between Spark and Python tasks. Texts are long, so
#: batches hold fewer rows than Spark's default.
BATCH_ROWS = 512


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the corpus. Arrow batches are kept small from here on."""
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """The fold, 0 to ``folds - 1``, of a row by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it from there:
    it is computed once, and outlives the executors that computed it."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def extended(schema, extra: dict[str, str]):
    """``schema`` without the columns named in ``extra``, followed by those as
    nullable columns of the given types."""
    from pyspark.sql.types import StructField, StructType, _parse_datatype_string

    kept = [field for field in schema.fields if field.name not in extra]
    return StructType(kept + [StructField(name, _parse_datatype_string(kind)) for name, kind in extra.items()])


def labelled_sample(rows: DataFrame, label: str, each: int, key: str = "doc_id", labels: int = 200) -> DataFrame:
    """About ``each`` rows, and never more than twice as many, for every one
    of the ``labels`` most frequent non-NULL values of ``label``.

    The rows whose keys have the lowest hashes are drawn, so the same rows
    are drawn however the input is partitioned. For fitting a model in memory.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().orderBy(F.desc("count"), label).limit(labels).collect()
    if not counts:
        return rows.limit(0)
    share = F.create_map(*(F.lit(x) for r in counts for x in (r[0], min(1.0, each / r[1]))))
    drawn = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) / 1_000_000.0
    return rows.where(drawn < F.element_at(share, F.col(label))).limit(2 * each * len(counts))
