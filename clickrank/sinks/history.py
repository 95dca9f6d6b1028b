"""The mart's history: every published ranking, kept for audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank import schemas

#: Identifies a refresh in the folder names below its date, in epoch microseconds.
_REFRESH = "refresh_us"


def append_refreshes(rows: DataFrame, folder: str) -> None:
    """Append published rankings to the history in ``folder``.

    ``rows`` has the columns of `schemas.MART_HISTORY` but for ``refresh_date``; one
    ``updated_at`` is one refresh. Each refresh has a folder of its own below its UTC
    date, and only the folders of the given refreshes are written. So a retried refresh
    replaces its own rows, and those of other refreshes are never touched.
    """
    dated = rows.withColumn("refresh_date", F.to_date("updated_at")).withColumn(_REFRESH, F.unix_micros("updated_at"))
    (dated.select(*[f.name for f in schemas.MART_HISTORY.fields], _REFRESH).repartition(_REFRESH)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("refresh_date", _REFRESH).parquet(folder))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """All refreshes in ``folder``. A filter on ``refresh_date`` reads only those days."""
    return spark.read.schema(schemas.MART_HISTORY).parquet(folder).drop(_REFRESH)
