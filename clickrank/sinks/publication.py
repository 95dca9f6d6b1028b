"""Publishing a ranking to several stores as one refresh."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank import schemas
from clickrank.functions.timefmt import as_of_literal, bound_to_timestamp, iso_utc_from_ms
from clickrank.sinks import history, mart, serving
from clickrank.sinks.tables import overwrite_table


class Publisher:
    """Replaces the mart and both serving views, and adds to the mart's history if it has a folder.

    These writes can't be made at once, and a refresh can fail between them. Its
    ranking is therefore stored in ``folder`` first, and every finished write is noted
    there. A refresh that is tried again under the same name takes up the stored ranking and makes
    the missing writes only. So all stores end with the same rows and the same
    ``updated_at``, even if counts or orders have changed since the first try.
    The folder holds the latest refresh only.
    """

    def __init__(self, spark: SparkSession, folder: str, warehouse: str, writer: serving.ServingWriter,
                 table: str = mart.MART_TABLE, history_folder: str | None = None):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.warehouse, self.writer, self.table = warehouse, writer, table
        self.history_folder = history_folder

    def publish(self, refresh: str, rank: Callable[[], DataFrame], order_cols: list[str], as_of=None) -> None:
        """Publish what ``rank`` returns: a ranking with its bounds in epoch ms (``label_start_ms`` and
        ``window_end_ms``) and the columns that order ties. An empty ranking empties the
        mart and deletes both views."""
        if self._noted("ranking") != refresh:
            stamped = rank().withColumn("updated_at", F.lit(as_of_literal(as_of)))
            stamped.write.mode("overwrite").parquet(f"{self.folder}/ranking")
            self._note("ranking", refresh)
        ranked = self.spark.read.parquet(f"{self.folder}/ranking")
        labelled = ranked.withColumns({"window_start": iso_utc_from_ms("label_start_ms"), "window_end": iso_utc_from_ms("window_end_ms")})
        steps = {
            "mart": lambda: overwrite_table(labelled.select(*schemas.MART_COLUMNS), self.table, self.warehouse),
            "hash": lambda: self.writer.replace_hash(serving.product_hash_rows(labelled), serving.HASH_KEY),
            "list": lambda: self.writer.replace_list(serving.ranked_list_rows(labelled, order_cols), serving.LIST_KEY),
        }
        if self.history_folder:
            steps["history"] = lambda: history.append_refreshes(ranked.withColumns({
                "window_start": bound_to_timestamp("label_start_ms"), "window_end": bound_to_timestamp("window_end_ms")}), self.history_folder)
        for step, write in steps.items():
            if self._noted(step) != refresh:
                write()
                self._note(step, refresh)

    def _note(self, step: str, refresh: str) -> None:
        note = self.spark.range(1).select(F.lit(refresh).alias("refresh")).coalesce(1)
        note.write.mode("overwrite").parquet(f"{self.folder}/done-{step}")

    def _noted(self, step: str) -> str | None:
        try:
            note = self.spark.read.schema("refresh string").parquet(f"{self.folder}/done-{step}").first()
        except AnalysisException:  # never done
            return None
        return note and note.refresh
