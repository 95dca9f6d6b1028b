"""JSON encoding of rows for topics and serving views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_json_keep_nulls(struct: Column) -> Column:
    """JSON text of a struct or array, writing NULL fields as JSON null
    (Spark's default drops them) and keeping non-ASCII text as is."""
    return F.to_json(struct, {"ignoreNullFields": "false"})
