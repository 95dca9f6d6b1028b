"""Record layouts of the pipeline, as Spark schemas.

All fields are nullable and all integers are 64-bit: ids and counts are read
from loosely typed producers, so nothing upstream guarantees them.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STRING = T.StringType()
DOUBLE = T.DoubleType()
TIMESTAMP = T.TimestampType()

# A click as it lands in the raw clicks table.
CLICK = T.StructType([
    T.StructField("event_id", STRING),
    T.StructField("user_id", LONG),
    T.StructField("product_id", LONG),
    T.StructField("category", STRING),
    T.StructField("event_ts_ms", LONG),
    T.StructField("event_ts", TIMESTAMP),
])
CLICK_COLUMNS = [f.name for f in CLICK.fields]

# One message of a topic: the payload and its position in the log.
ENVELOPE = T.StructType([
    T.StructField("value", STRING),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", LONG),
    T.StructField("timestamp", TIMESTAMP),
])

# One count per product and window, as the counting jobs emit it.
WINDOW_COUNT = T.StructType([
    T.StructField("product_id", LONG),
    T.StructField("window_start_ms", LONG),
    T.StructField("window_end_ms", LONG),
    T.StructField("click_count", LONG),
])
WINDOW_COUNT_COLUMNS = [f.name for f in WINDOW_COUNT.fields]

# One order line of the order history.
ORDER_LINE = T.StructType([
    T.StructField("order_id", LONG),
    T.StructField("user_id", LONG),
    T.StructField("product_id", LONG),
    T.StructField("quantity", LONG),
    T.StructField("price", DOUBLE),
    T.StructField("order_ts", TIMESTAMP),
])

# The three columns of the order export that the ranking uses.
ORDER_EXPORT = T.StructType([
    T.StructField("product_id", LONG),
    T.StructField("quantity", LONG),
    T.StructField("price", DOUBLE),
])
ORDER_EXPORT_COLUMNS = [f.name for f in ORDER_EXPORT.fields]

# Ranked rows of the newest window, as published to the mart and serving views.
RANKED_COLUMNS = ["product_id", "click_count", "total_orders", "revenue", "score",
                  "window_start", "window_end"]
MART_COLUMNS = RANKED_COLUMNS + ["updated_at"]
MART = T.StructType([
    T.StructField("product_id", LONG),
    T.StructField("click_count", LONG),
    T.StructField("total_orders", LONG),
    T.StructField("revenue", DOUBLE),
    T.StructField("score", DOUBLE),
    T.StructField("window_start", STRING),
    T.StructField("window_end", STRING),
    T.StructField("updated_at", TIMESTAMP),
])

# The mart's past: its rows at every refresh, window bounds as instants.
MART_HISTORY = T.StructType([
    T.StructField("refresh_date", T.DateType()),
    T.StructField("updated_at", TIMESTAMP),
    T.StructField("product_id", LONG),
    T.StructField("window_start", TIMESTAMP),
    T.StructField("window_end", TIMESTAMP),
    T.StructField("click_count", LONG),
    T.StructField("total_orders", LONG),
    T.StructField("revenue", DOUBLE),
    T.StructField("score", DOUBLE),
])

# Ranked rows of the trailing-window models: no window bounds.
TRAILING_COLUMNS = ["product_id", "click_count", "total_orders", "revenue", "score",
                    "updated_at"]

POPULAR_PRODUCTS_COLUMNS = ["product_id", "click_count", "last_click_ts"]
