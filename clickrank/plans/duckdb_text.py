"""Shared pieces of the DuckDB reference SQL that the queries are tested
against. Each query module holds its own reference statement as a constant;
these pieces spell out, in DuckDB's JSON functions, the same decoding rules
the Spark code applies, so the statements stay readable.

Tables are the views ``click_events``, ``click_messages``,
``window_count_log`` and ``order_lines``.
"""

from __future__ import annotations

_INTEGER_TEXT = r"'\s*[+-]?[0-9]+\s*'"


def _field(path: str) -> str:
    return f"json_extract_string(value, '$.{path}')"


def loose_long(field: str) -> str:
    """JSON integer, decimal truncated toward zero, or quoted integer."""
    f = _field(field)
    return (f"(CASE json_type(value, '$.{field}') "
            f"WHEN 'BIGINT' THEN TRY_CAST({f} AS BIGINT) "
            f"WHEN 'UBIGINT' THEN TRY_CAST({f} AS BIGINT) "
            f"WHEN 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({f} AS DOUBLE)) AS BIGINT) "
            f"WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({f}, {_INTEGER_TEXT}) "
            f"THEN TRY_CAST(trim({f}) AS BIGINT) END END)")


def strict_long(field: str) -> str:
    """JSON integer or quoted integer only."""
    f = _field(field)
    return (f"(CASE json_type(value, '$.{field}') "
            f"WHEN 'BIGINT' THEN TRY_CAST({f} AS BIGINT) "
            f"WHEN 'UBIGINT' THEN TRY_CAST({f} AS BIGINT) "
            f"WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({f}, {_INTEGER_TEXT}) "
            f"THEN TRY_CAST(trim({f}) AS BIGINT) END END)")


def text(field: str) -> str:
    return (f"(CASE WHEN json_type(value, '$.{field}') IS NULL "
            f"OR json_type(value, '$.{field}') = 'NULL' THEN NULL ELSE {_field(field)} END)")


IS_OBJECT = ("COALESCE(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, FALSE)")

# Decoded window-count log: every JSON-object message, one row per position.
AGG_OBJECTS = f"""agg_objects AS (
  SELECT DISTINCT "partition", "offset", "timestamp",
    {loose_long('product_id')} AS product_id,
    {loose_long('window_start_ms')} AS window_start_ms,
    COALESCE({loose_long('window_end_ms')}, 0) AS window_end_ms,
    {loose_long('click_count')} AS click_count
  FROM (SELECT * FROM window_count_log WHERE {IS_OBJECT}) o)"""

# Decoded click topic: every JSON-object message, one row per position.
CLICK_OBJECTS = f"""click_objects AS (
  SELECT DISTINCT "partition", "offset", "timestamp",
    {text('event_id')} AS event_id,
    {strict_long('user_id')} AS user_id,
    {strict_long('product_id')} AS product_id,
    {text('category')} AS category,
    {strict_long('event_ts_ms')} AS event_ts_ms,
    TRY_CAST({text('event_ts')} AS TIMESTAMPTZ) AS event_ts
  FROM (SELECT * FROM click_messages WHERE {IS_OBJECT}) o)"""

ORDER_TOTALS = """order_totals AS (
  SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_orders,
         SUM(CAST(quantity AS DOUBLE) * price) AS revenue
  FROM order_lines GROUP BY product_id)"""


def iso(ms: str) -> str:
    """ISO-8601 UTC text of epoch ms, NULL for 0 or NULL."""
    return (f"(CASE WHEN {ms} IS NULL OR {ms} = 0 THEN NULL ELSE "
            f"strftime(make_timestamp(CAST({ms} AS BIGINT) * 1000), '%Y-%m-%dT%H:%M:%S') || "
            f"CASE WHEN ({ms}) % 1000 <> 0 THEN '.' || lpad(CAST(((({ms}) % 1000) + 1000) % 1000 AS VARCHAR), 3, '0') || '000' ELSE '' END "
            f"|| '+00:00' END)")


def floor_to(ms: str, size: int) -> str:
    return f"({ms} - ((({ms}) % {size}) + {size}) % {size})"


SCORE = "(0.7::DOUBLE * click_count + 0.3::DOUBLE * total_orders)"
