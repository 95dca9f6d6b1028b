"""Comparing a Spark result with a DuckDB reference statement, as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["click_events", "click_messages", "window_count_log", "order_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{v:.9g}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def canon_rows(rows) -> list[tuple]:
    out = [tuple(_canon(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def reference_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when the Spark result equals the reference as a multiset of rows
    (columns matched by name), else a short description of the difference."""
    cols, ref = reference_rows(tables_dir, sql)
    got_df = spark_df.select(*cols)
    got = canon_rows(got_df.collect())
    want = canon_rows(ref)
    if got == want:
        return None
    from collections import Counter
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return f"rows spark={len(got)} ref={len(want)}; extra={extra}; missing={missing}"
