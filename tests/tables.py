"""Small tables built by the tests, written in the layout the jobs read."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

T = 1_710_000_000_000  # 2024-03-09T16:00:00Z in epoch ms
A = T  # window a = [T, T+300000)
B = T + 300_000  # window b = [T+300000, T+600000)

CLICK = pa.schema([("event_id", pa.string()), ("user_id", pa.int64()),
                   ("product_id", pa.int64()), ("category", pa.string()),
                   ("event_ts_ms", pa.int64()), ("event_ts", pa.timestamp("us", tz="UTC"))])
ENVELOPE = pa.schema([("value", pa.string()), ("partition", pa.int32()),
                      ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])
ORDERS = pa.schema([("order_id", pa.int64()), ("user_id", pa.int64()), ("product_id", pa.int64()),
                    ("quantity", pa.int64()), ("price", pa.float64()),
                    ("order_ts", pa.timestamp("us", tz="UTC"))])


def instant(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def write(folder: Path, name: str, rows: list[dict], schema: pa.Schema) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
    pq.write_table(pa.table(cols, schema=schema), folder / f"{name}.parquet")


def clicks(folder: Path, items: list[tuple]) -> None:
    """Click rows from (product_id, event ms) pairs."""
    rows = [{"event_id": f"e{i}", "user_id": 1, "product_id": p,
             "category": None if p is None else f"cat_{p % 5}", "event_ts_ms": ms,
             "event_ts": instant(ms)} for i, (p, ms) in enumerate(items)]
    write(folder, "click_events", rows, CLICK)


def orders(folder: Path, items: list[tuple]) -> None:
    """Order lines from (product_id, quantity, price) triples."""
    rows = [{"order_id": i, "user_id": 1, "product_id": p, "quantity": q, "price": pr,
             "order_ts": instant(T)} for i, (p, q, pr) in enumerate(items)]
    write(folder, "order_lines", rows, ORDERS)


def log(folder: Path, values: list, name: str = "window_count_log", partition: int = 0,
        arrivals: list[int] | None = None) -> None:
    """A topic from message texts (dicts are encoded as JSON), one partition,
    offsets from 0, arrivals one second apart unless given."""
    rows = []
    for i, v in enumerate(values):
        text = json.dumps(v) if isinstance(v, (dict, list)) else v
        ms = arrivals[i] if arrivals else T + 600_000 + i * 1000
        rows.append({"value": text, "partition": partition, "offset": i, "timestamp": instant(ms)})
    write(folder, name, rows, ENVELOPE)


def count_msg(product, window_start, count=None, **extra) -> dict:
    m = {"product_id": product, "window_start_ms": window_start,
         "window_end_ms": window_start + 300_000}
    if count is not None:
        m["click_count"] = count
    m.update(extra)
    return m
