"""Readers: raw tables, message envelopes, the order export."""

from clickrank.sources.tables import (
    read_table, read_click_events, read_order_lines, read_click_messages,
    read_window_count_log, table_path,
)
from clickrank.sources.messages import (
    unique_positions, decode_clicks, decode_clicks_with_arrival, decode_aggregates,
    decoded_aggregates_with_flags, invalid_click_messages, invalid_aggregate_messages,
)
from clickrank.sources.orders_csv import read_orders_csv

__all__ = [
    "read_table", "read_click_events", "read_order_lines", "read_click_messages",
    "read_window_count_log", "table_path", "unique_positions", "decode_clicks",
    "decode_clicks_with_arrival", "decode_aggregates", "decoded_aggregates_with_flags",
    "invalid_click_messages", "invalid_aggregate_messages", "read_orders_csv",
]
