"""Decoding topic envelopes into typed rows, and quarantining what fails.

An envelope is ``(value, partition, offset, timestamp)``; ``(partition,
offset)`` is a message's position, and a topic never hands out one position
twice, so decoders keep every row. A log copied into storage twice would
repeat positions with identical content; ``dedupe=True`` then keeps one row
per position, at the cost of a shuffle.

Both decoders parse the text once into a VARIANT and work on built-in
expressions only, which keeps them inside whole-stage code generation and
usable on streaming envelopes too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.functions.jsonfields import (
    is_json_object, loose_long_field, parse_once, strict_long_field,
    text_field,
)


def unique_positions(rows: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)`` of rows derived from a log.

    A repeated position is a copy of one message, so its decoded rows are
    identical and ``distinct`` removes them with a hash aggregate (combined
    map-side) over the decoded columns rather than the raw text. On a stream
    it is skipped: a broker never hands out one position twice.
    """
    if rows.isStreaming:
        return rows
    return rows.distinct()


# A date, a time of day and an offset from UTC.
_ISO_INSTANT = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.]\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)\s*$"


def _instant(text):
    """ISO-8601 text as an instant; text without a time or an offset names none."""
    with_seconds = F.regexp_replace(text, r"^(\s*\S{10}[T ]\d{2}:\d{2})(?=\s*[Z+-])", "$1:00")
    return F.when(F.regexp_like(text, F.lit(_ISO_INSTANT)),
                  F.coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp")))


def _click_columns(v):
    return [
        text_field(v, "event_id").alias("event_id"),
        strict_long_field(v, "user_id").alias("user_id"),
        strict_long_field(v, "product_id").alias("product_id"),
        text_field(v, "category").alias("category"),
        strict_long_field(v, "event_ts_ms").alias("event_ts_ms"),
        _instant(text_field(v, "event_ts")).alias("event_ts"),
    ]


def decode_clicks_with_arrival(envelopes: DataFrame, dedupe: bool = False) -> DataFrame:
    """Click messages that are JSON objects, as typed clicks with their
    position and arrival time.

    Fields are read by name; extra fields are ignored. ``event_id`` and
    ``category`` are kept exactly as sent. Ids and ``event_ts_ms`` take a JSON
    integer or a quoted integer, anything else gives NULL. ``event_ts`` is the
    instant of its ISO-8601 text, NULL when absent or unparseable. Resent
    messages (same text, later offset) give one row each. With ``dedupe`` a
    position held twice by a log stored twice gives one row; the copies are
    removed after decoding, on the typed columns.
    """
    parsed = parse_once(envelopes, "value", ["partition", "offset", "timestamp"])
    decoded = (parsed.where(is_json_object(F.col("v"), F.col("v_object")))
               .select("partition", "offset", "timestamp", *_click_columns(F.col("v"))))
    return unique_positions(decoded) if dedupe else decoded


def decode_clicks(envelopes: DataFrame, dedupe: bool = False) -> DataFrame:
    """Typed clicks with their position: ``partition, offset`` and the six
    click columns. See :func:`decode_clicks_with_arrival`."""
    return decode_clicks_with_arrival(envelopes, dedupe).drop("timestamp")


def decoded_aggregates_with_flags(envelopes: DataFrame) -> DataFrame:
    """Every envelope of the window-count log with its decoded fields.

    ``is_object`` tells whether the text is a JSON object; only such rows
    count anywhere downstream. Numbers are read from JSON integers, decimals
    truncated toward zero, or quoted integers; anything else is NULL. A
    missing or NULL ``window_end_ms`` reads as 0. Positions are not
    de-duplicated here: callers that count rows do so on the narrow result.
    """
    parsed = parse_once(envelopes, "value", ["partition", "offset", "timestamp", "value"])
    v = F.col("v")
    return parsed.select(
        "partition", "offset", "timestamp", "value",
        is_json_object(v, F.col("v_object")).alias("is_object"),
        loose_long_field(v, "product_id").alias("product_id"),
        loose_long_field(v, "window_start_ms").alias("window_start_ms"),
        F.coalesce(loose_long_field(v, "window_end_ms"), F.lit(0).cast("bigint"))
        .alias("window_end_ms"),
        loose_long_field(v, "click_count").alias("click_count"),
    )


def decode_aggregates(envelopes: DataFrame, keep_arrival: bool = False,
                      dedupe: bool = False) -> DataFrame:
    """Window-count messages that are JSON objects, as typed rows with their
    position: ``partition, offset, product_id, window_start_ms,
    window_end_ms, click_count``. Other JSON is skipped; repeated messages
    give one row each.

    ``dedupe`` keeps one row per position, for a log stored twice.
    Last-write-wins, first-position and maximum aggregates give the same
    answer either way.
    """
    cols = ["partition", "offset", "product_id", "window_start_ms", "window_end_ms",
            "click_count"]
    if keep_arrival:
        cols.append("timestamp")
    decoded = decoded_aggregates_with_flags(envelopes).where("is_object").select(*cols)
    return unique_positions(decoded) if dedupe else decoded


def invalid_click_messages(envelopes: DataFrame, dedupe: bool = False) -> DataFrame:
    """The click-topic quarantine: messages that are not JSON objects.

    ``reason`` is ``null`` for a NULL value, ``invalid_json`` for text that
    does not parse and ``not_object`` for any other JSON (array, number,
    string, null). Objects never appear, however incomplete.
    """
    parsed = parse_once(envelopes, "value", ["partition", "offset", "timestamp", "value"])
    reason = (F.when(F.col("value").isNull(), F.lit("null"))
              .when(F.col("v").isNull(), F.lit("invalid_json"))
              .when(~is_json_object(F.col("v"), F.col("v_object")), F.lit("not_object")))
    bad = (parsed.select("partition", "offset", "timestamp", "value", reason.alias("reason"))
           .where(F.col("reason").isNotNull()))
    return unique_positions(bad) if dedupe else bad


def invalid_aggregate_messages(envelopes: DataFrame, dedupe: bool = False) -> DataFrame:
    """Window-count messages the ranking never uses, with the reason:
    ``not_object`` (not a JSON object, including NULL and unparseable text)
    or ``incomplete`` (an object without a usable product_id or click_count).
    """
    rows = decoded_aggregates_with_flags(envelopes)
    reason = (F.when(~F.col("is_object"), F.lit("not_object"))
              .when(F.col("product_id").isNull() | F.col("click_count").isNull(),
                    F.lit("incomplete")))
    bad = (rows.select("partition", "offset", "value", reason.alias("reason"))
           .where(F.col("reason").isNotNull()))
    return unique_positions(bad) if dedupe else bad
