"""Time conversions between epoch milliseconds, instants and ISO-8601 text.

Everything here is independent of the session time zone: bounds are computed
on epoch milliseconds and ISO text is assembled from the UTC calendar day and
the time of day, so a job renders the same text wherever it runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
# Epoch milliseconds of the first and last instant of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def valid_ms(ms: Column | str, zero_is_null: bool = False) -> Column:
    """Epoch milliseconds within the years 1 to 9999. Other numbers, such as
    a time sent in nanoseconds, name no instant and give NULL; so does 0
    with ``zero_is_null``."""
    c = F.col(ms) if isinstance(ms, str) else ms
    valid = (c >= F.lit(FIRST_MS)) & (c <= F.lit(LAST_MS))
    return F.when(valid & (c != F.lit(0)) if zero_is_null else valid, c)


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a TIMESTAMP instant; NULL and impossible times give NULL."""
    return F.timestamp_millis(valid_ms(ms))


def to_epoch_ms(ts: Column | str) -> Column:
    """A TIMESTAMP instant to epoch milliseconds."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def bound_to_timestamp(ms: Column | str) -> Column:
    """A window bound in epoch ms to an instant, where 0 and NULL mean
    'no bound' and both give NULL."""
    return F.timestamp_millis(valid_ms(ms, zero_is_null=True))


def _pad(c: Column, width: int) -> Column:
    return F.lpad(c.cast("string"), width, "0")


def iso_utc_from_ms(ms: Column | str, zero_is_null: bool = True) -> Column:
    """ISO-8601 text of an epoch-ms instant in UTC, such as
    ``2026-05-31T23:55:00+00:00``; six fraction digits appear only when the
    instant has a fraction (``...:00.123000+00:00``).

    With ``zero_is_null`` (the default for window bounds) 0 gives NULL.
    Impossible times give NULL.
    """
    c = valid_ms(ms, zero_is_null)
    day = F.floor(c / F.lit(MS_PER_DAY)).cast("int")
    tod = F.pmod(c, F.lit(MS_PER_DAY))
    hours = F.floor(tod / F.lit(3_600_000))
    minutes = F.floor(F.pmod(tod, F.lit(3_600_000)) / F.lit(60_000))
    seconds = F.floor(F.pmod(tod, F.lit(60_000)) / F.lit(1000))
    millis = F.pmod(tod, F.lit(1000))
    fraction = F.when(millis != 0, F.concat(F.lit("."), _pad(millis, 3), F.lit("000"))) \
        .otherwise(F.lit(""))
    return F.when(c.isNotNull(), F.concat(
        F.date_from_unix_date(day).cast("string"), F.lit("T"),
        _pad(hours, 2), F.lit(":"), _pad(minutes, 2), F.lit(":"), _pad(seconds, 2),
        fraction, F.lit("+00:00")))


def bucket_start_ms(ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_ms`` holding ``ms``; floors
    toward minus infinity, so instants before 1970 land in the right bucket."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return c - F.pmod(c, F.lit(size_ms))


def as_of_literal(as_of: dt.datetime | str | None) -> dt.datetime:
    """Resolve a job's reference instant once, so every row and every sink
    of one run sees the same value. ``None`` means now; naive datetimes and
    text without an offset are read as UTC."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def as_of_ms(as_of: dt.datetime) -> int:
    """Epoch milliseconds of an aware datetime, rounded up to a whole ms so
    an inclusive lower bound never admits an earlier millisecond."""
    micros = (as_of - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return -((-micros) // 1000)
