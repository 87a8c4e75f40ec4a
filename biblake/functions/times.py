"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, make_dt_interval, to_date

from biblake.functions.text import first_match

MICROS_PER_SECOND = 1_000_000


def api_time(text: Column | str) -> Column:
    """Parse a timestamp like ``2025-03-01T09:30:00Z``; null if invalid or in another format."""
    return first_match(text, r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?=Z\z)").try_cast(
        "timestamp_ntz"
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since the Unix epoch as an exact decimal."""
    return (timestamp - expr("timestamp_ntz '1970-01-01 00:00:00'")).cast(
        "decimal(19, 6)"
    )


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return (epoch_seconds(timestamp) * MICROS_PER_SECOND).cast("bigint")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = to_date(timestamp).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))
