"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``lit(datetime)``, ``date_trunc``, ``date_format`` and ``timestampdiff`` all convert through a time-zone-aware
timestamp, which shifts times that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    hour,
    lit,
    make_dt_interval,
    substring_index,
)

MICROSECOND = timedelta(microseconds=1)


def timestamp_literal(value: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive datetime."""
    if value is not None and value.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {value}")
    return lit(value and value.isoformat(" ")).cast("timestamp_ntz")


def intervals_between(start: Column, end: Column, interval: timedelta) -> Column:
    """Return the number of whole intervals from ``start`` to ``end``, truncated towards zero."""
    return call_function("div", end - start, lit(interval))


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return intervals_between(start, end, MICROSECOND)


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since 1970-01-01 00:00:00."""
    return micros_between(timestamp_literal(datetime(1970, 1, 1)), timestamp)


def to_calendar_date(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def start_of_next_day(timestamp: Column | str) -> Column:
    """Return 00:00:00 on the following day."""
    return date_add(to_calendar_date(timestamp), 1).cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_calendar_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def format_month(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring_index(to_calendar_date(timestamp).cast("string"), "-", 2)
