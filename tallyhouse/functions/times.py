"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc`, `timestampdiff` and `unix_micros` first convert these to the session time zone,
which shifts them around DST transitions. These functions give the same result in every time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from `start` to `end`, truncated toward zero."""
    return (_seconds_between(start, end) * 1_000).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (_seconds_between(timestamp_ntz_literal(EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a `timestamp_ntz`."""
    return timestamp_ntz_literal(EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return F.date_sub(day, F.weekday(day))


def _seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18, 6)")
