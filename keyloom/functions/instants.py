"""UTC timestamp expressions, independent of the session time zone and daylight saving time.

Timestamps are stored as ``timestamp_ntz`` and interpreted as UTC. Arithmetic uses whole seconds or
hours since the Unix epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds that can be added to a timestamp."""
    return F.expr(f"INTERVAL {count:d} SECOND")


def epoch_seconds(ts: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch seconds, rounding down."""
    days = F.unix_date(ts.cast("date")).cast("bigint")
    return days * DAY + F.hour(ts) * HOUR + F.minute(ts) * MINUTE + F.second(ts)


def from_epoch_seconds(epoch_secs: Column) -> Column:
    """Convert epoch seconds to a UTC ``timestamp_ntz``."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds(1) * epoch_secs


def to_event_time(ts: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp`` for windowing, truncated to the second."""
    return F.timestamp_seconds(epoch_seconds(ts))


def interval_index(ts: Column, length: int) -> Column:
    """Return the index, from the epoch, of the ``length``-second interval containing ``ts``."""
    return F.floor(epoch_seconds(ts) / length)


def format_epoch_seconds(epoch_secs: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return from_epoch_seconds(epoch_secs).cast("string")


def format_window_end(window: Column) -> Column:
    """Format the end of a time window over :func:`to_event_time` as ``yyyy-MM-dd HH:mm:ss``."""
    return format_epoch_seconds(F.unix_seconds(window["end"]))


def epoch_hours(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Return hours since the epoch, or null for an invalid timestamp or a year outside 1-9999."""
    ts = F.try_make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0))
    epoch_secs = (ts - from_epoch_seconds(F.lit(0))).cast("bigint")
    return F.when(year.between(1, 9999), F.floor(epoch_secs / HOUR))


def epoch_hour_parts(epoch_hour: Column) -> list[Column]:
    """Split an epoch hour into ``year``, ``month``, ``day`` and ``hour`` columns."""
    ts = from_epoch_seconds(epoch_hour * HOUR)
    return [
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
    ]
