"""Helpers for timestamps, time zone conversion and reporting periods.

None of these expressions depends on the session's time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    call_function,
    expr,
    from_utc_timestamp,
    inline,
    lit,
    pmod,
    struct,
    timestamp_diff,
    timestamp_micros,
    to_date,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
)

from adtally.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
TIME_GRAINS = ("day", "week", "month", "all")


def ensure_timezone_aware(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating a naive value as UTC rather than system local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def local_time(timestamp: ColumnOrName, zone: str) -> Column:
    """Convert a timestamp to local time in ``zone``, as ``timestamp_ntz``."""
    # Add an offset to the epoch, since a cast to timestamp_ntz would apply the session time zone.
    micros = unix_micros(from_utc_timestamp(timestamp, zone))
    return (
        expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL '0.000001' SECOND") * micros
    )


def local_date(timestamp: ColumnOrName, zone: str) -> Column:
    """Return the timestamp's calendar date in ``zone``."""
    return to_date(local_time(timestamp, zone))


def local_to_instant(local_ts: Column, zone: str) -> Column:
    """Convert a ``timestamp_ntz``, or the start of a date, from ``zone`` to a UTC timestamp."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    micros = timestamp_diff("MICROSECOND", epoch, local_ts.cast("timestamp_ntz"))
    return to_utc_timestamp(timestamp_micros(micros), zone)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated towards zero."""
    micros = unix_micros(end) - unix_micros(start)
    return call_function("div", micros, lit(MICROS_PER_SECOND))


def period_start(date_col: ColumnOrName, grain: str) -> Column:
    """Truncate a date to the given grain. Weeks start on Monday; 'all' returns null."""
    if grain not in TIME_GRAINS:
        raise ValueError(f"unknown time grain {grain!r}; choose from {TIME_GRAINS}")
    if grain == "all":
        return lit(None).cast("date")
    return as_column(date_col) if grain == "day" else trunc(date_col, grain)


def explode_periods(date_col: ColumnOrName, grains: tuple[str, ...]) -> Column:
    """Explode a date into one row per grain, with columns ``time_grain`` and ``period_start``."""
    periods = [
        struct(
            lit(grain).alias("time_grain"),
            period_start(date_col, grain).alias("period_start"),
        )
        for grain in grains
    ]
    return inline(array(*periods))


def calendar_window(
    partition_cols: list[str], date_col: str, start: int, end: int
) -> WindowSpec:
    """Return a range window from ``start`` to ``end`` calendar days relative to the current row."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(unix_date(date_col))
        .rangeBetween(start, end)
    )
