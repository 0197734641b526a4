"""UTC date arithmetic and timestamp parsing, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofweek,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_TIMESTAMP_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?(?:Z|[+-]\d\d:\d\d)?\z"


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add `duration` to `timestamp` as elapsed time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def floor_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned window of length `duration`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(duration))))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the UTC hour."""
    return floor_timestamp(timestamp, HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return (pmod(unix_seconds(timestamp), lit(86400)) / 3600).cast("int")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert `timestamp` to a `timestamp_ntz` in UTC."""
    epoch = expr("timestamp_ntz'1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format `timestamp` as ISO 8601 in UTC, e.g. 2026-03-13T10:30:00.000000+00:00."""
    # Avoid `date_format`: it uses the session time zone, which can skip an hour at a DST transition.
    seconds = replace(
        to_utc_ntz(floor_timestamp(timestamp, SECOND)).cast("string"),
        lit(" "),
        lit("T"),
    )
    fraction = pmod(unix_micros(timestamp), lit(to_micros(SECOND))).cast("string")
    return concat(seconds, lit("."), lpad(fraction, 6, "0"), lit("+00:00"))


def day_of_week(date: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date) - 1


def is_weekend(date: Column | str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return day_of_week(date).isin(0, 6)


def parse_iso_timestamp(text: str) -> Column:
    """Parse an ISO 8601 timestamp with optional seconds and UTC offset; null for any other input.

    `text` is a column name or SQL expression, and a missing offset means UTC. Spark's cast is both
    too lenient (it accepts a bare year) and too strict (it rejects an offset without seconds), so
    the string is validated and normalized first.
    """
    seconds_suffix = f"if(substr({text}, 17, 1) = ':', '', ':00')"
    zone_suffix = (
        f"if(endswith({text}, 'Z') OR substr({text}, -6, 1) IN ('+', '-'), '', 'Z')"
    )
    normalized = f"concat(substr({text}, 1, 16), {seconds_suffix}, substr({text}, 17), {zone_suffix})"
    return expr(
        f"if({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({normalized} AS timestamp), NULL)"
    )
