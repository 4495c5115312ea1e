"""Date and time expressions that are independent of the session time zone.

Spark's ``to_date`` and ``hour`` interpret timestamps in the session time zone. These functions use
epoch seconds instead, so a job produces the same result on every cluster.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_TIMESTAMP_PATTERN = _ISO_DATE_PATTERN + r"T\d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}:\d{2})"


def _wall_clock_seconds(timestamp: str, time_zone: str) -> str:
    return f"unix_seconds(from_utc_timestamp({timestamp}, '{time_zone}'))"


def _date_from_epoch_seconds(seconds: str) -> Column:
    return expr(f"date_from_unix_date(int(floor({seconds} / {SECONDS_PER_DAY})))")


def local_date(timestamp: str, time_zone: str) -> Column:
    """Return the date of the timestamp in the given time zone."""
    return _date_from_epoch_seconds(_wall_clock_seconds(timestamp, time_zone))


def local_hour(timestamp: str, time_zone: str) -> Column:
    """Return the hour (0 to 23) of the timestamp in the given time zone."""
    return expr(
        f"int(pmod({_wall_clock_seconds(timestamp, time_zone)}, {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR})"
    )


def local_midnight(day: datetime.date, time_zone: str) -> Column:
    """Return the start of the day in the given time zone, as a constant that allows predicate pushdown."""
    return expr(
        f"make_timestamp_ltz({day.year}, {day.month}, {day.day}, 0, 0, 0, '{time_zone}')"
    )


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of the timestamp."""
    return _date_from_epoch_seconds(f"unix_seconds({timestamp})")


def periods_since_epoch(timestamp: str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return expr(f"floor(unix_seconds({timestamp}) / {period_seconds})")


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return expr(
        f"timestamp_seconds(floor(unix_seconds({timestamp}) / {SECONDS_PER_HOUR}) * {SECONDS_PER_HOUR})"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the time elapsed from ``start`` to ``end``, rounded down to whole seconds."""
    return expr(
        f"unix_seconds(timestamp_micros(unix_micros({end}) - unix_micros({start})))"
    )


def is_within_seconds(start: str, end: str, max_seconds: int) -> Column:
    """Check whether ``end`` is at most ``max_seconds`` after ``start``, with microsecond precision."""
    return expr(
        f"unix_micros({end}) - unix_micros({start}) <= {max_seconds * 1_000_000}L"
    )


def parse_timestamp(text: str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or a UTC offset. Return null for invalid input."""
    return expr(
        rf"if({text} RLIKE r'^{_ISO_TIMESTAMP_PATTERN}\z', try_cast({text} AS timestamp_ltz), NULL)"
    )


def parse_date(text: str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format. Return null for other formats or invalid dates."""
    return expr(
        rf"if({text} RLIKE r'^{_ISO_DATE_PATTERN}\z', try_cast({text} AS date), NULL)"
    )


def parse_file_date(file_name: str) -> Column:
    """Parse the ``DD-MM-YYYY`` prefix of a file name. These names do not sort chronologically."""
    day, month, year = (
        f"substr({file_name}, {start}, {width})"
        for start, width in ((1, 2), (4, 2), (7, 4))
    )
    return expr(f"try_cast(concat_ws('-', {year}, {month}, {day}) AS date)")


def daily_file_name(date: str) -> Column:
    """Return the daily file name for a date, formatted as ``DD-MM-YYYY.csv``."""
    return expr(f"array_join(reverse(split(string({date}), '-')), '-') || '.csv'")
