"""Calendar arithmetic on timezone-naive UTC timestamps.

Built-ins such as `date_trunc` and `date_format` convert through the session time zone and shift timestamps that
fall in a daylight saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MONDAY, SUNDAY = 0, 6
EPOCH = datetime(1970, 1, 1)

_UTC_OFFSET_PATTERN = r"[+-](?:0\d|1[0-7])(?::?[0-5]\d)?"
_ISO_TIMESTAMP_PATTERN = rf"\A\d{{4}}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(Z|{_UTC_OFFSET_PATTERN})?)?\z"


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return the datetime as a `timestamp_ntz` literal in UTC."""
    return F.lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """ISO 8601 text like 2026-04-21T17:00:00Z as a UTC time, null if it is unparsable or impossible."""
    offset = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1)
    local_text = F.left(text, F.length(text) - F.length(offset))
    local_ts = F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), local_text.try_cast("timestamp_ntz")
    )
    return F.when(offset.isin("Z", ""), local_ts).otherwise(
        F.convert_timezone(offset, F.lit("UTC"), local_ts)
    )


def in_period(
    timestamp: Column, start: datetime, end: datetime | None = None
) -> Column:
    """Check whether the timestamp is in [start, end). There is no upper bound if `end` is omitted."""
    at_or_after_start = timestamp >= timestamp_literal(start)
    return (
        at_or_after_start & (timestamp < timestamp_literal(end))
        if end
        else at_or_after_start
    )


def day_of(timestamp: Column) -> Column:
    """Return the date part of the timestamp."""
    return timestamp.cast("date")


def hour_start(timestamp: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return day_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.extract(F.lit("HOUR"), timestamp)
    )


def week_start(timestamp: Column, first_weekday: int = MONDAY) -> Column:
    """Return the date of the most recent `first_weekday` on or before the timestamp."""
    day = day_of(timestamp)
    return F.date_sub(day, F.pmod(F.weekday(day) - first_weekday, F.lit(7)))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def year_month(timestamp: Column) -> Column:
    """Return the timestamp's month as a YYYYMM integer, such as 202604."""
    day = day_of(timestamp)
    return F.year(day) * 100 + F.month(day)


def date_to_year_month(day: date) -> int:
    """Convert a Python date to a YYYYMM integer, matching `year_month`."""
    return day.year * 100 + day.month


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))
