"""Date and time arithmetic in UTC, independent of the session time zone."""

import re
from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    date_sub,
    expr,
    isnull,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

# Durations in microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Days are YYYY-MM-DD strings in Python. This matches the partition directory names and, unlike
# `datetime.date`, can represent out-of-range years from faulty clocks.
Day = str

_DATE_AND_MINUTE = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def time_slot(ts: Column | str, width_micros: int) -> Column:
    """Return the index of the fixed-width time bucket containing `ts`, counted from the Unix epoch."""
    return floor_div(unix_micros(ts), width_micros)


def floor_time(ts: Column | str, width_micros: int) -> Column:
    """Round `ts` down to the start of its fixed-width time bucket."""
    return timestamp_micros(time_slot(ts, width_micros) * width_micros)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, rounded down."""
    return floor_div(elapsed_micros(start, end), SECOND)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(ts, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Other strings, including bare dates, yield null."""
    normalized = (
        when(text.rlike(rf"\A{_DATE_AND_MINUTE}{_SECONDS}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"\A{_DATE_AND_MINUTE}{_SECONDS}{_ZONE}\z"), text)
        .when(text.rlike(rf"\A{_DATE_AND_MINUTE}\z"), concat(text, lit(":00Z")))
        .when(
            text.rlike(rf"\A{_DATE_AND_MINUTE}{_ZONE}\z"),
            regexp_replace(text, _DATE_AND_MINUTE, "$0:00"),
        )
    )
    return normalized.try_cast("timestamp_ltz")


def day_literal(day: Day) -> Column:
    """Return `day` as a date literal."""
    return lit(day).cast("date")


def on_days(days: Iterable[Day | None]) -> Column:
    """Build an `event_date` filter for `days` that supports partition pruning. None matches null dates."""
    days = list(days)
    date_literals = ", ".join(f"DATE'{day}'" for day in days if day is not None)
    date_filter = (
        expr(f"event_date IN ({date_literals})") if date_literals else lit(False)
    )
    return date_filter | isnull("event_date") if None in days else date_filter


def lookup_by_day(values_by_day: Mapping[Day | None, int]) -> Column:
    """Look up the row's `event_date` in `values_by_day`, returning null if absent. A None key matches null dates."""
    entries = ", ".join(
        f"DATE'{day}', {value:d}L"
        for day, value in values_by_day.items()
        if day is not None
    )
    lookup = expr(
        f"try_element_at(CAST(map({entries}) AS map<date, bigint>), event_date)"
    )
    return when(isnull("event_date"), values_by_day.get(None)).otherwise(lookup)


def parse_day(day: str | date) -> Day:
    """Validate that `day` is a calendar date in YYYY-MM-DD format and return it as a string."""
    text = str(day)
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        raise ValueError(f"a day is written as YYYY-MM-DD, got {text!r}")
    return date.fromisoformat(text).isoformat()


def shift_day(day: Day, num_days: int) -> Day:
    """Add `num_days` days to `day`."""
    return (date.fromisoformat(day) + timedelta(num_days)).isoformat()


def day_range(first_day: str | date, last_day: str | date) -> list[Day]:
    """Return all days from `first_day` to `last_day`, inclusive."""
    first_day, last_day = parse_day(first_day), parse_day(last_day)
    if first_day > last_day:
        raise ValueError(
            f"the first day {first_day} lies after the last day {last_day}"
        )
    num_days = (date.fromisoformat(last_day) - date.fromisoformat(first_day)).days + 1
    return [shift_day(first_day, offset) for offset in range(num_days)]
