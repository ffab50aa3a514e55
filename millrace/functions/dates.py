"""Days and months. Nothing here depends on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    length,
    lit,
    months_between,
    pmod,
    raise_error,
    trunc,
    try_to_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from millrace.functions import ColumnOrName, as_column

DATE_FORMAT = "yyyyMMdd"
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def parse_date(text: ColumnOrName) -> Column:
    """Text such as 20170131 as a date; null for anything else."""
    return when(length(text) == len(DATE_FORMAT), try_to_date(text, DATE_FORMAT))


def parse_date_strict(text: ColumnOrName) -> Column:
    """Like `parse_day`, but text that is no date fails the job. Null stays null."""
    complaint = raise_error(concat(lit("malformed day: "), text))
    return when(as_column(text).isNotNull(), coalesce(parse_date(text), complaint))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Whole-number division towards minus infinity, exact for any bigint."""
    number = as_column(value)
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def to_utc_date(instant: ColumnOrName) -> Column:
    days = floor_div(unix_micros(instant), SECONDS_PER_DAY * MICROS_PER_SECOND)
    return date_from_unix_date(days.cast("int"))


def month_start(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def week_start(day: ColumnOrName) -> Column:
    """The Monday on or before a day."""
    return trunc(day, "week")


def months_apart(later_month: ColumnOrName, earlier_month: ColumnOrName) -> Column:
    return months_between(later_month, earlier_month).cast("bigint")


def iso_weekday(day: ColumnOrName) -> Column:
    """1 for Monday to 7 for Sunday."""
    return weekday(day) + 1


def seconds_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    return unix_seconds(later) - unix_seconds(earlier)
