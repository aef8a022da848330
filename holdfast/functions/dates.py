"""Calendar arithmetic on wall-clock times, independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_format,
    date_from_unix_date,
    date_part,
    date_sub,
    lit,
    shiftright,
    trunc,
    unix_date,
    year,
)

DateLike = date | str
_EPOCH = date(1970, 1, 1)


def as_date(value: DateLike, arg_name: str = "date") -> date:
    """Convert a date, datetime or ISO string argument to a date."""
    try:
        return datetime.fromisoformat(str(value).strip()).date()
    except ValueError:
        raise ValueError(
            f"Invalid {arg_name}: {value!r}; expected yyyy-MM-dd"
        ) from None


def month_number_of(day: date) -> int:
    """Return the number of months since January 1970."""
    return (day.year - _EPOCH.year) * 12 + day.month - 1


def end_of_month(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def month_number(date_col: Column) -> Column:
    """Return the number of months since January 1970, so month ranges can be expressed as integer ranges."""
    return (year(date_col) - _EPOCH.year) * 12 + F.month(date_col) - 1


def month_end(month: Column) -> Column:
    """Return the last day of the month with the given ``month_number``."""
    return date_sub(add_months(lit(_EPOCH), month + 1), 1)


def month_start(moment: Column) -> Column:
    return trunc(moment.cast("date"), "month")


def year_month(date_col: Column) -> Column:
    return date_format(date_col, "yyyy-MM")


def whole_days(earlier: Column, later: Column) -> Column:
    """Count the complete 24-hour periods between two timestamps. Dates are treated as midnight."""
    return date_part(
        lit("DAY"), later.cast("timestamp_ntz") - earlier.cast("timestamp_ntz")
    ).cast("long")


def interval_since_epoch(moment: Column) -> Column:
    """Convert a timestamp to an interval since the Unix epoch, which can be subtracted without calendar logic."""
    return moment.cast("timestamp_ntz") - lit(_EPOCH).cast("timestamp_ntz")


def tick(moment: Column) -> Column:
    """Encode a timestamp as an integer tick that preserves its ordering relative to midnight boundaries.

    Each day has two ticks: an even one for exactly midnight and the next odd one for the rest of the day. Snapshots
    and window boundaries fall at midnight, so timestamps with the same tick always belong to the same windows.
    """
    date_col = moment.cast("date")
    return midnight_tick(date_col) + (moment > date_col.cast("timestamp_ntz")).cast(
        "int"
    )


def midnight_tick(date_col: Column) -> Column:
    return unix_date(date_col) * 2


def next_midnight(ticks: Column) -> Column:
    """Return the date of the first midnight at or after a tick."""
    return date_from_unix_date(shiftright(ticks + 1, 1))


def first_seen_on(moment: Column) -> Column:
    """Return the first snapshot date that includes a timestamp.

    Snapshots are taken at 00:00, so any later time of day first appears in the next day's snapshot.
    """
    return next_midnight(tick(moment))
