"""Study windows, expressed as inclusive date ranges.

Adding months preserves the day of the month, clamping to month end if the target month is too short.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    floor,
    last_day,
    lit,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400


class DateRange(NamedTuple):
    """An inclusive date range from ``first`` to ``last``; empty if either bound is null."""

    first: Column
    last: Column


def lookback_window(visit_start_col: str, months: int) -> DateRange:
    """Return the range of dates ``d`` where ``d <= visit start < d + months``.

    Adding months to ``d`` is not equivalent to subtracting them from the visit date: a year after
    29 February is 28 February, so that date's lookback excludes the leap day. This only affects
    month-end visits, whose window excludes the entire calendar month ``months`` months earlier.
    """
    start = col(visit_start_col)
    shifted_start = add_months(start, -months)
    last_excluded = when(start == last_day(start), last_day(shifted_start)).otherwise(
        shifted_start
    )
    return DateRange(date_add(last_excluded, 1), start)


def pre_visit_window(visit_start_col: str, months: int) -> DateRange:
    """Return the lookback window, excluding the visit start date."""
    return DateRange(
        lookback_window(visit_start_col, months).first, date_sub(visit_start_col, 1)
    )


def follow_up_window(visit_end_col: str, months: int) -> DateRange:
    """Return the range of dates ``d`` where ``visit end + 1 day < d < visit end + months``.

    The day after discharge is excluded because its records still belong to the visit itself.
    """
    return DateRange(
        date_add(visit_end_col, 2), date_sub(add_months(visit_end_col, months), 1)
    )


def year_or_zero(date_col: str) -> Column:
    """Return the calendar year, or 0 if the date is null."""
    return coalesce(year(date_col), lit(0))


def to_utc_date(timestamp_col: str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )
