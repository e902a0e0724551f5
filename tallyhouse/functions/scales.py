"""Chart axis limits, breaks and labels."""

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.names import ColumnLike, column


def censor(value: ColumnLike, low: Any, high: Any) -> Column:
    """Set values outside the inclusive axis limits to null instead of clamping them."""
    value = column(value)
    return F.when(value.between(low, high), value)


def get_month_breaks(start: date, end: date, step: int) -> list[date]:
    """Return the first day of every ``step``-th month, from the month of ``start`` to ``end``."""
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month, step)
    return [date(month // 12, month % 12 + 1, 1) for month in months]


def floor_to_break(value: ColumnLike, breaks: Sequence[Any]) -> Column:
    """Return the largest break less than or equal to the value, or null if there is none."""
    value = column(value)
    return F.coalesce(
        *[F.when(value >= edge, edge) for edge in sorted(breaks, reverse=True)]
    )


def thousands_label(number: ColumnLike, decimals: int = 0) -> Column:
    """Format a number with thousands separators, e.g. ``10,000``."""
    return F.format_number(column(number), decimals)


def percent_label(share: ColumnLike, decimals: int = 2) -> Column:
    """Format a proportion as a percentage, e.g. ``1.23%``, rounding half away from zero.

    Scaling uses decimal arithmetic so that ties such as 0.01005 are exact. Falls back to floating
    point only for numbers too large to have a fractional part.
    """
    share = column(share)
    percent = share.try_cast(f"decimal(30, {decimals + 2})") * 100
    digits = percent.cast(f"decimal(32, {decimals})").cast("string")
    return F.concat(
        F.coalesce(digits, _format_fixed_point(share * 100, decimals)), F.lit("%")
    )


def year_label(day: ColumnLike) -> Column:
    """Format the year of a date or timestamp as four digits."""
    return F.lpad(F.year(column(day)).cast("string"), 4, "0")


def month_year_label(day: ColumnLike) -> Column:
    """Format a date as month and year, e.g. ``Sep 20``."""
    return F.date_format(column(day), "MMM yy")


def day_month_label(day: ColumnLike) -> Column:
    """Format a date as day and month, e.g. ``01 Sep``."""
    return F.date_format(column(day), "dd MMM")


def _format_fixed_point(number: Column, decimals: int) -> Column:
    return F.when(number.isNotNull(), F.format_string(f"%.{decimals}f", number))
