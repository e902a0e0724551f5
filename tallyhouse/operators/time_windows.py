"""Reusable prior-period, rolling and period-to-date window aggregates for any measure.

Windows use calendar periods: a day or month with no row is treated as missing, not zero. The input
has one row per key and period, so window size is bounded by the number of periods.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns
from tallyhouse.operators.reshape import unpivot_column_groups

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a window frame, with bounds relative to the current period.

    ``restart`` is a calendar unit, such as ``month``, at whose start the window resets.
    """

    aggregate: Aggregate
    first: int
    last: int
    restart: str | None = None


def prior_period(periods: int) -> WindowAggregate:
    """Define a lag of exactly ``periods`` calendar periods."""
    return WindowAggregate(F.max, -periods, -periods)


def rolling_window(periods: int, aggregate: Aggregate = F.sum) -> WindowAggregate:
    """Define a rolling aggregate over the last ``periods`` periods, including the current one."""
    return WindowAggregate(aggregate, 1 - periods, Window.currentRow)


def period_to_date(
    restart: str | None = None, aggregate: Aggregate = F.sum
) -> WindowAggregate:
    """Define a cumulative aggregate that optionally resets each week, month, quarter or year."""
    return WindowAggregate(
        aggregate, Window.unboundedPreceding, Window.currentRow, restart
    )


@dataclass(frozen=True)
class Timeline:
    """The partition keys, date column and granularity of a set of time series."""

    by: Sequence[str]
    date: str
    period: Literal["day", "month"] = "day"

    def apply(self, window_agg: WindowAggregate, measure: str) -> Column:
        """Apply a window aggregate to a measure column."""
        return window_agg.aggregate(column(measure)).over(self.window(window_agg))

    def window(self, window_agg: WindowAggregate) -> WindowSpec:
        """Build the window specification for a window aggregate."""
        day = column(self.date)
        index = (
            F.unix_date(day)
            if self.period == "day"
            else F.year(day) * 12 + F.month(day)
        )
        restart_keys = [F.trunc(day, window_agg.restart)] if window_agg.restart else []
        series_window = Window.partitionBy(*columns(self.by), *restart_keys).orderBy(
            index
        )
        return series_window.rangeBetween(window_agg.first, window_agg.last)


def window_measures(
    df: DataFrame,
    timeline: Timeline,
    measures: Sequence[str],
    window_aggs: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Return the ``amount`` and all window aggregates per key, period and ``measure_name``.

    The measures must have the same type. They are unpivoted last, so they share one shuffle.
    """
    windows = {
        name: timeline.window(window_agg) for name, window_agg in window_aggs.items()
    }
    window_cols, groups = {}, {}
    for measure in measures:
        groups[measure] = {"amount": measure}
        for name, window_agg in window_aggs.items():
            groups[measure][name] = alias = f"_variant_{len(window_cols)}"
            window_cols[alias] = window_agg.aggregate(column(measure)).over(
                windows[name]
            )
    ids = [*timeline.by, timeline.date]
    return unpivot_column_groups(
        df.withColumns(window_cols), ids, "measure_name", groups
    )
