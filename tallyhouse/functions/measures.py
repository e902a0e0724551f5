"""Rates, calendar weeks and map coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.names import ColumnLike, column

WEB_MERCATOR_RADIUS_M = 6378137.0


def rate_per(count: ColumnLike, population: ColumnLike, scale: int) -> Column:
    """Return the rate per ``scale`` people, or null if the population is not positive."""
    population = column(population)
    return F.when(population > 0, column(count) * float(scale) / population)


def week_start(day: ColumnLike) -> Column:
    """Return the Monday on or before a date."""
    day = column(day)
    return F.date_sub(day, F.weekday(day))


def mercator_x(longitude: ColumnLike) -> Column:
    """Project longitude in degrees to Web Mercator metres."""
    return F.radians(column(longitude)) * WEB_MERCATOR_RADIUS_M


def mercator_y(latitude: ColumnLike) -> Column:
    """Project latitude in degrees to Web Mercator metres."""
    return F.asinh(F.tan(F.radians(column(latitude)))) * WEB_MERCATOR_RADIUS_M
