"""Helpers for mapping codes to labels, which differ in how they handle unmapped values."""

from collections.abc import Mapping
from itertools import chain
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.names import ColumnLike, column


def replace_substrings(text: ColumnLike, replacements: Mapping[str, str]) -> Column:
    """Apply literal, case-sensitive substring replacements in order."""
    result = column(text)
    for old, new in replacements.items():
        result = F.replace(result, F.lit(old), F.lit(new))
    return result


def map_codes(code: ColumnLike, mapping: Mapping[Any, Any]) -> Column:
    """Map codes to values by exact match, returning null for unmapped codes."""
    lookup = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.try_element_at(lookup, column(code))


def recode_ignoring_case(text: ColumnLike, replacements: Mapping[str, str]) -> Column:
    """Replace whole values case-insensitively, leaving unmapped values unchanged."""
    text = column(text)
    lowercase_mapping = {old.lower(): new for old, new in replacements.items()}
    return F.coalesce(map_codes(F.lower(text), lowercase_mapping), text)


def if_else(condition: Column, if_true: Any, if_false: Any) -> Column:
    """Return ``if_true`` or ``if_false`` based on the condition, or null if it is null."""
    return F.when(condition, if_true).when(~condition, if_false)


def compare(
    left: ColumnLike, right: Any, *, greater: Any, equal: Any, less: Any
) -> Column:
    """Select a value by three-way comparison of ``left`` and ``right``; null if either is null."""
    left = column(left)
    return (
        F.when(left > right, greater)
        .when(left == right, equal)
        .when(left < right, less)
    )


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
