"""Reshape DataFrames between wide and long format."""

import re
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import ColumnLike, column, columns
from tallyhouse.functions.recoding import to_indicator

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def to_long(
    df: DataFrame,
    ids: Sequence[str] | None = None,
    values: Sequence[str] | None = None,
    *,
    names_to: Sequence[str] = ("name",),
    values_to: str = "value",
    read_name: Callable[[str], Sequence[Any]] = lambda name: [name],
) -> DataFrame:
    """Unpivot the ``values`` columns into one row per value, including nulls.

    Pass ``ids``, ``values`` or both; the omitted one defaults to all other columns. ``read_name``
    parses a column name into the values of ``names_to``. It runs once per column, not per row.
    """
    if ids is None and values is None:
        raise ValueError("Name the identifier columns, the value columns or both")
    ids = [name for name in df.columns if name not in values] if ids is None else ids
    values = (
        [name for name in df.columns if name not in ids] if values is None else values
    )
    common_type = df.select(F.coalesce(*columns(values))).schema[0].dataType
    rows = []
    for name in values:
        parts = read_name(name)
        if len(parts) != len(names_to):
            raise ValueError(f"Column {name!r} does not split into {list(names_to)}")
        rows.append([*map(F.lit, parts), column(name).cast(common_type)])
    return _stack(df, ids, rows, [*names_to, values_to])


def unpivot_column_groups(
    df: DataFrame,
    ids: Sequence[ColumnLike],
    label_col: str,
    groups: Mapping[Any, Mapping[str, ColumnLike]],
) -> DataFrame:
    """Unpivot each row into one row per column group, in a single scan with no shuffle.

    ``groups`` maps each value of ``label_col`` to a mapping of output to source columns, e.g.
    ``{"home": {"team": "home_team"}, "away": {"team": "away_team"}}``.
    """
    output_cols = list(next(iter(groups.values())))
    rows = [
        [F.lit(key), *(group[name] for name in output_cols)]
        for key, group in groups.items()
    ]
    return _stack(df, ids, rows, [label_col, *output_cols])


def split_column(
    df: DataFrame, col_name: str, into: Sequence[str], separator: str | None = None
) -> DataFrame:
    """Replace a string column with its parts, split on a literal separator.

    Splits on non-alphanumeric characters by default. Missing parts are null and extra parts are
    dropped.
    """
    parts = F.split(
        column(col_name),
        _WORD_SEPARATOR_PATTERN if separator is None else re.escape(separator),
    )
    position = df.columns.index(col_name)
    return df.select(
        *columns(df.columns[:position]),
        *(F.get(parts, index).alias(part) for index, part in enumerate(into)),
        *columns(df.columns[position + 1 :]),
    )


def to_wide(
    df: DataFrame,
    ids: Sequence[str],
    pivot_col: str,
    value_col: str,
    pivot_values: Mapping[str, Any],
    *,
    strict: bool = True,
) -> DataFrame:
    """Pivot ``value_col`` into new columns without combining values.

    ``pivot_values`` maps each output column to a value of ``pivot_col``. Multiple rows for the same
    cell are a conflict. If ``strict``, a conflict fails the job and reports the row's identifiers.
    Otherwise the cell is null and ``clash_count`` holds the row's number of conflicting cells.
    """
    aggregates = []
    pivoted_cols = []
    conflict_count = F.lit(0)
    for position, (name, pivot_value) in enumerate(pivot_values.items()):
        count_alias = f"_claims_{position}"
        value_alias = f"_value_{position}"
        is_match = column(pivot_col) == pivot_value
        aggregates.append(F.count_if(is_match).alias(count_alias))
        aggregates.append(F.max(F.when(is_match, column(value_col))).alias(value_alias))
        pivoted_cols.append(
            F.expr(f"if({count_alias} = 1, {value_alias}, NULL)").alias(name)
        )
        conflict_count += to_indicator(F.col(count_alias) > 1)

    wide_df = df.groupBy(columns(ids)).agg(*aggregates)
    if not strict:
        return wide_df.select(
            *columns(ids), *pivoted_cols, conflict_count.alias("clash_count")
        )
    message = F.concat(
        F.lit("Several rows claim a cell of "), F.to_json(F.struct(columns(ids)))
    )
    conflict_check = F.when(conflict_count > 0, F.raise_error(message)).otherwise(True)
    return wide_df.filter(conflict_check).select(*columns(ids), *pivoted_cols)


def compare_periods(
    df: DataFrame,
    ids: Sequence[str],
    period_col: str,
    value_col: str,
    start: Any,
    end: Any,
) -> DataFrame:
    """Return each key's value in the ``start`` and ``end`` periods, and the ``change``."""
    periods_df = df.filter(column(period_col).isin(start, end)).select(
        columns([*ids, period_col, value_col])
    )
    wide_df = to_wide(
        periods_df.distinct(), ids, period_col, value_col, {"start": start, "end": end}
    )
    return wide_df.withColumn("change", F.col("end") - F.col("start"))


def pivot_counts(
    df: DataFrame,
    by: Sequence[str],
    pivot_col: str,
    pivot_values: Mapping[str, Any],
    other_col: str,
) -> DataFrame:
    """Count rows into one column per entry of ``pivot_values``; ``other_col`` counts the rest.

    A cell with no matching rows is null.
    """
    conditions = {
        name: column(pivot_col) == value for name, value in pivot_values.items()
    }
    conditions[other_col] = column(pivot_col).isNull() | ~column(pivot_col).isin(
        list(pivot_values.values())
    )
    counts = [
        F.sum(F.when(condition, 1)).alias(name)
        for name, condition in conditions.items()
    ]
    return df.groupBy(columns(by)).agg(*counts)


def _stack(
    df: DataFrame,
    ids: Sequence[ColumnLike],
    rows: Sequence[Sequence[ColumnLike]],
    output_cols: Sequence[str],
) -> DataFrame:
    cells = columns(cell for row in rows for cell in row)
    return df.select(
        *columns(ids), F.stack(F.lit(len(rows)), *cells).alias(*output_cols)
    )
