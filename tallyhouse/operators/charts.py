"""Prepare chart data: category order, stacked bars, lines, frames, facets and quadrants."""

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.names import ColumnLike, column, columns
from tallyhouse.functions.parsing import finite
from tallyhouse.functions.recoding import if_else, compare
from tallyhouse.operators.distributions import describe
from tallyhouse.operators.features import MAX_LEVELS, find_levels
from tallyhouse.operators.joins import join_lookup, with_global_aggregates, join_on
from tallyhouse.operators.ranking import add_group_row_number, snapshot_with_row_number
from tallyhouse.operators.reshape import to_long
from tallyhouse.operators.snapshots import Snapshot, checkpoint


def order_levels(
    categories_df: DataFrame,
    category_col: str,
    output_col: str,
    *,
    by_value: str | None = None,
    reverse: bool = False,
) -> Snapshot:
    """Number a table of distinct categories for an axis or legend, for use with ``join_lookup``.

    Categories are sorted by the ``by_value`` column, if given, and then by name. ``reverse``
    applies only to the first sort key. Nulls always sort last.
    """
    sort_key, *tiebreakers = map(
        column, [by_value, category_col] if by_value else [category_col]
    )
    order = [sort_key.desc_nulls_last() if reverse else sort_key.asc_nulls_last()]
    order += [tiebreaker.asc_nulls_last() for tiebreaker in tiebreakers]
    return snapshot_with_row_number(categories_df, order, output_col, "int")


def with_level(
    df: DataFrame, category_col: str, output_col: str, *, reverse: bool = False
) -> DataFrame:
    """Add the dense rank of each row's category among the non-null categories."""
    categories_df = (
        df.select(column(category_col))
        .filter(column(category_col).isNotNull())
        .distinct()
    )
    return join_lookup(
        df,
        order_levels(categories_df, category_col, output_col, reverse=reverse),
        [category_col],
    )


def stack_segments(
    df: DataFrame, bar_cols: Sequence[str], category_col: str, value_col: str
) -> DataFrame:
    """Add stacked-bar bounds ``y_min`` and ``y_max``. Expects one value per bar and category.

    Categories stack in ascending order, nulls last. Negative values stack separately below zero.
    """
    height = column(value_col)
    stack_window = (
        Window.partitionBy(*columns(bar_cols), height < 0)
        .orderBy(column(category_col).asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end = F.col("_edge")
    start = F.col("_edge") - height
    bounds = {"y_min": F.least(start, end), "y_max": F.greatest(start, end)}
    return (
        df.withColumn("_edge", F.sum(height).over(stack_window))
        .withColumns(bounds)
        .drop("_edge")
    )


def line_segments(
    df: DataFrame, by: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Number each line's points (one per date) and its segments, which are split at nulls."""
    line_window = Window.partitionBy(columns(by)).orderBy(column(date_col))
    has_value = column(value_col).isNotNull()
    segment_index = F.count_if("_starts").over(
        line_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("point_index", F.row_number().over(line_window))
        .withColumn(
            "_starts", has_value & F.lag(column(value_col)).over(line_window).isNull()
        )
        .withColumn("segment_index", F.when(has_value, segment_index.cast("int")))
        .drop("_starts")
    )


def assign_reveal_frames(df: DataFrame, by: Sequence[str], date_col: str) -> DataFrame:
    """Assign one animation frame per distinct date. Expects one point per line and date.

    A point is visible from ``first_frame`` and is its line's latest through ``head_until_frame``.
    Duplicate rows are dropped.
    """
    frames = order_levels(
        df.select(column(date_col)).distinct(), date_col, "first_frame"
    )
    line_window = Window.partitionBy(columns(by)).orderBy("first_frame")
    next_frame = F.lead("first_frame", 1, frames.row_count + 1).over(line_window)
    return join_lookup(df.distinct(), frames, [date_col]).withColumn(
        "head_until_frame", next_frame - 1
    )


def wrap_panels(panels_df: DataFrame, category_col: str) -> DataFrame:
    """Lay out a table of distinct categories on a near-square grid, in row-major order."""
    numbered = snapshot_with_row_number(
        panels_df, [column(category_col).asc_nulls_last()], "panel_index"
    )
    width = math.isqrt(max(numbered.row_count - 1, 0)) + 1
    return numbered.rows.selectExpr(
        "*",
        f"(panel_index - 1) DIV {width} + 1 AS panel_row",
        f"(panel_index - 1) % {width} + 1 AS panel_column",
    )


def grid_panels(
    rows_df: DataFrame,
    row_facet: str,
    height_col: str,
    column_facet: str,
    levels: Sequence[Any],
) -> DataFrame:
    """Lay out one panel per row of ``rows_df`` and ``column_facet`` value in ``levels``.

    ``rows_df`` has one row per ``row_facet`` category, with its required height in ``height_col``
    and its ``x_min`` and ``x_max``. Each panel gets ``panel_row``, ``panel_column``,
    ``height_share`` and the x range shared by all panels.
    """
    numbered_df = order_levels(rows_df, row_facet, "panel_row").rows
    global_aggs = {
        "_heights": F.sum(column(height_col)),
        "x_min": F.min("x_min"),
        "x_max": F.max("x_max"),
    }
    panels_df = with_global_aggregates(
        numbered_df.drop("x_min", "x_max"), numbered_df, **global_aggs
    ).select(
        "*",
        F.try_divide(column(height_col), "_heights").alias("height_share"),
        F.posexplode(F.lit(list(levels))).alias("panel_column", column_facet),
    )
    return panels_df.withColumn("panel_column", F.col("panel_column") + 1).drop(
        "_heights"
    )


def facet_grid(
    df: DataFrame,
    row_facet: str,
    column_facet: str,
    category_col: str,
    value_col: str,
    *,
    max_columns: int = MAX_LEVELS,
) -> DataFrame:
    """Compute each category's value range, faceted by ``row_facet`` and ``column_facet``.

    Each panel row lists only its own categories and repeats them in every panel column.
    ``y_position`` ranks them by overall median. ``count``, ``min`` and ``max`` summarise the
    non-null values per panel and category. Raises if there are over ``max_columns`` panel columns.
    """
    non_null_df = df.filter(column(value_col).isNotNull())
    axis_keys = [row_facet, category_col]
    agg_funcs = {"count": F.count, "min": F.min, "max": F.max}
    cells_df = checkpoint(
        non_null_df.groupBy(columns([*axis_keys, column_facet])).agg(
            *(
                agg_func(column(value_col)).alias(name)
                for name, agg_func in agg_funcs.items()
            )
        )
    )
    medians_df = describe(non_null_df, value_col, [category_col], {"_median": 0.5})
    medians_df = medians_df.select(column(category_col), "_median")
    categories_df = join_lookup(
        cells_df.select(columns(axis_keys)).distinct(), medians_df, [category_col]
    )
    axes_df = add_group_row_number(
        categories_df,
        ["_median", column(category_col).asc_nulls_last()],
        [row_facet],
        "y_position",
    )
    rows_df = cells_df.groupBy(column(row_facet)).agg(
        F.count_distinct(F.struct(column(category_col))).alias("_height"),
        F.min("min").alias("x_min"),
        F.max("max").alias("x_max"),
    )
    levels = find_levels(cells_df, column_facet, max_columns, with_null=True)
    panels_df = grid_panels(rows_df, row_facet, "_height", column_facet, levels)
    panels_df = panels_df.withColumn(
        column_facet, column(column_facet).cast(df.schema[column_facet].dataType)
    )
    layout_df = join_lookup(axes_df, panels_df, [row_facet], "inner").drop(
        "_median", "_height"
    )
    return join_on(layout_df, cells_df, [*axis_keys, column_facet], "left").withColumns(
        {
            "y_position": F.col("y_position").cast("int"),
            "count": F.expr("coalesce(count, 0)"),
        }
    )


def with_central_tendency(
    df: DataFrame, names: Sequence[str], statistic: str
) -> DataFrame:
    """Add the global ``mean`` or exact ``median`` of each named column to every row."""
    if statistic == "mean":
        return with_global_aggregates(
            df, df, **{f"mean_{name}": F.avg(column(name)) for name in names}
        )
    if statistic != "median":
        raise ValueError(f"A centre is a mean or a median, not {statistic!r}")
    medians_df = describe(to_long(df, [], names), "value", ["name"], {"median": 0.5})
    median_aggs = {
        f"median_{name}": F.max(F.when(F.col("name") == name, F.col("median")))
        for name in names
    }
    return with_global_aggregates(df, medians_df, **median_aggs)


def with_line_residual(
    df: DataFrame,
    x: str,
    y: str,
    slope: Column | float = 1.0,
    intercept: Column | float = 0.0,
) -> DataFrame:
    """Add a reference line's value ``line_y``, the residual ``gap`` and each point's ``side``.

    Each is null if a coordinate it depends on is not finite.
    """
    x_value, y_value = (finite(column(name).cast("double")) for name in (x, y))
    with_line_df = df.withColumn("line_y", intercept + slope * x_value)
    return with_line_df.withColumn("gap", y_value - F.col("line_y")).withColumn(
        "side", compare("gap", 0.0, greater="above", equal="on", less="below")
    )


def quadrant(x: str, y: str, x_centre: ColumnLike, y_centre: ColumnLike) -> Column:
    """Label a point's quadrant, where high means at or above the centre. Null inputs give null."""
    x_is_high = column(x) >= column(x_centre)
    y_is_high = column(y) >= column(y_centre)
    return if_else(
        x_is_high,
        if_else(y_is_high, "both_high", f"only_{x}_high"),
        if_else(y_is_high, f"only_{y}_high", "both_low"),
    )
