"""Quantiles, box plots and histograms of a numeric column per group.

Rows are pre-aggregated into value counts. Spark's exact ``percentile`` holds all distinct values of
a group in one task's memory, so it is used only when cardinality is known to be low. Otherwise
quantiles are computed from cumulative counts, which distributes groups of any size across the
cluster. Null, NaN and infinite values are ignored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns
from tallyhouse.functions.parsing import finite
from tallyhouse.operators.joins import join_lookup, join_on
from tallyhouse.operators.ranking import groups_fit_blocks, running_total_in_blocks
from tallyhouse.operators.snapshots import Snapshot, snapshot

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def describe(
    df: DataFrame, value_col: str, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count``, ``min``, ``max``, ``mean`` and the named exact quantiles.

    The p-quantile of n sorted values is at zero-based index p * (n - 1), interpolated linearly.
    Groups containing only nulls are kept, with a count of 0.
    """
    return _describe_counts(_value_counts(df, value_col, by), by, quantiles)


def approximate_quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    relative_error: float = 0.0001,
) -> DataFrame:
    """Compute each group's ``count`` and approximate quantiles in one pass with a mergeable sketch.

    Each estimate is a value from the group, with a rank error of about ``relative_error * count``.
    """
    value = _clean_numeric_column(df, value_col)
    sketch = F.percentile_approx(
        value, list(quantiles.values()), round(1 / relative_error)
    )
    summary_df = df.groupBy(columns(by)).agg(
        F.count(value).alias("count"), sketch.alias("_sketch")
    )
    estimates = [
        F.col("_sketch")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return summary_df.select(*columns(by), "count", *estimates)


def box_plots(
    df: DataFrame, value_col: str, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return each group's count, quartiles, whisker ends and outlier counts.

    The fences are ``iqr_multiplier`` times the interquartile range below Q1 and above Q3. Whiskers
    end at the most extreme values on or inside the fences. Values outside the fences are outliers.
    """
    counts = _value_counts(df, value_col, by)
    joined_df = join_lookup(
        counts.rows, _compute_fences(counts, by, iqr_multiplier), by, "inner"
    )
    return joined_df.groupBy(*columns(by), "count", *QUARTILES).agg(
        F.expr("min(_value) FILTER (WHERE _value >= fence_low) AS whisker_low"),
        F.expr("max(_value) FILTER (WHERE _value <= fence_high) AS whisker_high"),
        F.expr("sum(if(_value < fence_low, _count, 0)) AS outliers_low"),
        F.expr("sum(if(_value > fence_high, _count, 0)) AS outliers_high"),
    )


def box_plot_outliers(
    df: DataFrame, value_col: str, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return rows outside their group's ``fence_low`` and ``fence_high``, labelled by ``side``."""
    fences_df = _compute_fences(_value_counts(df, value_col, by), by, iqr_multiplier)
    joined_df = join_lookup(
        df, fences_df.select(*columns(by), "fence_low", "fence_high"), by, "inner"
    )
    value = _clean_numeric_column(df, value_col)
    is_low = value < F.col("fence_low")
    is_high = value > F.col("fence_high")
    return joined_df.filter(is_low | is_high).withColumn(
        "side", F.when(is_low, "low").otherwise("high")
    )


def histogram(
    df: DataFrame, value_col: str, by: Sequence[str], bins: int = 30
) -> DataFrame:
    """Count each group's values in ``bins`` equal-width bins over its range, including empty bins.

    Bins include their lower edge, and the last also includes its upper edge. A group with zero
    range has one bin. Binning is exact for 32-bit integers, even for values on a bin edge.
    """
    counts_df = _value_counts(df, value_col, by).rows.filter("_count > 0")
    ranges = snapshot(
        counts_df.groupBy(columns(by)).agg(
            F.expr("double(min(_value)) AS _low"),
            F.expr("double(max(_value)) - double(min(_value)) AS _spread"),
        )
    )
    bin_offset = f"coalesce(floor(try_divide((_value - _low) * {bins}, _spread)), 0)"
    bin_counts_df = (
        join_lookup(counts_df, ranges, by, "inner")
        .groupBy(
            *columns(by), F.expr(f"int(least({bin_offset} + 1, {bins})) AS bin_index")
        )
        .agg(F.sum("_count").alias("_count"))
    )
    all_bins_df = ranges.rows.selectExpr(
        "*", f"explode(sequence(1, if(_spread > 0, {bins}, 1))) AS bin_index"
    )
    return join_on(all_bins_df, bin_counts_df, [*by, "bin_index"], "left").selectExpr(
        *columns(by),
        "bin_index",
        f"_low + _spread * (bin_index - 1) / {bins} AS bin_start",
        f"_low + _spread * bin_index / {bins} AS bin_end",
        "coalesce(_count, 0) AS count",
    )


def _clean_numeric_column(df: DataFrame, value_col: str) -> Column:
    return (
        finite(value_col)
        if dict(df.dtypes)[value_col] in ("float", "double")
        else column(value_col)
    )


def _value_counts(df: DataFrame, value_col: str, by: Sequence[str]) -> Snapshot:
    values_df = df.select(
        *columns(by), _clean_numeric_column(df, value_col).alias("_value")
    )
    return snapshot(
        values_df.groupBy(*columns(by), "_value").agg(F.count("_value").alias("_count"))
    )


def _describe_counts(
    counts: Snapshot, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    probabilities = [float(p) for p in quantiles.values()]
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(f"Quantiles lie between 0 and 1, unlike {probabilities}")
    if groups_fit_blocks(counts, by):
        counts_df, values = counts.rows, F.percentile(
            "_value", probabilities, F.col("_count")
        )
    else:
        counts_df = running_total_in_blocks(counts.rows, "_count", ["_value"], by)
        values = F.array([_quantile_by_rank(p) for p in probabilities])
    return counts_df.groupBy(columns(by)).agg(
        F.expr("coalesce(sum(_count), 0) AS count"),
        F.expr("min(_value) AS min"),
        F.expr("max(_value) AS max"),
        F.expr("try_divide(sum(double(_value) * _count), sum(_count)) AS mean"),
        *(values[index].alias(name) for index, name in enumerate(quantiles)),
    )


def _quantile_by_rank(probability: float) -> Column:
    index = f"{probability!r}D * (group_total - 1)"
    lower = f"double(min(_value) FILTER (WHERE running_total > floor({index})))"
    upper = f"double(min(_value) FILTER (WHERE running_total > ceil({index})))"
    return F.expr(f"{lower} + max({index} - floor({index})) * ({upper} - {lower})")


def _compute_fences(
    counts: Snapshot, by: Sequence[str], iqr_multiplier: float
) -> DataFrame:
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier
    quartiles_df = _describe_counts(counts, by, QUARTILES).filter("count > 0")
    return quartiles_df.select(
        *columns(by),
        "count",
        *QUARTILES,
        (F.col("q1") - margin).alias("fence_low"),
        (F.col("q3") + margin).alias("fence_high"),
    )
