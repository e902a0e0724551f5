"""Grouped sums and bivariate statistics. Null keys form their own group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.functions.names import column, columns
from tallyhouse.functions.parsing import is_finite


def sum_numeric_columns(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum every numeric non-key column per group. The sum is null if all values are null."""
    totals = [
        F.sum(column(field.name)).alias(field.name)
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in by
    ]
    return df.groupBy(columns(by)).agg(*totals)


def select_finite_pairs(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Select the keys and two columns, as doubles named ``x`` and ``y``, where both are finite."""
    pairs_df = df.select(
        *columns(by),
        column(x).cast("double").alias("x"),
        column(y).cast("double").alias("y"),
    )
    return pairs_df.filter(is_finite("x") & is_finite("y"))


def pair_moments(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Aggregate each group's finite pairs into sufficient statistics for linear regression.

    Returns the count ``n``, the min, max and mean of both variables, and the centred sums of
    squares and cross products ``sxx``, ``syy`` and ``sxy``. Spark accumulates deviations instead of
    raw squares, which is numerically stable for large offsets. The sums for a constant variable
    are exactly 0.
    """
    x_varies = "min(x) < max(x)"
    y_varies = "min(y) < max(y)"
    moments = [
        "count(*) AS n",
        "min(x) AS min_x",
        "max(x) AS max_x",
        "min(y) AS min_y",
        "max(y) AS max_y",
        f"if({x_varies}, avg(x), min(x)) AS mean_x",
        f"if({y_varies}, avg(y), min(y)) AS mean_y",
        f"if({x_varies}, var_pop(x) * count(*), 0) AS sxx",
        f"if({y_varies}, var_pop(y) * count(*), 0) AS syy",
        f"if({x_varies} AND {y_varies}, covar_pop(x, y) * count(*), 0) AS sxy",
    ]
    return (
        select_finite_pairs(df, x, y, by)
        .groupBy(columns(by))
        .agg(*map(F.expr, moments))
    )


def paired_statistics(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Compute each group's means, sample standard deviations, Pearson correlation and slope.

    Statistics that are undefined for a single pair or a constant variable are null.
    """
    return pair_moments(df, x, y, by).selectExpr(
        *columns(by),
        "n AS pair_count",
        "mean_x",
        "mean_y",
        "sqrt(try_divide(sxx, n - 1)) AS std_dev_x",
        "sqrt(try_divide(syy, n - 1)) AS std_dev_y",
        "try_divide(sxy, greatest(sqrt(sxx) * sqrt(syy), abs(sxy))) AS correlation",
        "try_divide(sxy, sxx) AS slope",
    )
