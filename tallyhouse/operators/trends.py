"""Linear regression per group, plus grid and confidence band helpers for all trend curves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import ColumnLike, columns
from tallyhouse.functions.student_t import t_multiplier
from tallyhouse.operators.joins import join_lookup, join_on
from tallyhouse.operators.snapshots import snapshot
from tallyhouse.operators.summaries import select_finite_pairs, pair_moments

GRID_POINTS = 80
CURVE_COLUMNS = ["grid_index", "grid_x", "fitted"]
BAND_COLUMNS = [*CURVE_COLUMNS, "std_error", "band_low", "band_high"]

# Below this fraction of unexplained variance, subtracting moments causes catastrophic cancellation.
_NEAR_EXACT_FIT_THRESHOLD = 1e-6


def expand_to_grid(groups_df: DataFrame, points: int) -> DataFrame:
    """Explode each row into ``points`` evenly spaced grid points from ``min_x`` to ``max_x``."""
    if points < 2:
        raise ValueError("A curve needs at least two grid points")
    last_index = points - 1
    grid_df = groups_df.withColumn(
        "grid_index", F.expr(f"explode(sequence(0, {last_index}))")
    )
    return grid_df.withColumn(
        "grid_x", F.expr(f"min_x + grid_index * (max_x - min_x) / {last_index}")
    )


def with_confidence_band(
    df: DataFrame, degrees_of_freedom: ColumnLike, confidence: float
) -> DataFrame:
    """Add the pointwise confidence band around ``fitted``, given its ``std_error``."""
    margin = F.col("std_error") * t_multiplier(degrees_of_freedom, confidence)
    return df.withColumns(
        {"band_low": F.col("fitted") - margin, "band_high": F.col("fitted") + margin}
    )


def linear_trend(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    *,
    points: int = GRID_POINTS,
    confidence: float = 0.95,
) -> DataFrame:
    """Evaluate each group's least-squares line on a grid, with standard error and confidence band.

    A group needs at least three finite pairs and two distinct x values.
    """
    fits_df = _fit_lines(select_finite_pairs(df, x, y, by), by)
    curve_df = expand_to_grid(fits_df, points).selectExpr(
        "*",
        "mean_y + slope * (grid_x - mean_x) AS fitted",
        "sqrt(residual / (n - 2) * (1 / n + pow(grid_x - mean_x, 2) / sxx)) AS std_error",
    )
    return with_confidence_band(curve_df, F.col("n") - 2, confidence).select(
        *columns(by), *BAND_COLUMNS
    )


def _fit_lines(pairs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit all lines in one pass, using a second to recompute residuals for any near-exact fits."""
    is_nearly_exact = F.expr(f"residual < {_NEAR_EXACT_FIT_THRESHOLD} * syy")
    fits = snapshot(
        pair_moments(pairs_df, "x", "y", by)
        .filter("n >= 3 AND sxx > 0")
        .selectExpr("*", "sxy / sxx AS slope", "syy - sxy / sxx * sxy AS residual"),
        nearly_exact=F.count_if(is_nearly_exact),
    )
    if not fits.metrics["nearly_exact"]:
        return fits.rows
    residuals_df = (
        join_lookup(pairs_df, fits.rows.filter(is_nearly_exact), by, "inner")
        .groupBy(columns(by))
        .agg(F.expr("sum(pow(y - mean_y - slope * (x - mean_x), 2)) AS recounted"))
    )
    joined_df = join_on(fits.rows, residuals_df, by, "left")
    return joined_df.withColumn("residual", F.coalesce("recounted", "residual"))
