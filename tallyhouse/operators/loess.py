"""Local quadratic regression (LOESS) per group (Cleveland, 1979), exact for any data size.

No step needs a whole group in one task. Observations are first aggregated by x. Each grid point's
bandwidth is computed from cumulative counts, and its fit from weighted sums that are partially
aggregated within each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.names import columns
from tallyhouse.operators.joins import join_lookup, join_on
from tallyhouse.operators.ranking import running_total
from tallyhouse.operators.rows import append, repartition_for_compute
from tallyhouse.operators.snapshots import Snapshot, checkpoint, snapshot
from tallyhouse.operators.summaries import select_finite_pairs
from tallyhouse.operators.trends import (
    BAND_COLUMNS,
    CURVE_COLUMNS,
    GRID_POINTS,
    expand_to_grid,
    with_confidence_band,
)
from tallyhouse.session import get_rows_per_block

# A quadratic fit requires at least three distinct x values with a weight above this threshold.
MIN_WEIGHT = 1e-6

# Groups get one slice per this many observations. Each slice is partially aggregated in one task.
_OBSERVATIONS_PER_SLICE = 2000

# Residuals are computed over segments that are narrow in both rank and x. The observations in
# each tail, which may be extreme outliers, get one segment each.
_RANK_STRETCHES = 48
_RANGE_STRETCHES = 16
_OUTERMOST = 8


def loess_trend(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    *,
    span: float = 0.75,
    points: int = GRID_POINTS,
) -> DataFrame:
    """Return the ``fitted`` curve on a grid for each group with at least two distinct x values.

    Each grid point applies tricube distance weights to the nearest ``span`` fraction of the group's
    finite pairs. The curve is null where fewer than three distinct x values carry weight.
    """
    x_stats = _aggregate_by_x(df, x, y, by)
    candidates = expand_to_grid(
        _find_neighbourhoods(_with_ranks(x_stats, by), by, span), points
    )
    return _fit_local_quadratics(x_stats, candidates, by).select(
        *columns(by), *CURVE_COLUMNS
    )


def loess_band(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    *,
    span: float = 0.75,
    points: int = GRID_POINTS,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the ``loess_trend`` curve with its standard error and pointwise confidence band.

    A fitted value is a weighted sum of the observations, so its variance is the residual variance
    times the sum of the squared weights (Cleveland and Devlin, 1988). To estimate the residual
    variance, the curve is also fitted at the first and last observation of each narrow segment and
    linearly interpolated between them. The band is null where the curve is null, and in groups
    with less than one residual degree of freedom.
    """
    x_stats = _aggregate_by_x(df, x, y, by)
    ranked = checkpoint(_with_ranks(x_stats, by))
    # Offset segment IDs past the grid indices so one pass fits both grid points and endpoints.
    segmented = ranked.withColumn("grid_index", (_segment_id() + points).cast("int"))
    grid_keys = [*columns(by), "grid_index"]
    endpoints = segmented.groupBy(grid_keys).agg(
        F.expr("array_distinct(array(min(x), max(x))) AS ends")
    )
    eval_points = append(
        expand_to_grid(ranked.filter("first_rank = 1"), points).select(
            *grid_keys, "grid_x"
        ),
        endpoints.select(*grid_keys, F.explode("ends").alias("grid_x")),
    )
    candidates = join_lookup(
        _find_neighbourhoods(ranked, by, span), eval_points, by, "inner"
    )
    fits = checkpoint(_fit_local_quadratics(x_stats, candidates, by))
    residual_stats = _compute_residual_stats(
        segmented, fits.filter(F.col("grid_index") >= points), by
    )
    grid_fits = join_on(
        fits.filter(F.col("grid_index") < points), residual_stats, by, "left"
    ).withColumn(
        "std_error", F.expr("if(degrees >= 1, sqrt(residual / degrees * gain), NULL)")
    )
    return with_confidence_band(grid_fits, "degrees", confidence).select(
        *columns(by), *BAND_COLUMNS
    )


def _aggregate_by_x(df: DataFrame, x: str, y: str, by: Sequence[str]) -> Snapshot:
    """Aggregate to one row per group and distinct x, and attach the group's x range."""
    pairs = select_finite_pairs(df, x, y, by)
    aggregated = pairs.groupBy(*columns(by), "x").agg(
        F.expr("count(*) AS n"),
        F.expr("sum(y) AS sum_y"),
        F.expr("var_pop(y) * count(*) AS scatter"),
    )
    ranges = pairs.groupBy(columns(by)).agg(
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.ceil(F.count("*") / _OBSERVATIONS_PER_SLICE).alias("slice"),
    )
    x_stats = join_lookup(aggregated, ranges.filter("min_x < max_x"), by, "inner")
    sliced = x_stats.withColumn("slice", F.expr("pmod(xxhash64(x), slice)"))
    return snapshot(repartition_for_compute(sliced, [*by, "slice"]).drop("slice"))


def _with_ranks(x_stats: Snapshot, by: Sequence[str]) -> DataFrame:
    """Add the ranks of the first and last observation at each x, and the ``group_total``."""
    ranked = running_total(x_stats, "n", ["x"], by).withColumnRenamed(
        "running_total", "last_rank"
    )
    return ranked.withColumn("first_rank", F.expr("last_rank - n + 1"))


def _segment_id() -> Column:
    """Return the segment ID. All terms are non-decreasing in x, so any change gives a new ID."""
    return F.expr(f"""(first_rank - 1) * {_RANK_STRETCHES} DIV group_total
            + floor((x - min_x) / (max_x - min_x) * {_RANGE_STRETCHES})
            + least(first_rank, {_OUTERMOST})
            + greatest(last_rank - group_total + {_OUTERMOST}, 0)""")


def _find_neighbourhoods(
    ranked: DataFrame, by: Sequence[str], span: float
) -> DataFrame:
    """Find the shortest interval ``[left_x, right_x]`` starting at each x that covers the span.

    ``right_x`` is looked up by rank. Query rows and data rows are partitioned into blocks of ranks
    and sorted so that each query row follows the data row it needs.
    """
    if not 0 < span <= 1:
        raise ValueError(f"The span is a share of the points, unlike {span}")
    block_size = get_rows_per_block(ranked.sparkSession)
    target_rank = F.expr(
        f"bigint(first_rank + greatest(floor({span} * group_total), 1) - 1)"
    )
    entries = ranked.withColumn("asked", target_rank).selectExpr(
        *columns(by),
        "min_x",
        "max_x",
        "x",
        "group_total",
        f"""inline(array_append(
                transform(sequence(first_rank DIV {block_size}, last_rank DIV {block_size}),
                          b -> struct(b AS block, first_rank AS rank, false AS asks)),
                struct(asked DIV {block_size} AS block, asked AS rank, true AS asks)))""",
    )
    running_window = (
        Window.partitionBy(*columns(by), "block")
        .orderBy("rank", "asks")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        repartition_for_compute(entries.filter("rank <= group_total"), [*by, "block"])
        .withColumn("right_x", F.expr("max(if(asks, NULL, x))").over(running_window))
        .filter("asks")
        .select(*columns(by), "min_x", "max_x", F.col("x").alias("left_x"), "right_x")
    )


def _compute_bandwidths(candidates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each grid point's bandwidth from the neighbourhood with the closest far endpoint."""
    endpoints = candidates.selectExpr(
        "*",
        "abs(left_x - grid_x) > abs(right_x - grid_x) AS left_is_far",
        "if(left_is_far, right_x, left_x) AS near_x",
        "if(left_is_far, left_x, right_x) AS far_x",
        "abs(far_x - grid_x) AS reach",
    )
    return endpoints.groupBy(*columns(by), "grid_index", "grid_x").agg(
        F.min("reach").alias("bandwidth"),
        F.min_by("near_x", "reach").alias("near_x"),
        F.min_by("far_x", "reach").alias("far_x"),
    )


def _fit_local_quadratics(
    x_stats: Snapshot, candidates: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Solve the normal equations at each evaluation point.

    ``candidates`` pairs each evaluation point with every neighbourhood in its group.

    The quadratic uses the basis 1, u and v, where u is zero at the neighbourhood's near endpoint
    and v at both endpoints. Unlike powers of x, this basis stays well-conditioned when a
    neighbourhood consists of an outlier and a distant cluster.

    Returns ``fitted``, ``leverage`` (the weight in the fit of an observation at the grid point)
    and ``gain`` (the sum of all squared weights).
    """
    weighted = join_lookup(
        x_stats.rows, _compute_bandwidths(candidates, by), by, "inner"
    ).selectExpr(
        "*",
        "coalesce(try_divide(abs(x - grid_x), bandwidth), 1) AS d",
        "greatest(1 - d * d * d, 0) AS taper",
        "taper * taper * taper AS w",
        "x - near_x AS u",
        "u * (x - far_x) AS v",
    )
    terms = ["1", "u", "v", "uu", "uv", "vv"]
    agg_exprs = [
        f"count_if(w > {MIN_WEIGHT}) AS support",
        *(f"sum(w * n * {' * '.join(term)}) AS s_{term}" for term in terms),
        *(f"sum(w * w * n * {' * '.join(term)}) AS q_{term}" for term in terms),
        *(f"sum(w * sum_y * {term}) AS y_{term}" for term in terms[:3]),
    ]
    # Solve for k by Gaussian elimination. An observation's weight is w * (k_1 + k_u u + k_v v).
    solved = (
        weighted.groupBy(*columns(by), "grid_index", "grid_x", "near_x", "far_x")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*",
            "grid_x - near_x AS u",
            "(grid_x - near_x) * (grid_x - far_x) AS v",
            "if(support >= 3, s_u / s_1, NULL) AS mean_u",
            "if(support >= 3, s_v / s_1, NULL) AS mean_v",
            "s_uu - mean_u * s_u AS c_uu",
            "s_uv - mean_u * s_v AS c_uv",
            "s_vv - mean_v * s_v AS c_vv",
            "try_divide(c_uv, c_uu) AS v_on_u",
            "try_divide(v - mean_v - v_on_u * (u - mean_u), c_vv - v_on_u * c_uv) AS k_v",
            "try_divide(u - mean_u - c_uv * k_v, c_uu) AS k_u",
            "try_divide(1, s_1) - mean_u * k_u - mean_v * k_v AS k_1",
        )
    )
    return solved.selectExpr(
        *columns(by),
        "grid_index",
        "grid_x",
        "k_1 * y_1 + k_u * y_u + k_v * y_v AS fitted",
        "k_1 + k_u * u + k_v * v AS leverage",
        """abs(k_1 * k_1 * q_1 + k_u * k_u * q_uu + k_v * k_v * q_vv
               + 2 * (k_1 * k_u * q_u + k_1 * k_v * q_v + k_u * k_v * q_uv)) AS gain""",
    )


def _compute_residual_stats(
    segmented: DataFrame, fits: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute each group's ``residual`` sum of squares and ``degrees`` of freedom.

    Segments with no valid fit at either endpoint have no residuals and are excluded.
    """
    fit = F.struct("grid_x", "fitted", "leverage", "gain")
    endpoints = (
        fits.filter("fitted IS NOT NULL")
        .groupBy(*columns(by), "grid_index")
        .agg(F.min(fit).alias("low"), F.max(fit).alias("high"))
    )

    def interpolate(field: str) -> str:
        fraction = "coalesce(try_divide(x - low.grid_x, high.grid_x - low.grid_x), 0)"
        return f"(low.{field} + {fraction} * (high.{field} - low.{field}))"

    return (
        join_lookup(segmented, endpoints, [*by, "grid_index"], "inner")
        .groupBy(columns(by))
        .agg(
            F.expr(
                f"sum(scatter + n * pow(sum_y / n - {interpolate('fitted')}, 2)) AS residual"
            ),
            F.expr(
                f"sum(n * (1 - 2 * {interpolate('leverage')} + {interpolate('gain')})) AS degrees"
            ),
        )
    )
