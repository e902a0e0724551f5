"""Penalised cubic splines per group (Eilers and Marx, 1996) with automatic smoothness selection.

Knots are placed at quantiles of x, so the curve is flexible where the data are dense, even with
extreme outliers. Spark aggregates each group to a few sufficient statistics per segment between
knots. Only those are passed to NumPy, which selects the penalty by restricted maximum likelihood
(REML; Wood, 2011).
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import columns
from tallyhouse.operators.distributions import describe
from tallyhouse.operators.joins import join_lookup, join_on
from tallyhouse.operators.snapshots import snapshot
from tallyhouse.operators.summaries import select_finite_pairs, pair_moments
from tallyhouse.operators.trends import (
    BAND_COLUMNS,
    GRID_POINTS,
    expand_to_grid,
    with_confidence_band,
)

# Pickle the solver by value so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Extra knots in both tails keep most observations out of a long segment that ends at an outlier.
_OUTER_QUANTILES = (0.002, 0.01, 0.99, 0.998)

# Candidate penalties, scaled so that 1 weights the penalty and the data equally.
_PENALTIES = np.logspace(-9, 9, 361)

_FIT_SCHEMA = "fitted array<double>, std_error array<double>, effective_df double"


def spline_trend(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    *,
    least_pairs: int = 1000,
    segments: int = 30,
    points: int = GRID_POINTS,
    confidence: float = 0.95,
) -> DataFrame:
    """Fit a spline per group and return it with its standard error and confidence band.

    Groups with fewer than ``least_pairs`` pairs are dropped. x is split into ``segments``
    equal-frequency intervals. ``effective_df`` is the effective degrees of freedom of the fit; a
    straight line has 2.
    """
    pairs_df = select_finite_pairs(df, x, y, by)
    eligible_df = pair_moments(pairs_df, "x", "y", by).where(
        f"n >= {max(least_pairs, 4)} AND sxx > 0"
    )
    probabilities = sorted(
        [*(step / segments for step in range(segments + 1)), *_OUTER_QUANTILES]
    )
    quantiles = {
        f"knot_{index}": probability for index, probability in enumerate(probabilities)
    }
    knots_df = describe(pairs_df, "x", by, quantiles).select(
        *columns(by), F.sort_array(F.array_distinct(F.array(*quantiles))).alias("knots")
    )
    groups = snapshot(join_on(eligible_df, knots_df, by))

    segmented_df = join_lookup(pairs_df, groups, by, "inner").selectExpr(
        "*",
        "least(size(filter(knots, knot -> knot <= x)), size(knots) - 1) - 1 AS segment",
        "(x - knots[segment]) / (knots[segment + 1] - knots[segment]) AS t",
    )
    sum_exprs = [f"sum(1D{' * t' * power})" for power in range(7)]
    sum_exprs += [f"sum((y - mean_y){' * t' * power})" for power in range(4)]
    sums_df = (
        segmented_df.groupBy(*columns(by), "segment")
        .agg(F.expr(f"array(segment, {', '.join(sum_exprs)}) AS sums"))
        .groupBy(columns(by))
        .agg(F.flatten(F.sort_array(F.collect_list("sums"))).alias("sums"))
    )

    @F.pandas_udf(_FIT_SCHEMA)
    def fit(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = [_fit_group(*group, points) for group in zip(*batch)]
            yield pd.DataFrame(fits, columns=["fitted", "std_error", "effective_df"])

    fit_result = fit("sums", "knots", "n", "syy")
    fitted_df = join_on(groups.rows, sums_df, by).withColumn("fit", fit_result)
    curve_df = expand_to_grid(fitted_df, points).selectExpr(
        "*",
        "mean_y + fit.fitted[grid_index] AS fitted",
        "fit.std_error[grid_index] AS std_error",
        "fit.effective_df",
    )
    band_df = with_confidence_band(
        curve_df, F.col("n") - F.col("effective_df"), confidence
    )
    return band_df.select(*columns(by), *BAND_COLUMNS, "effective_df")


def _basis_coefficients(padded_knots: np.ndarray) -> np.ndarray:
    """Return the four B-splines that overlap each segment, as coefficients of 1, t, t^2 and t^3."""
    left = np.arange(3, len(padded_knots) - 4)
    coeffs = np.tile(np.eye(1, 4), (len(left), 1, 1))
    for degree in range(1, 4):
        first = left[:, None] + np.arange(1 - degree, 1)
        support = (padded_knots[first + degree] - padded_knots[first])[:, :, None]
        offset = padded_knots[left, None] - padded_knots[first]
        width = padded_knots[left + 1] - padded_knots[left]
        weighted = offset[:, :, None] * coeffs + width[:, None, None] * np.roll(
            coeffs, 1, axis=2
        )
        weighted = weighted / support
        zeros = np.zeros((len(left), 1, 4))
        coeffs = np.hstack([coeffs - weighted, zeros]) + np.hstack([zeros, weighted])
    return coeffs


def _second_difference_matrix(padded_knots: np.ndarray) -> np.ndarray:
    """Build the matrix giving each control point's offset from the line between its neighbours."""
    gaps = padded_knots[4:-1] - padded_knots[1:-4]
    weight = (gaps[:-1] / (gaps[:-1] + gaps[1:]))[:, None]
    identity = np.eye(len(gaps) + 1)
    return (1 - weight) * identity[:-2] - identity[1:-1] + weight * identity[2:]


def _grid_basis(knots: np.ndarray, coeffs: np.ndarray, points: int) -> np.ndarray:
    """Evaluate every B-spline on an evenly spaced grid."""
    basis = np.zeros((points, len(coeffs) + 3))
    for row, x in zip(basis, np.linspace(knots[0], knots[-1], points)):
        segment = np.searchsorted(knots[1:-1], x, "right")
        t = (x - knots[segment]) / (knots[segment + 1] - knots[segment])
        row[segment : segment + 4] = coeffs[segment] @ t ** np.arange(4)
    return basis


def _normal_equations(
    sums: np.ndarray, coeffs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    basis_size = len(coeffs) + 3
    gram = np.zeros((basis_size, basis_size))
    rhs = np.zeros(basis_size)
    for row in np.reshape(sums, (-1, 12)):
        segment = int(row[0])
        power_sums = row[1:8]
        cross_sums = row[8:]
        span = slice(segment, segment + 4)
        local_basis = coeffs[segment]
        gram[span, span] += (
            local_basis @ power_sums[np.add.outer(range(4), range(4))] @ local_basis.T
        )
        rhs[span] += local_basis @ cross_sums
    return gram, rhs


def _fit_group(
    sums: np.ndarray, knots: np.ndarray, n: int, syy: float, points: int
) -> tuple[np.ndarray, np.ndarray, float]:
    padded_knots = np.pad(knots, 3, "edge")
    coeffs = _basis_coefficients(padded_knots)
    diff_matrix = _second_difference_matrix(padded_knots)
    gram, rhs = _normal_equations(sums, coeffs)
    grid_basis = _grid_basis(knots, coeffs, points)
    basis_size = len(rhs)
    penalty_matrix = (
        diff_matrix.T @ diff_matrix * (np.trace(gram) / np.sum(diff_matrix**2))
    )

    # Diagonalise both matrices simultaneously to avoid a linear solve per candidate penalty.
    whitening = np.linalg.inv(np.linalg.cholesky(gram + penalty_matrix)).T
    eigenvalues, rotation = np.linalg.eigh(whitening.T @ gram @ whitening)
    eigenvalues = eigenvalues.clip(0, 1)
    eigenvectors = whitening @ rotation
    eigenvalues[-2:] = 1  # Straight lines are not penalised.
    projected_rhs = eigenvectors.T @ rhs

    diagonals = eigenvalues + np.outer(_PENALTIES, 1 - eigenvalues)
    penalised_rss = np.maximum(
        syy - (projected_rhs**2 / diagonals).sum(axis=1), np.finfo(float).tiny
    )
    cost = (n - 2) * np.log(penalised_rss) + np.log(diagonals).sum(axis=1)
    best_index = np.argmin(cost - (basis_size - 2) * np.log(_PENALTIES))

    diagonal = diagonals[best_index]
    projected_basis = grid_basis @ eigenvectors
    variance = (
        penalised_rss[best_index]
        / (n - 2)
        * (projected_basis**2 / diagonal).sum(axis=1)
    )
    return (
        projected_basis @ (projected_rhs / diagonal),
        np.sqrt(variance),
        float(np.sum(eigenvalues / diagonal)),
    )
