"""Ordinary least squares on numeric features, using a single aggregation over all rows.

MLlib's solver returns an arbitrary solution for a rank-deficient problem. Reports should show that
no unique fit exists, so this module computes the covariance matrix and checks its rank.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns
from tallyhouse.functions.parsing import finite
from tallyhouse.operators.rows import drop_null_rows

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_THRESHOLD = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A fitted model. Its intercept and coefficients are ``None`` if the fit is not unique."""

    intercept: float | None
    coefficients: dict[str, float | None]
    train_rows: int

    def prediction(self) -> Column:
        """Return the prediction as an expression over the features, for batch or streaming use."""
        terms = (
            column(name) * F.lit(weight) for name, weight in self.coefficients.items()
        )
        return sum(terms, F.lit(self.intercept).cast("double"))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and coefficients as a DataFrame of ``term`` and ``estimate``."""
        estimates = {"intercept": self.intercept, **self.coefficients}
        rows = [
            F.struct(
                F.lit(term).alias("term"),
                F.lit(estimate).cast("double").alias("estimate"),
            )
            for term, estimate in estimates.items()
        ]
        train_rows = F.lit(self.train_rows).cast("bigint")
        return spark.tvf.inline(F.array(rows)).withColumn("train_rows", train_rows)


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label_col: str
) -> LinearModel:
    """Fit an OLS model with an intercept, using rows where the label and features are finite."""
    return fit_candidate_models(df, {"all": features}, label_col)["all"]


def fit_candidate_models(
    df: DataFrame, feature_sets: Mapping[str, Sequence[str]], label_col: str
) -> dict[str, LinearModel]:
    """Fit one model per named feature set, all on the same rows and in a single pass."""
    all_features = list(dict.fromkeys(chain.from_iterable(feature_sets.values())))
    count, means, covariance = _compute_covariance_stats(df, [*all_features, label_col])
    models = {}
    for model_name, features in feature_sets.items():
        indices = [*map(all_features.index, features), len(all_features)]
        models[model_name] = _solve_normal_equations(
            features, count, means[indices], covariance[np.ix_(indices, indices)]
        )
    return models


def regression_metrics(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate predictions with ``mean_error`` (actual minus predicted), ``mse`` and ``r2``.

    ``r2`` is negative if predicting the mean label would do better, and null for constant labels.
    """
    actual = column(label_col).cast("double")
    error = actual - column(prediction_col)
    mse = F.avg(error * error)
    return df.groupBy(columns(by)).agg(
        F.count("*").alias("test_rows"),
        F.avg(error).alias("mean_error"),
        mse.alias("mse"),
        F.when(F.min(actual) < F.max(actual), 1 - mse / F.var_pop(actual)).alias("r2"),
    )


def _solve_normal_equations(
    features: Sequence[str], count: int, means: np.ndarray, covariance: np.ndarray
) -> LinearModel:
    """Solve the normal equations. The label comes last in ``means`` and ``covariance``."""
    variances = np.diag(covariance)[:-1]
    if (variances > 0).all():
        scale = np.sqrt(variances)
        correlation = covariance[:-1, :-1] / np.outer(scale, scale)
        if np.linalg.eigvalsh(correlation)[0] > COLLINEARITY_THRESHOLD:
            weights = np.linalg.solve(correlation, covariance[:-1, -1] / scale) / scale
            intercept = float(means[-1] - weights @ means[:-1])
            return LinearModel(intercept, dict(zip(features, weights.tolist())), count)
    return LinearModel(None, dict.fromkeys(features), count)


def _compute_covariance_stats(
    df: DataFrame, col_names: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, column means and covariance matrix of the complete rows.

    Values are shifted by a reference row before summing. This avoids catastrophic cancellation in
    columns with a large offset, such as years, and gives constant columns a variance of exactly 0.
    """
    num_cols = len(col_names)
    aliases = [f"v{position}" for position in range(num_cols)]
    numeric_df = df.select([finite(name).cast("double") for name in col_names]).toDF(
        *aliases
    )
    complete_df = drop_null_rows(numeric_df, aliases)
    reference_row = complete_df.first()
    if reference_row is None:
        return 0, np.zeros(num_cols), np.zeros((num_cols, num_cols))

    shifted_df = complete_df.select(
        [(F.col(name) - reference_row[name]).alias(name) for name in aliases]
    )
    upper_indices = np.triu_indices(num_cols)
    terms = [*aliases, *(f"v{i} * v{j}" for i, j in zip(*upper_indices))]
    count, *sums = shifted_df.selectExpr(
        "count(*)", *(f"sum({term})" for term in terms)
    ).first()
    shifted_means, mean_products = np.split(np.array(sums) / count, [num_cols])
    second_moments = np.empty((num_cols, num_cols))
    second_moments[upper_indices] = second_moments.T[upper_indices] = mean_products
    return (
        count,
        np.array(reference_row) + shifted_means,
        second_moments - np.outer(shifted_means, shifted_means),
    )
