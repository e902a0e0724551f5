"""Binary classification on numeric features, with evaluation metrics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns, quote_identifier
from tallyhouse.operators.joins import with_global_aggregates


@dataclass(frozen=True)
class Classifier:
    """A logistic regression model, with the training means used to impute missing values."""

    means: dict[str, float]
    weights: list[float]
    intercept: float

    def probability(self) -> Column:
        """Return the positive-class probability as an expression that is never null."""
        terms = [
            f"{weight!r}D * {expr}"
            for weight, expr in zip(self.weights, _mean_centre_exprs(self.means))
        ]
        log_odds = F.nanvl(F.expr(" + ".join(terms)) + self.intercept, F.lit(0.0))
        return 1 / (1 + F.exp(-log_odds))


def fit_classifier(
    df: DataFrame,
    feature_cols: Sequence[str],
    is_positive: Column,
    reg_param: float = 0.01,
) -> Classifier:
    """Fit logistic regression with MLlib. Null and non-finite values are treated as missing.

    L2 regularisation (``reg_param``) keeps the fit stable when features are nearly collinear.
    """
    means_sql = ", ".join(
        f"coalesce(avg({_finite_or_null_expr(name)}), 0)" for name in feature_cols
    )
    row_count, mean_values = df.selectExpr("count(*)", f"array({means_sql})").first()
    means = dict(zip(feature_cols, mean_values))
    if row_count == 0:
        return Classifier(means, [0.0] * len(feature_cols), 0.0)
    training_df = df.select(
        array_to_vector(F.expr(f"array({', '.join(_mean_centre_exprs(means))})")).alias(
            "features"
        ),
        is_positive.cast("double").alias("label"),
    )
    model = LogisticRegression(family="binomial", regParam=reg_param, tol=1e-3).fit(
        training_df
    )
    return Classifier(means, model.coefficients.toArray().tolist(), model.intercept)


def confusion_matrix(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Count rows per actual and predicted class, and add the overall ``accuracy``."""
    counts_df = df.groupBy(columns([label_col, prediction_col])).agg(
        F.count("*").alias("row_count")
    )
    correct = F.when(
        column(label_col) == column(prediction_col), F.col("row_count")
    ).otherwise(0)
    return with_global_aggregates(
        counts_df, counts_df, accuracy=F.sum(correct) / F.sum("row_count")
    )


def _finite_or_null_expr(name: str) -> str:
    value = f"double({quote_identifier(name)})"
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def _mean_centre_exprs(means: dict[str, float]) -> list[str]:
    return [
        f"coalesce({_finite_or_null_expr(name)} - ({mean!r}D), 0D)"
        for name, mean in means.items()
    ]
