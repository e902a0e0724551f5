"""Parallel-slopes regression: least squares of y on x with one intercept per category.

This is equivalent to one-hot encoding the category, but needs no dummy columns or design matrix.
The shared slope is the within-category sum of cross-products divided by the within-category sum of
squares, and each line passes through its category's means. A single aggregation handles any number
of levels or groups.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns
from tallyhouse.functions.parsing import null_if_empty
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.snapshots import Snapshot, snapshot
from tallyhouse.operators.summaries import pair_moments


@dataclass(frozen=True)
class ParallelLines:
    """A fitted model, stored as one row of training moments per level of a string category.

    The first level in code-point order is the baseline. Null and empty categories map to it.
    """

    x: str
    category: str
    levels: Snapshot

    @classmethod
    def fit(cls, df: DataFrame, x: str, y: str, category: str) -> "ParallelLines":
        """Fit the model to the rows whose x and y are finite."""
        input_df = _with_level(df, category)
        moments = snapshot(
            pair_moments(input_df, x, y, ["_level"]), baseline=F.min("_level")
        )
        return cls.from_table(
            _merge_baseline_moments(moments.rows, moments.metrics["baseline"]),
            x,
            category,
        )

    @classmethod
    def from_table(cls, table: DataFrame, x: str, category: str) -> "ParallelLines":
        """Restore a model from the output of ``to_table``."""
        levels = snapshot(
            table.withColumnRenamed("level", "_level"),
            train_rows=F.expr("coalesce(sum(n), 0)"),
            slope=F.expr("try_divide(sum(sxy), sum(sxx))"),
            baseline_x=F.min_by("mean_x", "_level"),
            baseline_y=F.min_by("mean_y", "_level"),
        )
        return cls(x, category, levels)

    def to_table(self) -> DataFrame:
        """Return the model as a DataFrame that can be saved."""
        return self.levels.rows.withColumnRenamed("_level", "level")

    @property
    def slope(self) -> float | None:
        """The shared slope, or ``None`` if no level has two distinct x values (no unique fit)."""
        return self.levels.metrics["slope"]

    def predict(
        self, df: DataFrame, output_col: str, *, unseen_as_baseline: bool = True
    ) -> DataFrame:
        """Add predictions to a batch or streaming DataFrame.

        Unseen levels use the baseline intercept if ``unseen_as_baseline`` is set, or else get null.
        """
        coefficients_df = _with_coefficients(
            _with_level(df, self.category), self, unseen_as_baseline
        )
        prediction = F.col("_intercept") + F.col("_slope") * column(self.x)
        return coefficients_df.select(
            *columns(df.columns), prediction.alias(output_col)
        )


def holdout_score(
    df: DataFrame, x: str, y: str, category: str, holdout_col: str
) -> DataFrame:
    """Fit on rows where ``holdout_col`` is false, and compute ``mse`` and ``r2`` where it is true.

    The squared error can be derived from the moments of the test rows, so fitting and scoring
    share a single scan of the input.
    """
    is_test = F.col("_is_test")
    input_df = _with_level(df, category).withColumn("_is_test", column(holdout_col))
    moments = snapshot(
        pair_moments(input_df, x, y, ["_is_test", "_level"]),
        baseline=F.min(F.when(~is_test, F.col("_level"))),
        test_mean=F.expr(
            "try_divide(sum(if(_is_test, n * mean_y, 0)), sum(if(_is_test, n, 0)))"
        ),
    )
    train_moments = _merge_baseline_moments(
        moments.rows.filter(~is_test), moments.metrics["baseline"]
    )
    model = ParallelLines.from_table(train_moments, x, category)
    test_moments = _with_coefficients(
        moments.rows.filter(is_test), model, unseen_as_baseline=True
    )

    ss_residual = F.expr("""sum(abs(syy - 2 * _slope * sxy + pow(_slope, 2) * sxx)
               + n * pow(mean_y - _intercept - _slope * mean_x, 2))""")
    offset = F.col("mean_y") - F.lit(moments.metrics["test_mean"])
    ss_total = F.sum(F.col("syy") + F.col("n") * offset * offset)
    return test_moments.agg(
        F.lit(model.levels.metrics["train_rows"]).cast("bigint").alias("train_rows"),
        F.expr("coalesce(sum(n), 0) AS test_rows"),
        (ss_residual / F.sum("n")).alias("mse"),
        F.when(F.min("min_y") < F.max("max_y"), 1 - ss_residual / ss_total).alias("r2"),
    )


def fit_by_group(
    df: DataFrame, x: str, y: str, category: str, by: Sequence[str]
) -> DataFrame:
    """Fit one model per group and return its ``row_count``, ``slope`` and in-sample ``r2``."""
    levels = _with_pooled_means(pair_moments(df, x, y, [*by, category]), by)
    slope = "try_divide(sum(sxy), sum(sxx))"
    unexplained_fraction = (
        f"(sum(syy) - {slope} * sum(sxy)) / sum(syy + n * pow(mean_y - pooled_y, 2))"
    )
    return levels.groupBy(columns(by)).agg(
        F.sum("n").alias("row_count"),
        F.expr(f"{slope} AS slope"),
        F.expr(f"if(min(min_y) < max(max_y), 1 - {unexplained_fraction}, NULL) AS r2"),
    )


def _with_level(df: DataFrame, category: str) -> DataFrame:
    return df.withColumn("_level", null_if_empty(column(category).cast("string")))


def _merge_baseline_moments(moments: DataFrame, baseline: str | None) -> DataFrame:
    """Merge the moments of the null level into those of the baseline level."""
    filled_moments = moments.withColumn(
        "level", F.coalesce("_level", F.lit(baseline or ""))
    )
    return _pool_moments(filled_moments, ["level"])


def _with_coefficients(
    df: DataFrame, model: ParallelLines, unseen_as_baseline: bool
) -> DataFrame:
    """Add the ``_slope`` and ``_intercept`` for each row's ``_level``."""
    levels = model.levels
    slope = F.lit(model.slope).cast("double")
    intercept = F.col("mean_y") - slope * F.col("mean_x")
    intercepts = levels.projected(
        levels.rows.select("_level", intercept.alias("_intercept"))
    )
    baseline_intercept = F.lit(levels.metrics["baseline_y"]) - slope * F.lit(
        levels.metrics["baseline_x"]
    )
    fallback = baseline_intercept if unseen_as_baseline else F.lit(None)
    return join_lookup(df, intercepts, ["_level"]).withColumns(
        {"_slope": slope, "_intercept": F.coalesce("_intercept", fallback)}
    )


def _with_pooled_means(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(columns(by))
    group_size = F.sum("n").over(window)
    return moments.withColumns(
        {
            f"pooled_{axis}": F.expr(f"sum(n * mean_{axis})").over(window) / group_size
            for axis in "xy"
        }
    )


def _pool_moments(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Combine partial moments into the moments of each group's pooled observations."""
    agg_exprs = [
        "sum(n) AS n",
        "max(pooled_x) AS mean_x",
        "max(pooled_y) AS mean_y",
        "if(min(min_x) < max(max_x), sum(sxx + n * pow(mean_x - pooled_x, 2)), 0) AS sxx",
        "sum(sxy + n * (mean_x - pooled_x) * (mean_y - pooled_y)) AS sxy",
    ]
    return (
        _with_pooled_means(moments, by)
        .groupBy(columns(by))
        .agg(*map(F.expr, agg_exprs))
    )
