"""Compare table versions and reconcile reported totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns
from tallyhouse.operators.columns import select_columns
from tallyhouse.operators.time_windows import Timeline, prior_period, period_to_date


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compare two versions of a table with unique, non-null keys.

    Returns each key's ``status`` (kept, retired or new), ``old_value`` and ``new_value``, plus a
    ``changed`` flag for keys present in both versions. The value comparison is null-safe.
    """
    before, after = (
        select_columns(df, [*keys, value_col], [*keys, f"{version}_value"]).withColumn(
            f"_{version}", F.lit(True)
        )
        for version, df in [("old", old_df), ("new", new_df)]
    )
    is_matched = F.col("_old") & F.col("_new")
    return before.join(after, list(keys), "full").select(
        *columns(keys),
        F.when(is_matched, "kept")
        .when(F.col("_old"), "retired")
        .otherwise("new")
        .alias("status"),
        "old_value",
        "new_value",
        F.when(is_matched, ~F.col("old_value").eqNullSafe(F.col("new_value"))).alias(
            "changed"
        ),
    )


def reconcile_reported_total(
    df: DataFrame, timeline: Timeline, amount_col: str, reported_total_col: str
) -> DataFrame:
    """Reconcile each period's amount with the change in a reported running total.

    Adds the recomputed ``running_total``, the ``stated_change`` since the previous period, its
    ``discrepancy`` from the amount, and a ``verdict``: fell, unknown, agrees or differs.
    """
    status = (
        F.when(F.col("stated_change") < 0, "fell")
        .when(F.col("discrepancy").isNull(), "unknown")
        .when(F.col("discrepancy") == 0, "agrees")
        .otherwise("differs")
    )
    return (
        df.withColumn("running_total", timeline.apply(period_to_date(), amount_col))
        .withColumn(
            "stated_change",
            column(reported_total_col)
            - timeline.apply(prior_period(1), reported_total_col),
        )
        .withColumn("discrepancy", F.col("stated_change") - column(amount_col))
        .withColumn("verdict", status)
    )
