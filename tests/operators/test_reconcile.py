from datetime import date

from tallyhouse.operators.reconcile import compare_versions, reconcile_reported_total
from tallyhouse.operators.time_windows import Timeline
from tests.comparison import assert_rows


def test_compare_versions_distinguishes_null_value_from_missing_key(spark):
    schema = "`the.code` int, name string"
    old_df = spark.createDataFrame([(1, None), (2, None), (3, None)], schema)
    new_df = spark.createDataFrame([(1, None), (2, "Elm"), (4, None)], schema)
    assert_rows(
        compare_versions(old_df, new_df, ["the.code"], "name"),
        [
            (1, "kept", None, None, False),
            (2, "kept", None, "Elm", True),
            (3, "retired", None, None, None),
            (4, "new", None, None, None),
        ],
    )


def test_reported_total_is_reconciled_only_against_previous_month(spark):
    monthly_values = {1: (5, 5), 2: (2, 7), 3: (1, 9), 4: (None, 8), 6: (3, 11)}
    data = [(date(2020, month, 1), *values) for month, values in monthly_values.items()]
    df = spark.createDataFrame(data, "month date, tests int, so_far int")
    reconciled_df = reconcile_reported_total(
        df, Timeline([], "month", "month"), "tests", "so_far"
    )
    assert_rows(
        reconciled_df.selectExpr(
            "month(month)", "running_total", "discrepancy", "verdict"
        ),
        [
            (1, 5, None, "unknown"),
            (2, 7, 0, "agrees"),
            (3, 8, 1, "differs"),
            (4, 8, None, "fell"),
            (6, 11, None, "unknown"),
        ],
    )
