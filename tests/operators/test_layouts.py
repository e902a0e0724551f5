import pytest

from tallyhouse.operators.charts import facet_grid, with_line_residual
from tallyhouse.operators.sheets import average_sheet_measures
from tests.comparison import assert_rows

NAN = float("nan")


def test_facet_grid_rows_list_only_their_own_categories(spark):
    data = [
        ("N", 1, "oak", 9),
        ("N", 1, "elm", 2),
        ("N", None, "elm", 4),
        (None, 1, "oak", 7),
    ]
    schema = "`a.side` string, plot int, tree string, m int"
    df = spark.createDataFrame([*data, ("S", 2, "ash", None)], schema)
    columns = [
        "panel_row",
        "panel_column",
        "y_position",
        "tree",
        "count",
        "max",
        "height_share",
    ]
    assert_rows(
        facet_grid(df, "a.side", "plot", "tree", "m").select(*columns, "x_min"),
        [
            (1, 1, 1, "elm", 1, 2, 2 / 3, 2),
            (1, 1, 2, "oak", 1, 9, 2 / 3, 2),
            (1, 2, 1, "elm", 1, 4, 2 / 3, 2),
            (1, 2, 2, "oak", 0, None, 2 / 3, 2),
            (2, 1, 1, "oak", 1, 7, 1 / 3, 2),
            (2, 2, 1, "oak", 0, None, 1 / 3, 2),
        ],
    )


def test_line_residual_with_custom_slope_and_intercept(spark):
    points = [(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (1.0, NAN), (NAN, 1.0)]
    df = spark.createDataFrame(points, "`a.b` double, c double")
    expected_finite = [(3.0, 2.0, "above"), (5.0, 0.0, "on"), (7.0, -2.0, "below")]
    assert_rows(
        with_line_residual(df, "a.b", "c", slope=2, intercept=1).select(
            "line_y", "gap", "side"
        ),
        [*expected_finite, (3.0, None, None), (None, None, None)],
    )


def test_average_sheet_measures_with_custom_id_columns_and_separator(spark):
    sheet_df = spark.createDataFrame(
        [("mon", 1.0, 5, None), ("mon", 3.0, 7, None), (None, NAN, 9, None)],
        "`The.Day` string, `St. Ives.mid` double, `St. Ives.top` int, `Looe.mid` double",
    )
    expected_mid = [("St. Ives", "mid", 2, 2.0), ("Looe", "mid", 0, None)]
    assert_rows(
        average_sheet_measures(sheet_df, ["The.Day"], "."),
        [*expected_mid, ("St. Ives", "top", 3, 7.0)],
    )
    assert_rows(
        average_sheet_measures(sheet_df, ["The.Day"], ".", measure="mid"), expected_mid
    )
    with pytest.raises(ValueError, match="not identifiers"):
        average_sheet_measures(sheet_df, ["The.Day"], "-")
