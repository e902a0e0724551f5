from datetime import date

from pyspark.sql import functions as F

from tallyhouse.operators import charts, quality
from tallyhouse.operators.access import ColumnPolicy, mask_columns
from tallyhouse.operators.time_windows import (
    Timeline,
    rolling_window,
    prior_period,
    period_to_date,
    window_measures,
)
from tallyhouse.operators.words import count_words
from tests.comparison import assert_rows


def test_negative_segments_stack_separately_below_zero(spark):
    data = [(1, "a", 5), (1, "b", -2), (1, "c", 3), (1, "d", None), (1, None, -1)]
    df = spark.createDataFrame(data, "day int, country string, cases int")
    bounds = charts.stack_segments(df, ["day"], "country", "cases").drop("day", "cases")
    assert_rows(
        bounds,
        [("a", 0, 5), ("b", -2, 0), ("c", 5, 8), ("d", None, None), (None, -3, -2)],
    )


def test_levels_are_ordered_by_value_then_name_with_nulls_last(spark):
    df = spark.createDataFrame(
        [("a", None), ("c", 1), ("b", 1), (None, 1), ("d", 2)], "name string, v int"
    )
    ascending = charts.order_levels(df, "name", "level", by_value="v").rows.drop("v")
    assert_rows(ascending, [("b", 1), ("c", 2), (None, 3), ("d", 4), ("a", 5)])
    descending = charts.order_levels(
        df, "name", "level", by_value="v", reverse=True
    ).rows.drop("v")
    assert_rows(descending, [("d", 1), ("b", 2), ("c", 3), (None, 4), ("a", 5)])


def test_panel_grid_uses_two_columns_for_four_panels_and_three_for_five(spark):
    last_panels = [
        charts.wrap_panels(spark.range(count), "id").tail(1)[0][1:] for count in (4, 5)
    ]
    assert last_panels == [(4, 2, 2), (5, 2, 2)]


def test_windows_use_date_ranges_instead_of_row_offsets(spark):
    days = [date(2020, 1, 30), date(2020, 1, 31), date(2020, 2, 2)]
    df = spark.createDataFrame(
        list(zip("aaa", days, [1, 2, 4])), "area string, day date, cases long"
    )
    windows = {
        "before": prior_period(1),
        "three_days": rolling_window(3),
        "month": period_to_date("month"),
    }
    result = window_measures(df, Timeline(["area"], "day"), ["cases"], windows)
    assert_rows(
        result.select("amount", *windows),
        [(1, None, 1, 1), (2, 1, 3, 3), (4, None, 6, 4)],
    )


def test_custom_rules_are_checked_and_null_results_count_as_failures(spark):
    df = spark.createDataFrame(
        [(None, 1), (None, 1), (1, None), (2, -1)], "id int, amount int"
    )
    rules = {
        "amount.positive": F.col("amount") > 0,
        "one row each": quality.Unique(["id"]),
    }
    assert_rows(
        quality.check_rules(df, rules),
        [("amount.positive", 4, 2), ("one row each", 4, 1)],
    )


def test_masks_all_protected_columns_for_unknown_role(spark):
    df = spark.createDataFrame([(1, 2, "x")], "id int, `the.price` int, street string")
    policy = ColumnPolicy(["the.price", "street"], {"analyst": ["the.price"]})
    assert_rows(mask_columns(df, policy, "analyst"), [(1, 2, None)])
    masked = mask_columns(df, policy, "id")
    assert masked.dtypes == df.dtypes
    assert_rows(masked, [(1, None, None)])


def test_count_words_handles_duplicate_stop_words_and_unicode_case(spark):
    texts = spark.createDataFrame(
        [("The cat's 'hat', the HAT",), ("hat ΟΔΟΣ",), (None,)], "text string"
    )
    stop_words = spark.createDataFrame(
        [("the", "x"), ("the", "y"), (None, "z")], "word string, lexicon string"
    )
    counts = count_words(texts, "text", stop_words=stop_words)
    assert_rows(counts, [("cat's", 1, 1), ("hat", 3, 2), ("οδος", 1, 1)])
