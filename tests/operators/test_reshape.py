import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.operators import reshape
from tests.comparison import assert_rows

CELL = st.none() | st.integers(-5, 5)


@given(st.lists(st.tuples(CELL, CELL), min_size=1, max_size=20))
def test_to_long_and_to_wide_round_trip(spark, cells):
    data = [(row_id, *pair) for row_id, pair in enumerate(cells)]
    wide_df = spark.createDataFrame(data, "`row.id` int, `Men 2010` int, `a.b` int")
    long_df = reshape.to_long(wide_df, ["row.id"])
    assert long_df.count() == 2 * len(cells)
    column_mapping = {name: name for name in wide_df.columns[1:]}
    restored_df = reshape.to_wide(long_df, ["row.id"], "name", "value", column_mapping)
    assert restored_df.columns == wide_df.columns
    assert_rows(restored_df, data)


def test_to_long_splits_value_column_names_into_parts(spark):
    wide_df = spark.createDataFrame(
        [("x", 1, None)], "id string, `Men 2010` int, `Women 2030` int"
    )
    long_df = reshape.to_long(
        wide_df,
        values=wide_df.columns[1:],
        names_to=["gender", "year"],
        read_name=str.split,
    )
    assert_rows(long_df, [("x", "Men", "2010", 1), ("x", "Women", "2030", None)])
    with pytest.raises(ValueError, match="does not split"):
        reshape.to_long(wide_df, [], names_to=["gender", "year"], read_name=str.split)


def test_to_long_casts_values_to_common_type(spark):
    wide_df = spark.createDataFrame([(1, 2.5)], "whole int, fraction double")
    assert_rows(reshape.to_long(wide_df, []), [("whole", 1.0), ("fraction", 2.5)])


def test_split_column_pads_with_nulls_and_drops_extra_parts(spark):
    df = spark.createDataFrame(
        [("a.b", 1), ("a", 2), ("a.b.c", 3), (None, 4)], "text string, n int"
    )
    expected = [("a", "b", 1), ("a", None, 2), ("a", "b", 3), (None, None, 4)]
    assert_rows(reshape.split_column(df, "text", ["left", "right"], "."), expected)


def test_split_column_splits_between_words_by_default(spark):
    df = spark.createDataFrame([("Été - 2010",)], "text string")
    assert_rows(reshape.split_column(df, "text", ["season", "year"]), [("Été", "2010")])


def test_to_wide_counts_conflicts_or_raises_with_key_when_strict(spark):
    data = [("H7", "a", 1), ("H7", "a", 1), ("H7", "b", 2), ("H8", "other", 3)]
    long_df = spark.createDataFrame(data, "id string, key string, value int")
    args = (long_df, ["id"], "key", "value", {"a": "a", "b": "b"})
    assert_rows(
        reshape.to_wide(*args, strict=False),
        [("H7", None, 2, 1), ("H8", None, None, 0)],
    )
    with pytest.raises(Exception, match='Several rows claim a cell of {"id":"H7"}'):
        reshape.to_wide(*args).select("b").collect()


def test_compare_periods_ignores_duplicates_and_other_periods(spark):
    data = [
        ("a", 1, 5),
        ("a", 1, 5),
        ("a", 2, 99),
        ("a", 3, 2),
        ("b", 3, 4),
        ("c", 2, 1),
    ]
    df = spark.createDataFrame(data, "id string, period int, value int")
    result = reshape.compare_periods(df, ["id"], "period", "value", 1, 3)
    assert_rows(result, [("a", 5, 2, -3), ("b", None, 4, None)])
