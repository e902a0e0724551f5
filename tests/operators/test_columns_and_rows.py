from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators import columns, rows
from tests.comparison import assert_rows


@pytest.fixture
def flowers(spark):
    schema = "`Petal.Length` string, `2010` int, `odd `` name` string"
    return spark.createDataFrame([("12", 1, "a"), ("x", 2, None)], schema)


def test_rename_swaps_names(flowers):
    swapped_df = columns.rename(
        flowers, {"Petal.Length": "2010", "2010": "Petal.Length"}
    )
    assert_rows(
        columns.select_columns(swapped_df, ["Petal.Length", "2010"]),
        [(1, "12"), (2, "x")],
    )


def test_restructure_columns_drops_selects_and_renames(flowers):
    result = columns.restructure_columns(
        flowers,
        dropped=["Petal.Length"],
        renamed={"2010": "a.b"},
        picked=["odd ` name", "a.b"],
        new_names=["first", "second"],
    )
    assert result.columns == ["first", "second"]
    assert_rows(result, [("a", 1), (None, 2)])


@pytest.mark.parametrize(
    "mistake",
    [
        lambda df: columns.drop(df, ["Petal"]),
        lambda df: columns.rename(df, {"Petal": "x"}),
        lambda df: columns.rename(df, {"Petal.Length": "2010"}),
        lambda df: columns.insert(df, "2010", F.lit(1)),
        lambda df: columns.insert(df, "new", F.lit(1), 4),
    ],
)
def test_invalid_column_name_or_position_raises(flowers, mistake):
    with pytest.raises(ValueError):
        mistake(flowers)


def test_convert_columns_nulls_invalid_values_unless_strict(flowers):
    assert_rows(
        columns.convert_columns(flowers, {"Petal.Length": "int"}),
        [(12, 1, "a"), (None, 2, None)],
    )
    with pytest.raises(Exception, match="Cannot convert Petal.Length: x"):
        columns.convert_columns(flowers, {"Petal.Length": "int"}, strict=True).collect()


def test_chain_steps_applies_steps_in_order(flowers):
    clean = columns.chain_steps(
        lambda df: columns.insert(df, "copy", "2010", 0),
        lambda df: columns.drop(df, ["2010", "odd ` name"]),
    )
    assert_rows(flowers.transform(clean), [(1, "12"), (2, "x")])


@pytest.mark.parametrize("python_type", [None, "int"])
def test_derive_from_row_runs_as_expression_or_python_udf(flowers, python_type):
    result = columns.derive_from_row(
        flowers,
        "double",
        lambda row: row["2010"] * 2,
        position=1,
        python_type=python_type,
    )
    assert_rows(result, [("12", 2, 1, "a"), ("x", 4, 2, None)])


def test_align_to_schema_puts_schema_columns_first_ignoring_case(spark):
    df = spark.createDataFrame([("y", 2)], "new string, ID int")
    aligned_df = columns.align_to_schema(df, StructType.fromDDL("id int, old date"))
    assert aligned_df.dtypes == [("id", "int"), ("old", "date"), ("new", "string")]
    assert_rows(aligned_df, [(2, None, "y")])


def test_exclude_value_keeps_nulls(spark):
    df = spark.createDataFrame([("O",), (None,), ("D",)], "code string")
    assert_rows(rows.exclude_value(df, "code", "O"), [(None,), ("D",)])


def test_filters_cast_value_to_column_type(spark):
    data = [("2010", date(2021, 2, 1)), ("n/a", date(2021, 2, 2))]
    df = spark.createDataFrame(data, "year string, day date")
    assert_rows(rows.filter_by_values(df, "year", 2010, 2030), data[:1])
    assert_rows(rows.filter_greater_than(df, "day", "2021-02-01"), data[1:])


def test_drop_null_rows_preserves_column_order(flowers):
    assert_rows(
        rows.drop_null_rows(flowers, ["odd ` name", "Petal.Length"]), [("12", 1, "a")]
    )


def test_append_unions_by_name_and_optionally_deduplicates(spark):
    first_df = spark.createDataFrame([(1, None), (1, None)], "a int, b int")
    second_df = spark.createDataFrame([(None, 1), (1, None)], "b int, a int")
    assert_rows(rows.append(first_df, second_df, distinct=True), [(1, None), (None, 1)])
    assert_rows(
        rows.deduplicate_with_count(rows.append(first_df, second_df)),
        [(1, None, 3), (None, 1, 1)],
    )


def test_get_latest_records_returns_entire_row_including_nulls(spark):
    data = [("old", 1, 1, 9), (None, 1, 2, 1), ("only", None, 1, 1)]
    df = spark.createDataFrame(data, "value string, id int, month int, line int")
    assert_rows(rows.get_latest_records(df, ["id"], ["month", "line"]), data[1:])
