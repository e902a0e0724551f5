"""Test CSV reading and parsing on synthetic inputs, some of them deliberately malformed."""

import csv
import itertools
from datetime import date, datetime

import pytest

from tallyhouse.sources.csv_files import (
    BYTE_ORDER_MARK,
    read_csv,
    read_csv_as_text,
    read_headerless_csv,
)
from tallyhouse.sources.csv_lines import parse_lines_permissive, parse_lines
from tallyhouse.sources.csv_types import read_typed_csv
from tests.comparison import assert_rows


def parse_line_strictly(line):
    """Parse a CSV line with a state machine; return None for empty input or malformed quoting."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare"
    return None if state == "quoted" or not line else fields


def test_parser_matches_reference_state_machine_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for size in range(9)
        for chars in itertools.product('",a', repeat=size)
    ]
    expected = []
    for line in lines:
        fields = parse_line_strictly(line)
        values = (
            [field or None for field in fields]
            if fields and len(fields) == 2
            else [None, None]
        )
        expected.append((line, fields and len(fields), *values))
    df = spark.createDataFrame(zip(lines), "line string")
    assert_rows(parse_lines_permissive(df, "line", ["first", "second"]), expected)


def test_parser_preserves_long_fields_and_backslashes(spark):
    long_text = 'é\\"\n,' * 100_000
    line = '"' + long_text.replace('"', '""') + '", b\\'
    df = spark.createDataFrame([(line,), ("," * 100_000,), (None,)], "line string")
    assert_rows(parse_lines(df, "line", ["a", "b"]).drop("line"), [(long_text, " b\\")])


@pytest.mark.parametrize("multiline", [False, True])
def test_headerless_csv_preserves_raw_values(spark, tmp_path, multiline):
    rows = [(' a "b" ', "c\\", "NA"), ("#d,e", None, "Étoile" + "\nmore" * multiline)]
    with open(tmp_path / "sales.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows(rows)
    df = read_headerless_csv(
        spark, tmp_path.as_uri(), ["a", "b", "c"], multiline=multiline
    )
    assert_rows(df, rows)


@pytest.mark.parametrize("misfit", ["1,2,3,4", "1,2"])
def test_wrong_field_count_raises_or_is_captured_as_corrupt_record(
    spark, tmp_path, misfit
):
    (tmp_path / "a.csv").write_text(f"x,y,z\n{misfit}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_headerless_csv(spark, str(tmp_path), ["a", "b", "c"]).select("a").collect()
    df = read_headerless_csv(spark, str(tmp_path), ["a", "b", "c"], misfits_to="text")
    assert_rows(df.select("a", "text"), [("x", None), ("1", misfit)])


@pytest.mark.parametrize("multiline", [False, True])
def test_columns_are_resolved_by_name_after_byte_order_mark(spark, tmp_path, multiline):
    for filename, line in [("a.csv", "x,1,2,"), ("b.csv", ",3,4,")]:
        (tmp_path / filename).write_text(
            f"{BYTE_ORDER_MARK}name,unused,the.id,\r\n{line}\r\n"
        )
    df = read_csv(
        spark, str(tmp_path), "`the.id` int, name string", multiline=multiline
    )
    assert_rows(df, [(2, "x"), (4, None)])


@pytest.mark.parametrize("multiline", [False, True])
def test_quoted_header_is_parsed_after_byte_order_mark(spark, tmp_path, multiline):
    (tmp_path / "a.csv").write_text(f'{BYTE_ORDER_MARK}"id","name",\n1,x,\n')
    df = read_csv_as_text(spark, str(tmp_path), multiline=multiline)
    assert (df.columns, df.count()) == (["id", "name"], 1)
    assert_rows(df, [("1", "x")])


def test_multiple_unnamed_columns_are_dropped_but_raise_in_multiline_mode(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("id,,name,,\n1,,x,,\n")
    assert_rows(read_csv_as_text(spark, str(tmp_path)), [("1", "x")])
    with pytest.raises(ValueError, match="one column without a heading"):
        read_csv_as_text(spark, str(tmp_path), multiline=True)


def test_missing_column_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,other\n1,2\n")
    with pytest.raises(ValueError, match=r"lacks the columns \['name'\]"):
        read_csv(spark, str(tmp_path), "id int, name string")


@pytest.mark.parametrize(
    "second", ["b,a\n2,1\n", "a,b\n1,two\n"], ids=["other order", "wrong type"]
)
def test_column_order_or_type_mismatch_raises(spark, tmp_path, second):
    (tmp_path / "first.csv").write_text("a,b\n1,2\n")
    (tmp_path / "second.csv").write_text(second)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_schema_inference_considers_all_rows(spark, tmp_path):
    columns = {
        "whole": ("1", "-9223372036854775808", "bigint"),
        "too.large": ("1", "9223372036854775808", "double"),
        "mixed": ("1", "2.5e+03", "double"),
        "coded": ("1", "NA", "string"),
        "suffixed": ("1", "1d", "string"),
        "day": ("2020-02-29", "", "date"),
        "unreal": ("2020-02-29", "2021-02-29", "string"),
        "moment": ("2021-03-28 01:30:00", "", "timestamp_ntz"),
        "day or moment": ("2020-02-29", "2020-02-29 01:30:00", "string"),
        "time": ("12:45", "15:00", "string"),
        "late": ("", "7", "bigint"),
        "blank": ("", "", "string"),
    }
    repeated_row, last_row, expected_types = zip(*columns.values())
    lines = [",".join(columns), *[",".join(repeated_row)] * 3000, ",".join(last_row)]
    (tmp_path / "table.csv").write_text("\n".join(lines))

    typed_df = read_typed_csv(spark, str(tmp_path))
    assert typed_df.dtypes == list(zip(columns, expected_types))
    assert_rows(
        typed_df.select("whole", "mixed", "coded", "day", "moment").distinct(),
        [
            (1, 1.0, "1", date(2020, 2, 29), datetime(2021, 3, 28, 1, 30)),
            (-(2**63), 2500.0, "NA", None, None),
        ],
    )


def test_explicit_schema_overrides_inference(spark, tmp_path):
    (tmp_path / "table.csv").write_text("code,count\n007,1\n")
    assert_rows(
        read_typed_csv(spark, str(tmp_path), "code string, count int"), [("007", 1)]
    )


def test_headerless_schema_inference_keeps_first_rows_as_data(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,2020-01-31,x\n2,,y\n")
    (tmp_path / "b.csv").write_text('"2.5",2020-02-01,7\n')
    inferred_df = read_typed_csv(spark, str(tmp_path), header=False)
    assert inferred_df.dtypes == [("_c0", "double"), ("_c1", "date"), ("_c2", "string")]
    assert_rows(inferred_df.drop("_c1"), [(1.0, "x"), (2.0, "y"), (2.5, "7")])
    schema = "size float, day date, tag string"
    explicit_df = read_typed_csv(spark, str(tmp_path), schema, header=False)
    assert explicit_df.dtypes == [("size", "float"), ("day", "date"), ("tag", "string")]
