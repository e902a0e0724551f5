"""Tests for the parsing functions. All malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.functions import parsing
from tests.comparison import assert_column_mapping

NAN, INF = float("nan"), float("inf")


def test_whole_number_accepts_sign_and_surrounding_spaces(spark):
    valid = {"12": 12, " -12 ": -12, "+007": 7, "2147483647": 2**31 - 1}
    invalid = [
        "12.0",
        "1,000",
        "1e3",
        "\t12",
        "12\n",
        "1 2",
        "3000000000",
        "١٢",
        "-",
        "",
        None,
    ]
    assert_column_mapping(
        spark, parsing.whole_number, {**valid, **dict.fromkeys(invalid)}
    )


def test_whole_number_supports_bigint(spark):
    cases = {"3000000000": 3_000_000_000, str(2**63): None}
    assert_column_mapping(
        spark, lambda name: parsing.whole_number(name, "bigint"), cases
    )


def test_scientific_whole_number_preserves_precision(spark):
    valid = {
        "1.23457e+06": 1_234_570,
        " 12. ": 12,
        "100e-2": 1,
        "0e999": 0,
        "-.5E1": -5,
    }
    valid["9.223372036854775807e18"] = 2**63 - 1
    invalid = [
        "1.5",
        "1e-40",
        "1." + "0" * 30 + "1",
        "1e19",
        "1e999999999999",
        "NaN",
        "1d",
        "e1",
        "",
    ]
    assert_column_mapping(
        spark, parsing.scientific_whole_number, {**valid, **dict.fromkeys(invalid)}
    )


@given(
    st.lists(
        st.from_regex(
            r"-?[0-9]{1,6}(\.[0-9]{0,4})?(e[+-]?[0-2]?[0-9])?", fullmatch=True
        ),
        min_size=40,
        max_size=60,
    )
)
def test_scientific_whole_number_matches_decimal_arithmetic(spark, texts):
    def parse_with_decimal(text):
        value = Decimal(text)
        return int(value) if value == int(value) and abs(value) < 2**63 else None

    assert_column_mapping(
        spark,
        parsing.scientific_whole_number,
        {text: parse_with_decimal(text) for text in texts},
    )


def test_parse_leading_number_truncates_without_rounding(spark):
    valid = {"81.97 (80.1-83.2)": 81.9, "100.31": 100.0, " 81.97": 81.0, ".125": 0.125}
    invalid = ["81 (79-83)", "81·97", "-1.5", "1e2", "n/a", ".", "", None]
    assert_column_mapping(
        spark,
        lambda name: parsing.parse_leading_number(name, 4),
        {**valid, **dict.fromkeys(invalid)},
    )


def test_leading_year_ignores_trailing_text(spark):
    cases = {"1961 (p)": 1961, "2018/19": 2018, " 1961": None, "196": None}
    assert_column_mapping(spark, parsing.leading_year, cases)


def test_leading_date_requires_valid_full_iso_date(spark):
    valid = {
        "2020-02-29 00:00": date(2020, 2, 29),
        "2020-01-05 or so": date(2020, 1, 5),
    }
    invalid = [
        "2021-02-29",
        "2020-1-5",
        "2020",
        " 2020-01-05",
        "05/01/2020",
        "0000-01-01",
        None,
    ]
    assert_column_mapping(
        spark, parsing.leading_date, {**valid, **dict.fromkeys(invalid)}
    )


def test_day_first_date_requires_four_digit_year(spark):
    invalid = [
        "31/02/2020",
        "12/09/20",
        "2/9/2020",
        "12/09/2020 ",
        "2020-09-12",
        "TBC",
        None,
    ]
    cases = {"12/09/2020": date(2020, 9, 12), **dict.fromkeys(invalid)}
    assert_column_mapping(spark, parsing.day_first_date, cases)


def test_minute_timestamp_preserves_time_in_dst_gap(spark):
    valid = {
        "2021-03-28 01:30": datetime(2021, 3, 28, 1, 30),
        "2003-04-14": datetime(2003, 4, 14),
    }
    invalid = [
        "2003-04-14 25:00",
        "2003-04-14 10:00:00",
        "2003-04-14T10:00",
        "2003-04-31",
        None,
    ]
    assert_column_mapping(
        spark, parsing.minute_timestamp, {**valid, **dict.fromkeys(invalid)}
    )


def test_finite_returns_null_for_nan_and_infinity(spark):
    cases = {-1.5: -1.5, 1e308: 1e308, NAN: None, INF: None, -INF: None, None: None}
    assert_column_mapping(spark, parsing.finite, cases, "double")


def test_require_converted_allows_null_and_raises_on_invalid_value(spark):
    def parse_strict(name):
        return parsing.require_converted(parsing.whole_number(name), name)

    assert_column_mapping(spark, parse_strict, {"1": 1, None: None})
    with pytest.raises(Exception, match="Cannot convert the.value: POA"):
        assert_column_mapping(spark, parse_strict, {"POA": None})
