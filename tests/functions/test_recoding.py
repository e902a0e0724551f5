from pyspark.sql import functions as F

from tallyhouse.functions import recoding
from tallyhouse.functions.names import column
from tallyhouse.plans.sales.records import TYPE_NAMES
from tests.comparison import assert_column_mapping


def test_replace_substrings_also_matches_inside_longer_values(spark):
    cases = {"T": "Terraced", "t": "t", "Z": "Z", "Flat": "Flatlat", None: None}
    assert_column_mapping(
        spark, lambda name: recoding.replace_substrings(name, TYPE_NAMES), cases
    )


def test_replace_substrings_applies_replacements_in_order(spark):
    replacements = {"a": "b", "b": "c", ".": "!"}
    assert_column_mapping(
        spark,
        lambda name: recoding.replace_substrings(name, replacements),
        {"ab.": "cc!"},
    )


def test_recode_ignoring_case_preserves_unmapped_values(spark):
    cases = {"T": "Terraced", "t": "Terraced", "T ": "T ", "Flat": "Flat", None: None}
    assert_column_mapping(
        spark, lambda name: recoding.recode_ignoring_case(name, TYPE_NAMES), cases
    )


def test_map_codes_returns_null_for_unmapped_values(spark):
    cases = {"T": "Terraced", "t": None, "Flat": None, None: None}
    assert_column_mapping(
        spark, lambda name: recoding.map_codes(name, TYPE_NAMES), cases
    )


def test_null_condition_returns_null_from_if_else_and_zero_from_to_indicator(spark):
    def apply_if_else_and_indicator(name):
        condition = column(name)
        return F.array(
            recoding.if_else(condition, 7, 8), recoding.to_indicator(condition)
        )

    assert_column_mapping(
        spark,
        apply_if_else_and_indicator,
        {True: [7, 1], False: [8, 0], None: [None, 0]},
        "boolean",
    )


def test_compare_labels_greater_equal_and_less(spark):
    def compare_to_one(name):
        return recoding.compare(name, 1, greater="W", equal="D", less="L")

    assert_column_mapping(
        spark, compare_to_one, {2: "W", 1: "D", 0: "L", None: None}, "int"
    )
