from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import measures, scales
from tallyhouse.functions.student_t import MAX_EXACT_DEGREES, t_multiplier, t_quantile
from tests.comparison import assert_column_mapping


def test_censor_bounds_are_inclusive(spark):
    cases = {-1: None, 0: 0, 10: 10, 11: None}
    assert_column_mapping(spark, lambda name: scales.censor(name, 0, 10), cases, "int")


def test_get_month_breaks_crosses_year_boundary():
    breaks = scales.get_month_breaks(date(2020, 11, 1), date(2021, 3, 1), 2)
    assert breaks == [date(2020, 11, 1), date(2021, 1, 1), date(2021, 3, 1)]


def test_floor_to_break_last_bin_has_no_upper_bound(spark):
    cases = {9: None, 10: 10, 19: 10, 999: 20, None: None}
    assert_column_mapping(
        spark, lambda name: scales.floor_to_break(name, [10, 20]), cases, "int"
    )


def test_percent_label_rounds_half_away_from_zero(spark):
    cases = {
        0.0123: "1.23%",
        0.01005: "1.01%",
        -0.00125: "-0.13%",
        12.5: "1250.00%",
        None: None,
    }
    assert_column_mapping(
        spark, scales.percent_label, {**cases, 1e30: "1" + "0" * 32 + ".00%"}, "double"
    )


def test_number_and_date_labels(spark):
    assert_column_mapping(
        spark, scales.thousands_label, {10_000: "10,000", None: None}, "int"
    )
    assert_column_mapping(
        spark, scales.year_label, {date(999, 1, 1): "0999", None: None}, "date"
    )
    assert_column_mapping(
        spark, scales.month_year_label, {date(2020, 9, 1): "Sep 20"}, "date"
    )
    assert_column_mapping(
        spark, scales.day_month_label, {date(2020, 9, 1): "01 Sep"}, "date"
    )


def test_weeks_run_from_monday_to_sunday(spark):
    monday = date(2020, 12, 28)
    cases = {
        monday: monday,
        date(2021, 1, 3): monday,
        date(2021, 1, 4): date(2021, 1, 4),
    }
    assert_column_mapping(spark, measures.week_start, cases, "date")


def test_rate_per_requires_positive_population(spark):
    cases = {2000: 2.5, 0: None, -1: None, None: None}
    assert_column_mapping(
        spark, lambda name: measures.rate_per(F.lit(5), name, 1000), cases, "int"
    )


def test_mercator_projection_has_equal_x_and_y_extents(spark):
    extent = pytest.approx(20_037_508.342789, abs=1e-4)
    assert_column_mapping(spark, measures.mercator_x, {180.0: extent, 0.0: 0}, "double")
    assert_column_mapping(
        spark, measures.mercator_y, {85.0511287798066: extent, 0.0: 0}, "double"
    )


def test_t_multiplier_matches_published_critical_values(spark):
    critical_values = {
        1: 12.7062047,
        2: 4.3026527,
        5: 2.5705818,
        30: 2.0422725,
        1000: 1.9623391,
    }
    critical_values[10**12] = 1.9599640
    cases = {
        degrees: pytest.approx(value, abs=1e-7)
        for degrees, value in critical_values.items()
    }
    assert_column_mapping(spark, t_multiplier, {**cases, 0: None, None: None}, "bigint")


@pytest.mark.parametrize("confidence", [0.9, 0.95, 0.99])
def test_t_multiplier_approximation_matches_exact_quantile_at_threshold(
    spark, confidence
):
    cases = {
        MAX_EXACT_DEGREES
        + 1: pytest.approx(t_quantile(MAX_EXACT_DEGREES + 1, confidence), rel=1e-10)
    }
    assert_column_mapping(
        spark, lambda name: t_multiplier(name, confidence), cases, "int"
    )
