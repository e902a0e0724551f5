"""Test reports on small synthetic inputs against hand-calculated results."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.areas.admissions import standardised_admission_rates
from tallyhouse.plans.areas.boundaries import retired_area_nearest
from tallyhouse.plans.areas.returns import returns_on_current_map, vaccine_before_after
from tallyhouse.plans.areas.sql import NEAREST_SUCCESSORS_SQL
from tallyhouse.plans.infections.rates import survey_revisions
from tallyhouse.plans.sales.model import price_model_errors, price_model_predictions
from tallyhouse.plans.sales.prices import postcode_district_prices
from tallyhouse.plans.sales.repeat_sales import repeat_sales_index
from tallyhouse.plans.sales.sql import RESALES_SQL
from tallyhouse.plans.sales.star_schema import sales_star_schema
from tests.comparison import assert_matches_sql, assert_rows, run_sql, collect_values


@pytest.fixture
def write(small_dir, tmp_path):
    """Provide a Parquet writer that fills omitted columns with nulls and returns the directory."""

    def write_table(table, columns, *rows):
        schema = pq.read_schema(f"{small_dir}/{table}.parquet")
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), tmp_path / f"{table}.parquet"
        )
        return str(tmp_path)

    return write_table


def test_postcode_district_parsing_ignores_case_and_whitespace(spark, write):
    postcodes = [
        "QF2 8UT",
        "qf2 8ut",
        "QF28UT",
        "QC253FQ",
        " QC25 3FQ",
        "QF2",
        "UNKNOWN",
        None,
    ]
    input_dir = write(
        "price_paid", "postcode price", *zip(postcodes, map(str, range(10, 90, 10)))
    )
    assert_rows(
        postcode_district_prices(spark, input_dir).drop("q1", "q3"),
        [("QF2", 3, 20.0), ("QC25", 2, 45.0), (None, 3, 70.0)],
    )


def test_revisions_exclude_withheld_releases_and_unchanged_days(spark, write):
    first, second, third = (date(2021, 2, day) for day in (1, 8, 15))
    monday = date(2021, 1, 4)
    tuesday = date(2021, 1, 5)
    input_dir = write(
        "infection_survey",
        "study_id released_on survey_date capital__lower capital__central capital__upper",
        (1, first, monday, 0.1, 0.2, 0.3),
        (1, first, tuesday, 0.1, 0.2, 0.3),
        (1, second, monday, None, None, None),
        (1, third, monday, 0.4, 0.5, 0.6),
        (1, third, tuesday, 0.1, 0.2, 0.3),
    )
    assert_rows(
        survey_revisions(spark, input_dir), [(1, third, "capital", 2, 1, 0.15, 0.3, 1)]
    )


def test_vaccine_comparison_requires_before_and_after_rates(spark, write):
    input_dir = write(
        "area_returns",
        "org_code topic year_text item_count population",
        ("A", "measles", "1930", 300, 100_000),
        ("A", "measles", "1931", 50, 50_000),
        ("A", "measles", "1974", 50, 100_000),
        ("A", "smallpox", "1930", 9, 100_000),
        ("B", "measles", "1930", 9, 100_000),
    )
    assert_rows(
        vaccine_before_after(spark, input_dir), [("measles", "A", 200.0, 50.0, -0.75)]
    )


def test_retired_area_returns_are_mapped_to_nearest_current_area(spark, write):
    write(
        "health_areas",
        "object_id edition_year area_code easting northing",
        (1, 2018, "gone", 90, 0),
        (2, 2018, "west", 0, 0),
        (3, 2020, "west", 0, 0),
        (4, 2020, "east", 100, 0),
    )
    counts = {"gone": 1, "east": 10, "west": 100, "UNKNOWN": 1000}
    rows = [(code, "2018/19", "admissions", count) for code, count in counts.items()]
    input_dir = write("area_returns", "org_code year_text topic item_count", *rows)
    assert_rows(
        returns_on_current_map(spark, input_dir).drop("year_text", "topic"),
        [("east", 2, 1, 11), ("west", 1, 0, 100), (None, 1, 0, 1000)],
    )


def test_duplicate_area_uses_coordinates_from_latest_row(spark, write):
    input_dir = write(
        "health_areas",
        "object_id edition_year area_code easting northing",
        (1, 2018, "gone", 900, 900),
        (2, 2018, "gone", 0, 0),
        (3, 2020, "moved", 0, 1),
        (4, 2020, "moved", 900, 900),
        (5, 2020, "unplaced", 0, 2),
        (6, 2020, "unplaced", None, None),
        (7, 2020, "steady", 30, 40),
    )
    successors_df = retired_area_nearest(spark, input_dir)
    assert_rows(successors_df, [("gone", "steady", 50.0)])
    assert_matches_sql(successors_df, NEAREST_SUCCESSORS_SQL, input_dir)


def test_model_errors_reflect_constant_offset_in_holdout_prices(spark, write):
    def write_sales(offset_ids):
        rows = [
            (
                str(n),
                str(100 + 10 * (n % 2) + 7 * (str(n) in offset_ids)),
                f"200{n % 2}-01-01",
                "D",
            )
            for n in range(60)
        ]
        return write(
            "price_paid", "transaction_id price transaction_date property_type", *rows
        )

    holdout_ids = collect_values(
        price_model_predictions(spark, write_sales([])).select("transaction_id")
    )
    counts = [
        sum(int(sale_id) % 2 == parity for sale_id in holdout_ids) for parity in (0, 1)
    ]
    errors_df = price_model_errors(spark, write_sales(holdout_ids))
    assert_rows(
        errors_df,
        [(2000 + parity, "D", counts[parity], 7.0, 49.0, None) for parity in (0, 1)],
    )


def test_repeat_sales_index_tracks_resales_and_is_null_for_unlinked_years(spark, write):
    input_dir = write(
        "price_paid",
        "transaction_id postcode paon transaction_date price",
        ("a1", "A", "1", "2000-01-01", "50"),
        ("a2", "A", "1", "2000-06-01", "100"),
        *[("a3", "A", "1", "2001-01-01", "200")] * 2,
        ("b1", "A", "2", "2000-01-01", "100"),
        ("b2", "A", "2", "2001-01-01", "800"),
        ("c1", "A", "3", "2005-01-01", "100"),
        ("c2", "A", "3", "2006-01-01", "100"),
    )
    expected = [(2000, 2, 100.0), (2001, 2, 400.0), (2005, 1, None), (2006, 1, None)]
    assert_rows(repeat_sales_index(spark, input_dir), expected)


def test_repeat_sales_index_matches_regression_on_all_resales(
    spark, medium_dir, empty_dir
):
    sale_years, resale_years, log_growth = np.array(
        run_sql(RESALES_SQL, medium_dir)[1]
    ).T
    years = np.unique([sale_years, resale_years])
    design_matrix = (resale_years[:, None] == years) * 1.0 - (
        sale_years[:, None] == years
    )
    log_levels = [0, *np.linalg.lstsq(design_matrix[:, 1:], log_growth)[0]]
    expected = [
        (int(year), int(pair_count), 100 * math.exp(log_level))
        for year, pair_count, log_level in zip(
            years, abs(design_matrix).sum(axis=0), log_levels
        )
    ]
    assert_rows(repeat_sales_index(spark, medium_dir), expected)
    assert_rows(repeat_sales_index(spark, empty_dir), [])


def test_date_dimension_fills_gaps_and_is_overwritten_on_rerun(spark, write, tmp_path):
    for sale_dates in (["1999-01-01"], ["2020-02-28", "2020-03-01", None]):
        input_dir = write(
            "price_paid", "transaction_id transaction_date", *zip("abc", sale_dates)
        )
        sales_star_schema(spark, input_dir, f"{tmp_path}/star")
    calendar_df = spark.read.parquet(f"{tmp_path}/star/calendar").select("date_key")
    assert_rows(calendar_df, zip([0, 20200228, 20200229, 20200301]))


def test_standardised_admission_rates_adjust_for_age(spark):
    # Four people per decile: three are "old" in the first decile, and one in each of the others.
    people = [(n, "old" if n < 3 or n % 4 == 0 else "young", n) for n in range(40)]
    admissions = [
        (n, date(2000, 3, 31)) for n, age_group, _ in people if age_group == "old"
    ]
    rates_df = standardised_admission_rates(
        spark.createDataFrame(people, "person_id long, age_group string, wealth int"),
        spark.createDataFrame(
            [*admissions, (99, date(2005, 1, 1))], "person_id long, admitted_on date"
        ),
    )
    other_deciles = [
        ("1999/00", decile, 4, 1, 25_000.0, 30_000.0, 1.0) for decile in range(2, 11)
    ]
    assert_rows(
        rates_df, [("1999/00", 1, 4, 3, 75_000.0, 30_000.0, 1.0), *other_deciles]
    )
