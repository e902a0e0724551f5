"""Compare reports with their reference SQL and check that their physical plans scale."""

import re

import pytest

from tallyhouse.catalogue import get_all_reports
from tallyhouse.plans import answers, profiles
from tallyhouse.plans.areas import sql as areas
from tallyhouse.plans.cases import sql as cases
from tallyhouse.plans.infections import sql as infections
from tallyhouse.plans.league import sql as league
from tallyhouse.plans.lifespans import sql as lifespans
from tallyhouse.plans.points import sql as points
from tallyhouse.plans.sales import sql as sales
from tests.comparison import assert_matches_sql, get_physical_plan

REPORTS = get_all_reports()

REFERENCE_SQL = {
    "price_paid_wrangle": sales.WRANGLED_LINES_SQL,
    "price_paid_append": sales.APPENDED_SALES_SQL,
    "csv_quarantine": sales.LINE_VALIDATION_SQL,
    "price_paid_merge_updates": sales.MERGED_SALES_SQL,
    "summary_incremental_refresh": sales.MONTHLY_SUMMARY_SQL,
    "price_paid_explore": sales.SALES_BREAKDOWNS_SQL,
    "town_type_pivot": sales.TOWN_TYPE_COUNTS_SQL,
    "sales_window_measures": sales.MONTHLY_MEASURES_SQL,
    "property_type_recodes": sales.TYPE_RECODES_SQL,
    "row_function_column": sales.SALE_LABELS_SQL,
    "price_paid_column_mask": sales.SALES_PER_ROLE_SQL,
    "price_paid_rule_check": sales.RULE_FAILURES_SQL,
    "top_priced_sales": sales.MOST_EXPENSIVE_SALES_SQL,
    "price_rank_positions": sales.PRICE_RANKS_SQL,
    "town_year_prices": sales.TOWN_YEAR_PRICES_SQL,
    "postcode_district_prices": sales.POSTCODE_DISTRICT_PRICES_SQL,
    "price_against_town_median": sales.PRICES_AGAINST_MEDIAN_SQL,
    "facet_grid_layout": sales.PRICE_PANELS_SQL,
    "sales_star_schema": sales.STAR_SCHEMA_SQL,
    "price_boxplots": sales.PRICE_BOXPLOTS_SQL,
    "price_boxplot_outliers": sales.PRICE_OUTLIERS_SQL,
    "price_histogram": sales.PRICE_HISTOGRAM_SQL,
    "price_features_one_hot": sales.MODEL_FEATURES_SQL,
    "price_model_predictions": sales.HELD_OUT_PREDICTIONS_SQL,
    "price_model_by_town": sales.TOWN_MODELS_SQL,
    "price_model_errors": sales.HELD_OUT_ERRORS_SQL,
    "league_table_staged": league.DISTINCT_RESULT_TOTALS_SQL,
    "league_table_by_date": league.STANDINGS_BY_DATE_SQL,
    "match_team_results": league.TEAM_RESULTS_SQL,
    "team_stat_totals": league.TEAM_STATISTICS_SQL,
    "league_home_away_split": league.HOME_AND_AWAY_SQL,
    "match_validation": league.MATCH_VALIDATION_ERRORS_SQL,
    "case_line_series": cases.CASE_LINES_SQL,
    "case_start_end": cases.START_AND_END_SQL,
    "case_reveal_frames": cases.REVEAL_FRAMES_SQL,
    "case_reference_lines": cases.LOCKDOWN_SIDES_SQL,
    "case_step_buckets": cases.AXIS_BUCKETS_SQL,
    "case_window_measures": cases.DAILY_MEASURES_SQL,
    "reconcile_running_tests": cases.RECONCILED_TESTS_SQL,
    "case_weekly_rates": cases.WEEKLY_RATES_SQL,
    "survey_tidy": infections.TIDY_RATES_SQL,
    "survey_estimate_bands": infections.ESTIMATE_BANDS_SQL,
    "survey_threshold_compare": infections.ALERT_LEVEL_SIDES_SQL,
    "survey_revisions": infections.REVISIONS_SQL,
    "lifespan_tidy": lifespans.TIDY_LIFESPANS_SQL,
    "lifespan_gender_pivot": lifespans.GENDER_GAPS_SQL,
    "lifespan_country_order": lifespans.COUNTRY_ORDER_SQL,
    "lifespan_dumbbells": lifespans.DUMBBELLS_SQL,
    "lifespan_mean_quadrants": lifespans.MEAN_QUADRANTS_SQL,
    "lifespan_median_quadrants": lifespans.MEDIAN_QUADRANTS_SQL,
    "lifespan_facet_grid": lifespans.FACET_GRID_SQL,
    "index_by_continent": lifespans.CONTINENT_INDEX_SQL,
    "lifespan_index_correlation": lifespans.INDEX_CORRELATION_SQL,
    "area_code_reconcile": areas.CODE_CHANGES_SQL,
    "area_points_mercator": areas.MERCATOR_POINTS_SQL,
    "retired_area_nearest": areas.NEAREST_SUCCESSORS_SQL,
    "returns_pivot_guard": areas.TOPIC_PIVOT_SQL,
    "rate_per_population": areas.PRESCRIPTION_RATES_SQL,
    "intervention_summary": areas.YEARLY_DISEASE_RATES_SQL,
    "vaccine_before_after": areas.RATES_AROUND_VACCINE_SQL,
    "returns_on_current_map": areas.CURRENT_AREA_TOTALS_SQL,
    "orphan_returns": areas.ORPHAN_RETURNS_SQL,
    "hierarchy_paths": areas.HIERARCHY_PATHS_SQL,
    "hierarchy_row_filter": areas.RETURNS_PER_VIEWER_SQL,
    "hierarchy_rollup": areas.HIERARCHY_TOTALS_SQL,
    "paired_stats": points.PAIRED_STATISTICS_SQL,
    "facet_wrap_panels": points.WRAPPED_PANELS_SQL,
    "reference_line_gaps": points.LINE_GAPS_SQL,
    "word_frequency": answers.WORD_FREQUENCY_SQL,
    "table_profile": profiles.TABLE_PROFILE_SQL,
}

# Reports that choose their execution strategy based on data size.
SIZE_DEPENDENT_REPORTS = [
    "facet_grid_layout",
    "hierarchy_paths",
    "league_table_by_date",
    "price_against_town_median",
    "price_boxplots",
    "price_histogram",
    "price_paid_merge_updates",
    "price_rank_positions",
    "rate_per_population",
    "summary_incremental_refresh",
    "town_year_prices",
]

ROW_WISE_REPORTS = [
    "area_points_mercator",
    "lifespan_gender_pivot",
    "lifespan_tidy",
    "match_team_results",
    "price_features_one_hot",
    "price_paid_column_mask",
    "price_paid_wrangle",
    "property_type_recodes",
    "reference_line_gaps",
    "row_function_column",
    "survey_tidy",
]

# Matches Python/pandas UDFs, Cartesian or nested loop joins, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Python|Pandas|CartesianProduct|NestedLoop|Window .*\n(.*Sort .*\n)?.*SinglePartition"
)


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the physical plan before each checkpoint, since checkpointing truncates lineage."""
    plans, dataframe_class = [], type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def record_and_checkpoint(df):
        plans.append(get_physical_plan(df, "simple"))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", record_and_checkpoint)
    return plans


def test_unpartitioned_window_is_flagged_as_unscalable(spark):
    ranked_df = spark.range(9).selectExpr("rank() OVER (ORDER BY id)")
    assert UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(ranked_df, "simple"))


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_report_matches_sql_and_has_scalable_plan(
    spark, data_dir, checkpointed_plans, name
):
    report_df = REPORTS[name](spark, data_dir)
    for plan in [*checkpointed_plans, get_physical_plan(report_df, "simple")]:
        assert not UNSCALABLE_PLAN_PATTERN.search(plan)
    assert_matches_sql(report_df, REFERENCE_SQL[name], data_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_REPORTS)
def test_report_matches_sql_with_large_input_strategy(
    spark, awkward_dir, tight_limits, name
):
    assert_matches_sql(
        REPORTS[name](spark, awkward_dir), REFERENCE_SQL[name], awkward_dir
    )


@pytest.mark.parametrize("name", ROW_WISE_REPORTS)
def test_report_uses_single_scan_and_no_shuffle(spark, small_dir, name):
    plan = get_physical_plan(REPORTS[name](spark, small_dir))
    assert plan.count("ReadSchema") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("case_start_end", "PushedFilters: [In(report_date, [2021-01-02,2021-03-02])]"),
        ("area_points_mercator", "GreaterThanOrEqual(longitude,-3.0)"),
        ("price_model_by_town", "PushedFilters: [In(property_type, [D,F,S,T])]"),
        (
            "price_paid_explore",
            "ReadSchema: struct<transaction_date:string,property_type:string>",
        ),
        (
            "lifespan_index_correlation",
            "ReadSchema: struct<district_id:bigint,y2010:double>",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, name, expected
):
    assert expected in get_physical_plan(REPORTS[name](spark, small_dir))
