"""Test the match, case, infection rate, lifespan and boundary jobs on small synthetic files."""

from datetime import date

import pytest

from tallyhouse.plans.areas.boundaries import read_boundary_editions
from tallyhouse.plans.areas.hierarchy import hierarchy_row_filter
from tallyhouse.plans.areas.sql import RETURNS_PER_VIEWER_SQL
from tallyhouse.plans.cases.charts import report_daily_cases
from tallyhouse.plans.infections.rates import report_regional_rates, unpivot_rates
from tallyhouse.plans.league.results import (
    COMPETITION,
    MATCH_SCHEMA,
    SCORELINE,
    read_matches,
)
from tallyhouse.plans.league.standings import (
    export_standings,
    league_standings,
    stage_standings,
)
from tallyhouse.plans.league.validation import validate_matches
from tallyhouse.plans.lifespans.estimates import report_lifespan_change
from tallyhouse.sources.csv_files import BYTE_ORDER_MARK
from tallyhouse.sources.stored import StoredTable
from tests.comparison import assert_matches_sql, assert_rows, collect_values

MATCHES = [
    (1, "2020/21", "01/09/2020", "Ash", "Birch", 2, 0),
    (1, "2020/21", "02/09/2020", "Birch", "Cedar", 1, 1),
    (1, "2020/21", "03/09/2020", "Cedar", "Ash", 3, 1),
    (1, "2020/21", "04/09/2020", "Elm", "Dell", 0, 0),
]


def write_lines(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path.parent)


def test_export_standings_overwrites_previous_export(spark, tmp_path):
    header = ",".join([*COMPETITION, "match_date", *SCORELINE])
    lines = [",".join(map(str, match)) for match in MATCHES]
    output = str(tmp_path / "export")
    export_standings(
        spark, write_lines(tmp_path / "old" / "a.csv", header, "2,x,,Y,Z,1,0"), output
    )
    source = write_lines(
        tmp_path / "new" / "a.csv", header, *lines, "1,2020/21,TBC,Ash,Elm,,"
    )
    assert_rows(
        export_standings(spark, source, output).drop(*COMPETITION),
        [
            (1, "Cedar", 2, 1, 1, 0, 4, 2, 2, 4),
            (2, "Ash", 2, 1, 0, 1, 3, 3, 0, 3),
            (3, "Dell", 1, 0, 1, 0, 0, 0, 0, 1),
            (4, "Elm", 1, 0, 1, 0, 0, 0, 0, 1),
            (5, "Birch", 2, 0, 1, 1, 1, 3, -2, 1),
        ],
    )
    assert spark.read.csv(output, header=True, recursiveFileLookup=True).count() == 5


def test_export_standings_accepts_single_season_with_publisher_headers(spark, tmp_path):
    header = "Date,Home Team,Away Team,FullTimeHomeGoals,Full Time Away Goals"
    lines = [",".join(map(str, match[2:])) for match in MATCHES]
    source = write_lines(tmp_path / "in" / "season.csv", header, *lines)
    standings_df = export_standings(
        spark, source, str(tmp_path / "out"), one_competition=True
    )
    expected_order = ["Cedar", "Ash", "Dell", "Elm", "Birch"]
    assert_rows(
        standings_df.select("position", "team"), enumerate(expected_order, start=1)
    )


def test_standings_support_two_points_per_win(spark):
    standings_df = league_standings(
        spark.createDataFrame(MATCHES[:2], MATCH_SCHEMA), points=(2, 1, 0)
    )
    assert_rows(
        standings_df.select("team", "points"), [("Ash", 2), ("Birch", 1), ("Cedar", 1)]
    )


def test_wins_equal_losses_in_every_competition(spark, awkward_dir):
    standings_df = league_standings(read_matches(spark, awkward_dir))
    totals = standings_df.groupBy(COMPETITION).sum("won", "lost", "gd").collect()
    assert totals
    assert all(won == lost and gd == 0 for *_, won, lost, gd in totals)


def test_staging_views_are_queryable_and_replaced_on_rerun(spark):
    stages = ["matches", "home_results", "away_results", "results", "totals"]
    for matches, row_counts in [
        (MATCHES[:1], [1, 1, 1, 2, 2]),
        (MATCHES * 2, [8, 8, 8, 8, 5]),
    ]:
        spark.createDataFrame(matches, MATCH_SCHEMA).createOrReplaceTempView("fixtures")
        standings_df = stage_standings(spark, "fixtures", prefix="cup")
        assert [spark.table(f"cup_{stage}").count() for stage in stages] == row_counts
    assert collect_values(standings_df.select("team")) == [
        "Cedar",
        "Ash",
        "Dell",
        "Elm",
        "Birch",
    ]


def test_invalid_match_is_quarantined_with_all_validation_errors(spark, tmp_path):
    data = [(*MATCHES[0], "H"), (1, "2020/21", "31/02/2021", "Ash", "Ash", 1, 0, "A")]
    validate_matches(
        spark.createDataFrame(data, f"{MATCH_SCHEMA}, full_time_result string"),
        str(tmp_path),
    )
    accepted_df = StoredTable(spark, f"{tmp_path}/accepted").read()
    assert_rows(accepted_df.select("match_date"), [(date(2020, 9, 1),)])
    quarantined_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    assert_rows(quarantined_df, [(*data[1], ["bad_date", "bad_teams", "wrong_result"])])


def test_daily_cases_report_builds_stacked_bars_from_csv(spark, tmp_path):
    lines = [
        "Aldmark,2021-01-01,5",
        "Aldmark,2021-01-01,5",
        "Dunwyn,2021-01-01,-2",
        ",2021-01-01,1",
    ]
    source = write_lines(
        tmp_path / "cases.csv", "country,report_date,new_cases", *lines
    )
    assert_rows(
        report_daily_cases(spark, source).drop("report_date"),
        [
            ("Aldmark", 10, 0, 10, 9, 10, 2, "#5694ca"),
            ("Dunwyn", -2, -2, 0, 9, -2, 1, "#d4351c"),
            (None, 1, 10, 11, 9, 1, None, None),
        ],
    )


def test_regions_are_inferred_from_header(spark, tmp_path):
    header = "study_id,released_on,new_isle__central,new_isle__upper,st. kay__central"
    lines = [
        "1,2021-01-08,0.25,9,",
        "1,2021-01-08,0.75,9,Infinity",
        "1,2021-01-08,NaN,9,",
    ]
    rates_df = report_regional_rates(
        spark, write_lines(tmp_path / "sheet.csv", header, *lines)
    )
    assert_rows(
        rates_df.drop("study_id", "released_on"),
        [("new_isle", 2, 0.5), ("st. kay", 0, None)],
    )


def test_unpivot_supports_custom_id_columns_and_separator(spark):
    df = spark.createDataFrame(
        [("day 1", 0.5)], "Date string, `North-East Fen-Central` double"
    )
    assert_rows(
        unpivot_rates(df, ["Date"], "-"), [("day 1", "North-East Fen", "Central", 0.5)]
    )


def test_countries_are_ordered_by_median_male_lifespan(spark, tmp_path):
    header = "district_id,world_region,country,men_2010,women_2010,men_2030,women_2030"
    male_lifespans = [
        ("b", "70.1"),
        ("b", "70.3"),
        ("b", "99.9"),
        ("a", "70.4"),
        ("c", "n/a"),
    ]
    lines = [
        f"{n},north,{country},{value},80.19 (1-2),,81.3"
        for n, (country, value) in enumerate(male_lifespans)
    ]
    changes_df = report_lifespan_change(
        spark, write_lines(tmp_path / "lives.csv", header, *lines)
    )
    women_df = changes_df.filter("gender = 'Women'").select(
        "country", "country_level", "lifespan_change"
    )
    assert_rows(
        women_df.distinct(), [("b", 1, 1.2), ("a", 2, 1.2), ("c", 3, 1.2)], tolerance=0
    )


def test_boundary_edition_columns_are_aligned_by_name(spark, tmp_path):
    header_prefix = BYTE_ORDER_MARK + "object_id,area{0}cd,area{0}nm,longitude,latitude"
    old = [
        header_prefix.format(18) + ",shape_area,shape_length,",
        '1,H1," Elm, Old",-1,52,900,30,',
    ]
    new = [
        header_prefix.format(20) + ",shape_length,shape_area,",
        "2,H1,,-1,52,30,900,",
    ]
    write_lines(tmp_path / "april-2018" / "areas.csv", *old)
    write_lines(tmp_path / "april-2020" / "areas.csv", *new)
    geometry = (-1.0, 52.0, 900.0, 30.0)
    expected = [
        (1, 2018, "H1", " Elm, Old", *geometry),
        (2, 2020, "H1", None, *geometry),
    ]
    assert_rows(read_boundary_editions(spark, str(tmp_path)), expected)

    write_lines(
        tmp_path / "april-2022" / "areas.csv", header_prefix.format(22) + ",shape_area,"
    )
    with pytest.raises(ValueError, match="shape_length"):
        read_boundary_editions(spark, str(tmp_path))


def test_row_filter_returns_only_rows_for_given_viewer(spark, awkward_dir):
    visible_df = hierarchy_row_filter(spark, awkward_dir, viewer_code="H1")
    assert not visible_df.isEmpty()
    sql = f"FROM ({RETURNS_PER_VIEWER_SQL}) WHERE viewer_code = 'H1'"
    assert_matches_sql(visible_df, sql, awkward_dir)
