"""League standings: final, staged through temp views, and as of each match date.

Matches are pre-aggregated before the shuffle, so ranking processes one row per team regardless of
how many matches a league has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.names import snake_case
from tallyhouse.functions.parsing import day_first_date
from tallyhouse.operators.columns import convert_columns, select_columns
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import add_group_row_number
from tallyhouse.operators.rows import append, drop_null_rows
from tallyhouse.operators.snapshots import checkpoint, snapshot
from tallyhouse.plans.league.results import (
    COMPETITION,
    MATCH_SCHEMA,
    SCORELINE,
    VENUE_COLUMN_MAP,
    TEAM_KEY,
    DEFAULT_POINTS,
    Points,
    goal_difference,
    filter_played_matches,
    read_matches,
    result_points,
    team_results,
)
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import register_temp_view

_CUMULATIVE_COLUMNS = ["played", "gd", "points"]


def team_totals(
    results: DataFrame, by: Sequence[str] = TEAM_KEY, points: Points = DEFAULT_POINTS
) -> DataFrame:
    """Aggregate match results into one standings row per team."""
    return results.groupBy(*by).agg(
        F.count("*").alias("played"),
        F.expr("count_if(gf > ga) AS won"),
        F.expr("count_if(gf = ga) AS drawn"),
        F.expr("count_if(gf < ga) AS lost"),
        F.sum("gf").alias("gf"),
        F.sum("ga").alias("ga"),
        F.sum(goal_difference()).alias("gd"),
        F.sum(result_points(points)).alias("points"),
    )


def rank_teams(totals: DataFrame, by: Sequence[str] = COMPETITION) -> DataFrame:
    """Add each team's ``position``, ranked by points, then goal difference, then name."""
    ranked = add_group_row_number(totals, _standings_order(), by, "position")
    team_columns = [name for name in totals.columns if name not in by]
    return ranked.select(*by, F.col("position").cast("int"), *team_columns)


def league_standings(
    matches: DataFrame, by: Sequence[str] = COMPETITION, points: Points = DEFAULT_POINTS
) -> DataFrame:
    """Compute ranked standings for each competition, identified by the ``by`` columns."""
    results = team_results(filter_played_matches(matches), by)
    return rank_teams(team_totals(results, [*by, "team"], points), by)


def export_standings(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    one_competition: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Compute standings from match CSV files and export them as CSV, sorted by position.

    Headers such as ``Home Team`` are normalised to snake case. With ``one_competition``, league
    and season columns are not required. Overwrites ``output`` and returns the data read back.
    """
    by = [] if one_competition else COMPETITION
    schema = StructType(
        [StructType.fromDDL(MATCH_SCHEMA)[name] for name in [*by, *SCORELINE]]
    )
    matches = read_csv(
        spark, source, schema, standard_name=snake_case, multiline=multiline
    )
    output_table = StoredTable(spark, output, "csv")
    output_table.overwrite(league_standings(matches, by).orderBy(*by, "position"))
    return output_table.read()


def stage_standings(
    spark: SparkSession, match_table: str, prefix: str = "league"
) -> DataFrame:
    """Build standings from a catalog table, deduplicating results.

    Intermediate steps are registered as the temp views ``<prefix>_matches``, ``_home_results``,
    ``_away_results``, ``_results`` and ``_totals``, which are replaced on each run.
    """
    context_columns = [*COMPETITION, "match_date"]
    played = filter_played_matches(spark.table(match_table)).select(
        *context_columns, *SCORELINE
    )
    matches = register_temp_view(played, f"{prefix}_matches")
    venue_results = [
        register_temp_view(
            select_columns(
                matches,
                [*context_columns, *column_map.values()],
                [*context_columns, *column_map],
            ),
            f"{prefix}_{venue}_results",
        )
        for venue, column_map in VENUE_COLUMN_MAP.items()
    ]
    results = register_temp_view(
        append(*venue_results, distinct=True), f"{prefix}_results"
    )
    totals = register_temp_view(team_totals(results), f"{prefix}_totals")
    return totals.orderBy(*COMPETITION, *_standings_order())


def standings_by_date(matches: DataFrame) -> DataFrame:
    """Return each team's standing and position change as of every match date in its season.

    A team's running totals are valid from one of its match dates until the next. Each interval is
    exploded into the dates it covers, which avoids joining teams to dates.
    """
    intervals = checkpoint(_running_total_intervals(matches))
    calendars = snapshot(
        intervals.groupBy(COMPETITION).agg(
            F.sort_array(F.collect_set("since")).alias("days"),
            F.count_if("is_opener").alias("teams"),
        ),
        most_teams=F.max("teams"),
    )
    totals_by_date = (
        join_lookup(intervals, calendars, COMPETITION)
        .selectExpr(
            "*",
            "int(if(is_opener, 1, array_position(days, since))) AS first_day",
            "int(coalesce(array_position(days, until), size(days) + 1)) AS next_day",
        )
        .selectExpr(
            "*", "explode(slice(days, first_day, next_day - first_day)) AS as_of_date"
        )
        .selectExpr(
            *COMPETITION,
            "as_of_date",
            "team",
            *(
                f"if(as_of_date < since, 0, {name}) AS {name}"
                for name in _CUMULATIVE_COLUMNS
            ),
        )
    )
    group_keys = [*COMPETITION, "as_of_date"]
    max_teams = calendars.metrics["most_teams"]
    ranked = add_group_row_number(
        totals_by_date,
        _standings_order(),
        group_keys,
        "position",
        largest_group=max_teams,
    )
    places_gained = F.lag("position").over(_team_season_window()) - F.col("position")
    return convert_columns(ranked, {"position": "int"}).withColumn(
        "places_gained", places_gained
    )


def league_table_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build standings through intermediate temp views, deduplicating results."""
    register_temp_view(read_matches(spark, data_dir), "league_source")
    return stage_standings(spark, "league_source")


def league_table_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings as of every match date, to track each team through the season."""
    return standings_by_date(read_matches(spark, data_dir))


def _standings_order() -> list[Column]:
    return [F.desc("points"), F.desc("gd"), F.asc("team")]


def _team_season_window() -> WindowSpec:
    return Window.partitionBy(TEAM_KEY).orderBy("as_of_date")


def _running_total_intervals(matches: DataFrame) -> DataFrame:
    """Return each team's running totals with their validity interval, ``[since, until)``."""
    dated_matches = filter_played_matches(matches).withColumn(
        "as_of_date", day_first_date("match_date")
    )
    results = team_results(
        drop_null_rows(dated_matches, ["as_of_date"]), [*COMPETITION, "as_of_date"]
    )
    season_window = _team_season_window()
    return team_totals(results, [*TEAM_KEY, "as_of_date"]).select(
        *TEAM_KEY,
        F.col("as_of_date").alias("since"),
        F.lead("as_of_date").over(season_window).alias("until"),
        F.lag("as_of_date").over(season_window).isNull().alias("is_opener"),
        *(F.sum(name).over(season_window).alias(name) for name in _CUMULATIVE_COLUMNS),
    )
