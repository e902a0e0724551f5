"""Team-level match results and aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import day_first_date
from tallyhouse.functions.recoding import compare, to_indicator
from tallyhouse.operators.columns import convert_columns
from tallyhouse.operators.reshape import unpivot_column_groups
from tallyhouse.operators.summaries import sum_numeric_columns
from tallyhouse.sources.tables import read_table

COMPETITION = ["league_id", "season"]
TEAM_KEY = [*COMPETITION, "team"]
SCORELINE = ["home_team", "away_team", "full_time_home_goals", "full_time_away_goals"]
MATCH_SCHEMA = (
    "league_id bigint, season string, match_date string, home_team string, away_team string, "
    "full_time_home_goals int, full_time_away_goals int"
)

# Points awarded for a win, a draw and a loss.
Points = tuple[int, int, int]
DEFAULT_POINTS = (3, 1, 0)

# Source columns for team, opponent, goals for and goals against, by venue.
VENUE_COLUMN_MAP = {
    venue: {
        "team": f"{venue}_team",
        "opponent": f"{opponent_venue}_team",
        "gf": f"full_time_{venue}_goals",
        "ga": f"full_time_{opponent_venue}_goals",
    }
    for venue, opponent_venue in [("home", "away"), ("away", "home")]
}

MATCH_STATISTICS = [
    "shots",
    "shots_on_target",
    "fouls",
    "corners",
    "yellow_cards",
    "red_cards",
]


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the matches for all leagues and seasons."""
    return read_table(spark, data_dir, "match_results")


def filter_played_matches(matches: DataFrame) -> DataFrame:
    """Filter to matches where both teams and both full-time scores are non-null."""
    return matches.filter(" AND ".join(f"{name} IS NOT NULL" for name in SCORELINE))


def team_results(
    matches: DataFrame, id_columns: Sequence[str] = COMPETITION
) -> DataFrame:
    """Unpivot to two rows per match, with ``venue``, ``team``, ``opponent``, ``gf`` and ``ga``."""
    return unpivot_column_groups(matches, id_columns, "venue", VENUE_COLUMN_MAP)


def result_points(points: Points = DEFAULT_POINTS) -> Column:
    """Return the points awarded for a result, or null if the score is missing."""
    win, draw, loss = points
    return compare("gf", F.col("ga"), greater=win, equal=draw, less=loss)


def goal_difference() -> Column:
    """Return goals for minus goals against."""
    return F.col("gf").cast("bigint") - F.col("ga")


def match_team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each match to one row per team, with outcome, points and win/draw/loss indicators."""
    matches = convert_columns(
        read_matches(spark, data_dir), {"match_date": day_first_date}
    )
    outcome = compare("gf", F.col("ga"), greater="W", equal="D", less="L")
    return team_results(matches, [*COMPETITION, "match_date"]).withColumns(
        {
            "outcome": outcome,
            "points": result_points(),
            "won": to_indicator(outcome == "W"),
            "drawn": to_indicator(outcome == "D"),
            "lost": to_indicator(outcome == "L"),
        }
    )


def team_stat_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each team's match statistics per season, across home and away games."""
    stat_columns = {
        venue: {
            "team": column_map["team"],
            "match_rows": F.lit(1),
            "goals": column_map["gf"],
            "half_time_goals": f"half_time_{venue}_goals",
            **{name: f"{venue}_{name}" for name in MATCH_STATISTICS},
        }
        for venue, column_map in VENUE_COLUMN_MAP.items()
    }
    stats = unpivot_column_groups(
        read_matches(spark, data_dir), COMPETITION, "venue", stat_columns
    )
    return sum_numeric_columns(stats.filter("team IS NOT NULL"), TEAM_KEY)


def league_home_away_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's home and away totals, and its home advantage in points per game."""
    metrics = {"played": F.lit(1), "points": result_points(), "gd": goal_difference()}
    totals = [
        F.sum(F.when(F.col("venue") == venue, metric).otherwise(0)).alias(
            f"{venue}_{name}"
        )
        for venue in VENUE_COLUMN_MAP
        for name, metric in metrics.items()
    ]
    advantage = (
        "try_divide(home_points, home_played) - try_divide(away_points, away_played)"
    )
    return (
        team_results(filter_played_matches(read_matches(spark, data_dir)))
        .groupBy(TEAM_KEY)
        .agg(*totals)
        .withColumn("home_advantage", F.expr(advantage))
    )
