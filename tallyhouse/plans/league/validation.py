"""Validate match files before building standings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import day_first_date
from tallyhouse.functions.recoding import compare
from tallyhouse.operators.columns import convert_columns
from tallyhouse.operators.quality import faults, passes_all_rules
from tallyhouse.plans.league.results import COMPETITION, read_matches
from tallyhouse.session import new_work_dir
from tallyhouse.sources.stored import StoredTable


def match_rules() -> dict[str, Column]:
    """Return the conditions a valid match must satisfy, keyed by violation name."""
    home_goals = F.col("full_time_home_goals")
    away_goals = F.col("full_time_away_goals")
    expected_result = compare(home_goals, away_goals, greater="H", equal="D", less="A")
    return {
        "bad_date": day_first_date("match_date").isNotNull(),
        "bad_teams": F.col("home_team") != F.col("away_team"),
        "bad_score": (home_goals >= 0) & (away_goals >= 0),
        "wrong_result": expected_result.isNull()
        | (F.col("full_time_result") == expected_result),
    }


def validate_matches(matches: DataFrame, output: str) -> DataFrame:
    """Write valid matches with parsed dates, and quarantine the rest as is with their ``faults``.

    Returns counts per league and season, computed from the two output tables.
    """
    rules = match_rules()
    is_valid = passes_all_rules(rules)
    accepted = StoredTable(matches.sparkSession, f"{output}/accepted")
    accepted.overwrite(
        convert_columns(matches.filter(is_valid), {"match_date": day_first_date})
    )
    quarantine = StoredTable(matches.sparkSession, f"{output}/quarantine")
    quarantine.overwrite(matches.filter(~is_valid).withColumn("faults", faults(rules)))

    valid_counts = (
        accepted.read()
        .groupBy(COMPETITION)
        .agg(
            F.expr("count(*) AS match_rows"),
            F.expr("count(*) AS accepted_rows"),
            F.expr(
                "count(*) - count(DISTINCT match_date, home_team, away_team) AS repeated_rows"
            ),
        )
    )
    violation_counts = (
        quarantine.read()
        .groupBy(COMPETITION)
        .agg(
            F.expr("count(*) AS match_rows"),
            *(
                F.count_if(F.array_contains("faults", name)).alias(name)
                for name in rules
            ),
        )
    )
    metric_columns = ["match_rows", *rules, "accepted_rows", "repeated_rows"]
    return (
        valid_counts.unionByName(violation_counts, allowMissingColumns=True)
        .groupBy(COMPETITION)
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns)
        )
    )


def match_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid matches separately, and count violations per league and season."""
    output = output or new_work_dir(spark, "matches")
    return validate_matches(read_matches(spark, data_dir), output)
