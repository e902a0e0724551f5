"""Live standings from a stream of match results."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.rows import append
from tallyhouse.operators.snapshots import snapshot
from tallyhouse.operators.summaries import sum_numeric_columns
from tallyhouse.plans.league.results import (
    MATCH_SCHEMA,
    TEAM_KEY,
    filter_played_matches,
    team_results,
)
from tallyhouse.plans.league.standings import rank_teams, team_totals
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.runner import overwrite_from_stream, read_parquet_stream


def keep_standings_current(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    league_buckets: int = 4,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and re-rank the stored standings as results arrive, dropping duplicate results.

    ``<output>/standings`` is partitioned by ``section``: the season plus a hash bucket of the
    league ID. ``league_buckets`` must not change between runs. Each batch reads and overwrites
    only the partitions that it has new results for.
    """
    table = StoredTable(spark, f"{output}/standings")
    partition_expr = F.format_string(
        "%s-part-%d", "season", F.pmod(F.hash("league_id"), league_buckets)
    )

    def merge_and_rank(matches: DataFrame) -> DataFrame:
        totals = team_totals(team_results(matches))
        if table.exists():
            batch_totals = snapshot(
                totals, sections=F.to_json(F.collect_set(partition_expr))
            )
            affected_partitions = json.loads(batch_totals.metrics["sections"])
            existing_df = table.read().filter(
                F.col("section").isin(affected_partitions)
            )
            combined_df = append(
                existing_df.drop("position", "section"), batch_totals.rows
            )
            totals = sum_numeric_columns(combined_df, TEAM_KEY)
        return rank_teams(totals).withColumn("section", partition_expr)

    played_matches = filter_played_matches(
        read_parquet_stream(spark, source, MATCH_SCHEMA, files_per_batch)
    )
    return overwrite_from_stream(
        played_matches.distinct(), table, merge_and_rank, "section"
    ).drop("section")
