"""Latest infection estimates from a stream of releases that revise earlier ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.names import columns, quote_identifier
from tallyhouse.plans.infections.rates import MEASURES, rate_column, rates_by_region
from tallyhouse.sources.changes import MergeOnReadTable
from tallyhouse.streaming.runner import (
    create_empty_like,
    read_parquet_stream,
    write_batches,
)

REGIONS = (
    "north_fen",
    "north_moor",
    "the_tarns",
    "east_wolds",
    "west_wolds",
    "salt_coast",
    "capital",
    "south_heath",
    "far_cape",
)
DAY_KEY = ["study_id", "survey_date"]


def keep_latest_estimates(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    regions: Sequence[str] = REGIONS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each day's latest estimates into a long-format table, regardless of arrival order.

    The streaming state holds one wide row per study and day. Only the days updated by a batch are
    unpivoted by region and written.
    """
    rate_cols = [
        rate_column(region, measure) for region in regions for measure in MEASURES
    ]
    schema = "study_id bigint, released_on date, survey_date date, "
    schema += ", ".join(f"{quote_identifier(name)} double" for name in rate_cols)
    latest_by_day = (
        read_parquet_stream(spark, source, schema, files_per_batch)
        .groupBy(DAY_KEY)
        .agg(
            F.max_by(F.struct("released_on", *columns(rate_cols)), "released_on").alias(
                "newest"
            ),
            F.size(F.collect_set("released_on")).cast("bigint").alias("release_count"),
        )
        .select(*DAY_KEY, "release_count", "newest.*")
    )
    estimates = rates_by_region(
        latest_by_day, [*DAY_KEY, "released_on", "release_count"]
    ).select(
        *DAY_KEY,
        "region",
        "released_on",
        *(f"{measure}_rate" for measure in MEASURES),
        "release_count",
    )
    table = _get_estimates_table(spark, output)
    if not table.base.exists():
        table.base.overwrite(create_empty_like(estimates))
    write_batches(
        estimates, f"{output}/estimates", table.changes.last_batch, table.changes.append
    )
    return table.read()


def fold_estimates(spark: SparkSession, output: str) -> None:
    """Compact the changes written by the estimates stream into ``<output>/estimates/base``."""
    _get_estimates_table(spark, output).fold()


def _get_estimates_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark, f"{output}/estimates", [*DAY_KEY, "region"], ["release_count"]
    )
