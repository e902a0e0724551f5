"""Yearly counts reported by areas (returns): rates, pivots and orphan record checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import rate_per
from tallyhouse.functions.parsing import leading_year
from tallyhouse.functions.recoding import to_indicator, map_codes
from tallyhouse.operators.columns import rename
from tallyhouse.operators.joins import join_lookup, with_global_aggregates
from tallyhouse.operators.reshape import to_wide
from tallyhouse.operators.rows import append, filter_by_values
from tallyhouse.plans.areas.boundaries import (
    NEW_EDITION,
    OLD_EDITION,
    select_edition,
    nearest_successors,
    read_areas,
)
from tallyhouse.sources.tables import read_table

TOPICS = ["admissions", "measles", "polio", "prescriptions", "rubella", "smallpox"]

# Year each vaccine was introduced. Smallpox is 0 because its vaccine predates all returns.
VACCINE_YEARS = {"measles": 1963, "polio": 1955, "rubella": 1969, "smallpox": 0}


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the returns for all topics and years."""
    return read_table(spark, data_dir, "area_returns")


def returns_pivot_guard(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Pivot returns by topic, counting duplicate pivot keys or failing on them if ``strict``."""
    returns = read_returns(spark, data_dir)
    topic_columns = {topic: topic for topic in TOPICS}
    return to_wide(
        returns,
        ["org_code", "year_text"],
        "topic",
        "item_count",
        topic_columns,
        strict=strict,
    )


def rate_per_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prescription items per 1,000 people, with the area name and overall yearly rate."""
    returns = filter_by_values(
        read_returns(spark, data_dir), "topic", "prescriptions"
    ).withColumn("rate_per_1000", rate_per("item_count", "population", 1000))
    overall_rate = rate_per(F.sum("item_count"), F.sum("population"), 1000)
    yearly_rates = (
        returns.filter("rate_per_1000 IS NOT NULL")
        .groupBy("year_text")
        .agg(overall_rate.alias("overall_rate_per_1000"))
    )
    area_names = select_edition(read_areas(spark, data_dir), OLD_EDITION, ["area_name"])
    enriched = join_lookup(
        returns, rename(area_names, {"area_code": "org_code"}), ["org_code"]
    )
    return join_lookup(enriched, yearly_rates, ["year_text"]).select(
        "org_code",
        "year_text",
        "area_name",
        "item_count",
        "population",
        "rate_per_1000",
        "overall_rate_per_1000",
    )


def disease_rates(returns: DataFrame) -> DataFrame:
    """Compute ``rate`` per 100,000 and a ``vaccine_introduced`` flag for valid disease returns."""
    rates = filter_by_values(returns, "topic", *VACCINE_YEARS).select(
        "org_code",
        F.col("topic").alias("disease"),
        leading_year("year_text").alias("calendar_year"),
        rate_per("item_count", "population", 100_000).alias("rate"),
    )
    vaccine_flag = to_indicator(
        F.col("calendar_year") >= map_codes("disease", VACCINE_YEARS)
    )
    valid_rates = rates.filter("calendar_year IS NOT NULL AND rate IS NOT NULL")
    return valid_rates.withColumn("vaccine_introduced", vaccine_flag)


def intervention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise yearly disease rates across areas, flagged as pre- or post-vaccine."""
    return (
        disease_rates(read_returns(spark, data_dir))
        .groupBy("disease", "calendar_year")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("rate").alias("mean_per_100000"),
            F.stddev_samp("rate").alias("std_dev_per_100000"),
            F.max("vaccine_introduced").alias("vaccine_introduced"),
        )
    )


def vaccine_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's mean pre- and post-vaccine disease rates, for a dumbbell chart.

    The chart needs both values, so disease/area pairs with data for only one period are dropped.
    """
    return (
        disease_rates(read_returns(spark, data_dir))
        .groupBy("disease", "org_code")
        .agg(
            F.expr("avg(rate) FILTER (WHERE vaccine_introduced = 0) AS rate_before"),
            F.expr("avg(rate) FILTER (WHERE vaccine_introduced = 1) AS rate_after"),
        )
        .dropna(subset=["rate_before", "rate_after"])
        .withColumn("relative_change", F.try_divide("rate_after", "rate_before") - 1)
    )


def returns_on_current_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns by current area, remapping retired codes to the nearest current area.

    Unmatched returns are included in the totals under a null area code.
    """
    areas = read_areas(spark, data_dir)
    current = (
        filter_by_values(areas, "edition_year", NEW_EDITION)
        .select("area_code")
        .distinct()
    )
    code_mapping = append(
        current.selectExpr("area_code AS org_code", "area_code"),
        nearest_successors(areas).selectExpr(
            "area_code AS org_code", "nearest_code AS area_code"
        ),
    )
    return (
        join_lookup(read_returns(spark, data_dir), code_mapping, ["org_code"])
        .groupBy("area_code", "year_text", "topic")
        .agg(
            F.expr("count(*) AS return_rows"),
            F.expr("count_if(org_code != area_code) AS moved_rows"),
            F.expr("sum(item_count) AS item_sum"),
        )
    )


def orphan_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each boundary edition, find the codes in the returns that have no matching area."""
    areas = read_areas(spark, data_dir)
    editions = F.collect_set("edition_year")
    org_totals = (
        read_returns(spark, data_dir)
        .groupBy("org_code")
        .agg(F.count("*").alias("return_rows"), F.sum("item_count").alias("item_sum"))
    )
    lookup = areas.groupBy(F.col("area_code").alias("org_code")).agg(
        editions.alias("listed_in")
    )
    joined = org_totals.join(lookup, "org_code", "left")
    return with_global_aggregates(joined, areas, editions=editions).selectExpr(
        "explode(coalesce(array_except(editions, listed_in), editions)) AS edition_year",
        *org_totals.columns,
        "listed_in IS NOT NULL AS in_other_edition",
    )
