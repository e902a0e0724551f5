"""Development index reports: yearly mean per continent and correlation with lifespan."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import finite
from tallyhouse.operators.columns import convert_columns
from tallyhouse.operators.reshape import unpivot_column_groups
from tallyhouse.operators.summaries import paired_statistics
from tallyhouse.plans.lifespans.estimates import (
    ESTIMATE_COLUMNS,
    GENDERS,
    convert_to_years,
    read_estimates,
)
from tallyhouse.sources.tables import read_table


def index_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the index per continent and year. A country on two continents counts in both.

    Districts are pre-aggregated by country, so the many-to-many join runs on country-level rows.
    """
    districts = read_table(spark, data_dir, "development_index")
    year_columns = [
        name for name in districts.columns if re.fullmatch(r"y[0-9]{4}", name)
    ]
    yearly_aggs = [
        f"struct({name[1:]} AS index_year, count({name}) AS cells, sum({name}) AS total)"
        for name in year_columns
    ]
    countries = (
        convert_columns(districts, dict.fromkeys(year_columns, finite))
        .groupBy("country_code")
        .agg(F.expr(f"array({', '.join(yearly_aggs)}) AS years"))
        .select("country_code", F.inline("years"))
    )
    continent_lookup = read_table(spark, data_dir, "continent_map").select(
        "country_code", "continent_name"
    )
    return (
        countries.join(continent_lookup.distinct(), "country_code", "left")
        .groupBy("continent_name", "index_year")
        .agg(
            F.expr("sum(cells) AS value_count"),
            F.expr("count_if(cells > 0 AND country_code IS NOT NULL) AS country_count"),
            F.expr("try_divide(sum(total), sum(cells)) AS mean_index"),
        )
    )


def lifespan_index_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate lifespan for 2010 births with the 2010 index, per world region and gender."""
    index = read_table(spark, data_dir, "development_index").select(
        "district_id", "y2010"
    )
    pairs = unpivot_column_groups(
        read_estimates(spark, data_dir).join(index, "district_id"),
        ["world_region", "y2010"],
        "gender",
        {gender: {"lifespan": ESTIMATE_COLUMNS[gender, "2010"]} for gender in GENDERS},
    )
    group_keys = ["world_region", "gender"]
    return paired_statistics(
        convert_to_years(pairs, ["lifespan"]), "y2010", "lifespan", group_keys
    ).selectExpr(
        *group_keys,
        "pair_count",
        "mean_x AS mean_index",
        "mean_y AS mean_lifespan",
        "slope",
        "correlation",
    )
