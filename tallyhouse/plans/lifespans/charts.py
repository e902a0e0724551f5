"""Prepare the data for the lifespan charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.recoding import compare
from tallyhouse.operators.charts import (
    grid_panels,
    order_levels,
    quadrant,
    with_central_tendency,
    with_line_residual,
)
from tallyhouse.plans.lifespans.estimates import (
    BIRTH_YEARS,
    ESTIMATE_COLUMNS,
    GENDERS,
    convert_to_years,
    read_estimates,
)

LIFESPAN_LIMITS = (70, 90)


def lifespan_country_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order countries by the median lifespan of women born in 2010, for a sorted axis."""
    countries = (
        read_estimates(spark, data_dir)
        .filter("country IS NOT NULL")
        .groupBy("country")
        .agg(
            F.count("*").alias("district_count"),
            F.count("women_2010").alias("estimate_count"),
            F.median("women_2010").alias("median_lifespan"),
        )
    )
    ordered = order_levels(
        countries, "country", "country_level", by_value="median_lifespan"
    )
    return convert_to_years(ordered.rows, ["median_lifespan"])


def lifespan_dumbbells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country medians for women born in 2010 and 2030, ranked by 2010 value and by gain."""
    countries = (
        read_estimates(spark, data_dir)
        .dropna(subset=["country", "women_2010", "women_2030"])
        .groupBy("country")
        .agg(
            F.count("*").alias("district_count"),
            F.median("women_2010").alias("start_lifespan"),
            F.median("women_2030").alias("end_lifespan"),
        )
        .withColumn("gain", F.col("end_lifespan") - F.col("start_lifespan"))
    )
    by_start = order_levels(
        countries, "country", "country_level", by_value="start_lifespan"
    )
    by_gain = order_levels(
        by_start.rows, "country", "gain_position", by_value="gain", reverse=True
    )
    return convert_to_years(
        by_gain.rows.drop("gain"), ["start_lifespan", "end_lifespan"]
    )


def lifespan_mean_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's quadrant by mean lifespan per gender, and its residual from y = x."""
    with_quadrants = _assign_quadrants(read_estimates(spark, data_dir), "mean")
    with_quadrants = with_line_residual(with_quadrants, "women", "men").drop(
        "line_y", "side"
    )
    districts = convert_to_years(
        with_quadrants, ["women", "men", "mean_women", "mean_men", "gap"]
    )
    in_limits = F.col("women").between(*LIFESPAN_LIMITS) & F.col("men").between(
        *LIFESPAN_LIMITS
    )
    return districts.withColumn(
        "in_limits", F.when(F.col("gap").isNotNull(), in_limits)
    )


def lifespan_median_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's quadrant by median lifespan per gender, and who lives longer."""
    with_quadrants = _assign_quadrants(
        read_estimates(spark, data_dir), "median"
    ).withColumn(
        "longer_lived",
        compare("women", F.col("men"), greater="Women", equal="equal", less="Men"),
    )
    return convert_to_years(
        with_quadrants, ["women", "men", "median_women", "median_men"]
    )


def lifespan_facet_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a facet grid by world region and gender, with row heights scaled by country count."""
    pair_counts = {
        f"{gender}_pairs": f"count({', '.join(ESTIMATE_COLUMNS[gender, year] for year in BIRTH_YEARS)})"
        for gender in GENDERS
    }
    regions = (
        read_estimates(spark, data_dir)
        .groupBy("world_region")
        .agg(
            F.count_distinct("country").alias("country_count"),
            F.min(F.least(*ESTIMATE_COLUMNS.values())).alias("x_min"),
            F.max(F.greatest(*ESTIMATE_COLUMNS.values())).alias("x_max"),
            *(
                F.expr(count_expr).alias(name)
                for name, count_expr in pair_counts.items()
            ),
        )
    )
    panels = grid_panels(regions, "world_region", "country_count", "gender", GENDERS)
    return convert_to_years(panels, ["x_min", "x_max"]).select(
        "world_region",
        "gender",
        "panel_row",
        "panel_column",
        F.element_at(F.array(*pair_counts), F.col("panel_column")).alias("pair_count"),
        "country_count",
        "height_share",
        "x_min",
        "x_max",
    )


def _assign_quadrants(estimates: DataFrame, statistic: str) -> DataFrame:
    cohort_2010 = estimates.selectExpr(
        "district_id", "women_2010 AS women", "men_2010 AS men"
    )
    return with_central_tendency(cohort_2010, ["women", "men"], statistic).withColumn(
        "quadrant", quadrant("women", "men", f"{statistic}_women", f"{statistic}_men")
    )
