"""Sale price rankings and distributions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.charts import facet_grid, order_levels
from tallyhouse.operators.columns import rename
from tallyhouse.operators.distributions import (
    QUARTILES,
    approximate_quantiles,
    box_plot_outliers,
    box_plots,
    describe,
    histogram,
)
from tallyhouse.operators.joins import join_lookup, with_global_aggregates
from tallyhouse.operators.ranking import (
    add_global_row_number,
    add_group_row_number_from_position,
    get_top_n_distinct,
)
from tallyhouse.plans.sales.records import (
    SUMMARY_KEYS,
    filter_priced_and_dated,
    read_sales,
)

LISTED_FIELDS = ["transaction_id", "town", "price"]


def top_priced_sales(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the highest-priced distinct sales, breaking ties by transaction ID."""
    sales = read_sales(spark, data_dir).select(
        "transaction_id", "price", "property_type", "town"
    )
    return get_top_n_distinct(sales, "price", ["transaction_id"], count)


def price_rank_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to distinct sales by descending price, globally and within each town."""
    sales = read_sales(spark, data_dir).select(LISTED_FIELDS).distinct()
    ranked_sales = add_global_row_number(
        sales, [F.desc_nulls_last("price"), "transaction_id"], "overall_position"
    )
    return add_group_row_number_from_position(
        ranked_sales, "overall_position", ["town"], "town_position"
    )


def town_year_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prices per town and year, with the exact median and its year-over-year change."""
    sales = filter_priced_and_dated(read_sales(spark, data_dir))
    prior_year_window = (
        Window.partitionBy("town").orderBy("transaction_year").rangeBetween(-1, -1)
    )
    return describe(
        sales, "price", ["town", "transaction_year"], {"median": 0.5}
    ).select(
        "town",
        "transaction_year",
        F.col("count").alias("sale_count"),
        *(
            F.col(stat).alias(f"{stat}_price")
            for stat in ("min", "max", "mean", "median")
        ),
        (F.col("median") - F.max("median").over(prior_year_window)).alias(
            "median_change"
        ),
    )


def postcode_district_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price quartiles per postcode district for plotting on a map.

    The district is the postcode without its last three characters, ignoring case and whitespace.
    Sales with a missing or malformed postcode are grouped under a null district.
    """
    normalised_postcode = F.upper(F.regexp_replace("postcode", r"\s", ""))
    district = F.regexp_substr(
        normalised_postcode, F.lit(r"^[A-Z]{1,2}[0-9][A-Z0-9]?(?=[0-9][A-Z]{2}\z)")
    )
    sales = read_sales(spark, data_dir).withColumn("postcode_district", district)
    return describe(sales, "price", ["postcode_district"], QUARTILES).selectExpr(
        "postcode_district",
        "count AS priced_sales",
        "q1",
        "median AS median_price",
        "q3",
    )


def facet_grid_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay out each town's price range in a grid faceted by county and property type."""
    grid = facet_grid(
        read_sales(spark, data_dir), "county", "property_type", "town", "price"
    )
    return grid.selectExpr(
        *("county", "town", "property_type", "panel_row", "panel_column", "y_position"),
        *(
            "height_share",
            "count AS sale_count",
            "min AS min_price",
            "max AS max_price",
        ),
        *("x_min", "x_max"),
    )


def price_against_town_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the town median, town rank by median, price-to-median ratio and overall mean to sales."""
    sales = read_sales(spark, data_dir).select(LISTED_FIELDS)
    town_stats = describe(sales, "price", ["town"], {"town_median": 0.5})
    towns = order_levels(town_stats, "town", "town_level", by_value="town_median")
    overall_mean = F.expr("try_divide(sum(mean * count), sum(count))")
    enriched_sales = with_global_aggregates(
        join_lookup(sales, towns, ["town"]), towns.rows, overall_mean=overall_mean
    )
    price_ratio = F.try_divide("price", "town_median").alias("price_ratio")
    return enriched_sales.select(
        *LISTED_FIELDS, "town_median", "overall_mean", price_ratio, "town_level"
    )


def price_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles, whiskers and outlier counts per property type."""
    box_plot_stats = box_plots(read_sales(spark, data_dir), "price", ["property_type"])
    return rename(box_plot_stats, {"count": "sale_count", "median": "median_price"})


def price_boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced outside their town's box-plot fences."""
    return box_plot_outliers(
        read_sales(spark, data_dir).select(LISTED_FIELDS), "price", ["town"]
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price histogram with 30 equal-width bins per property type."""
    bins = histogram(read_sales(spark, data_dir), "price", ["property_type"], bins=30)
    return rename(bins, {"count": "sale_count"})


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of price per year and property type."""
    sales = filter_priced_and_dated(read_sales(spark, data_dir))
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    estimates = approximate_quantiles(sales, "price", SUMMARY_KEYS, quantiles)
    return rename(estimates, {"count": "sale_count"})
