"""Repeat-sales house price index (Bailey, Muth and Nourse, 1963).

Spark aggregates any number of sales to two sums per pair of calendar years. These define the
normal equations of the regression, which has one unknown per year.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.plans.sales.records import filter_priced_and_dated, read_sales

HOME_KEY = ["postcode", "paon", "saon", "street"]


def build_resale_pairs(sales: DataFrame) -> DataFrame:
    """Return the years and log ``growth`` of each home's consecutive sales in different years.

    Only a home's first and last sale of a year can be in such a pair, so each window partition
    holds at most one row per year, regardless of the number of resales or duplicate records.
    """
    sale = F.struct("transaction_date", "transaction_id", "price")
    yearly_prices = (
        filter_priced_and_dated(sales.dropna(subset=HOME_KEY[:2]))
        .where("price > 0")
        .groupBy(*HOME_KEY, "transaction_year")
        .agg(
            F.min(sale)["price"].alias("opening"), F.max(sale)["price"].alias("closing")
        )
    )
    home_window = Window.partitionBy(HOME_KEY).orderBy("transaction_year")
    return yearly_prices.select(
        F.lag("transaction_year").over(home_window).alias("earlier"),
        F.col("transaction_year").alias("later"),
        F.log(F.col("opening") / F.lag("closing").over(home_window)).alias("growth"),
    ).where("earlier IS NOT NULL")


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly price index that controls for changes in the mix of homes sold.

    The earliest year is the base (100). Years not connected to it by resales get a null index.
    """
    grouped_pairs = build_resale_pairs(read_sales(spark, data_dir)).groupBy(
        "earlier", "later"
    )
    totals = grouped_pairs.agg(F.count("*"), F.sum("growth")).toArrow()
    earlier, later, pair_counts, growth_sums = (
        column.to_numpy() for column in totals.columns
    )
    years, (earlier, later) = np.unique([earlier, later], return_inverse=True)

    count_matrix, growth_matrix = np.zeros((2, len(years), len(years)))
    count_matrix[earlier, later] = count_matrix[later, earlier] = pair_counts
    growth_matrix[later, earlier], growth_matrix[earlier, later] = (
        growth_sums,
        -growth_sums,
    )
    index_columns = {
        "transaction_year": years,
        "pair_count": count_matrix.sum(axis=1).astype(np.int64),
        "price_index": pa.array(
            100 * np.exp(_solve_log_index(count_matrix, growth_matrix.sum(axis=1))),
            from_pandas=True,
        ),
    }
    return spark.createDataFrame(pa.table(index_columns))


def _solve_log_index(count_matrix: np.ndarray, net_growth: np.ndarray) -> np.ndarray:
    """Solve for the log index with the base year fixed at 0. Years not connected to it get NaN."""
    is_connected = np.arange(len(count_matrix)) == 0
    while (frontier := count_matrix[is_connected].any(axis=0) & ~is_connected).any():
        is_connected |= frontier
    free_indices = np.flatnonzero(is_connected)[1:]
    log_index = np.where(is_connected, 0.0, np.nan)
    normal_matrix = np.diag(count_matrix.sum(axis=1)) - count_matrix
    log_index[free_indices] = np.linalg.solve(
        normal_matrix[np.ix_(free_indices, free_indices)], net_growth[free_indices]
    )
    return log_index
