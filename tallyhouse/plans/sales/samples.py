"""Sample sales for local analysis and split them into training and test sets."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.sampling import (
    exact_split,
    compare_sample_counts,
    sample_rows,
)
from tallyhouse.plans.sales.records import read_raw_sales, read_sales

SEED = 42
SAMPLE_ONE_IN = 1000
TEST_FRACTION = 0.2


def price_paid_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 1 / SAMPLE_ONE_IN,
    seed: int | None = SEED,
) -> DataFrame:
    """Draw a random sample of raw sales (0.1% by default)."""
    output_columns = [
        "transaction_id",
        "price",
        "transaction_date",
        "property_type",
        "town",
    ]
    return sample_rows(
        read_raw_sales(spark, data_dir).select(output_columns), fraction, seed
    ).rows


def sample_count_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly sale counts estimated from a sample with the actual counts."""
    return compare_sample_counts(
        read_sales(spark, data_dir), ["transaction_year"], SAMPLE_ONE_IN, SEED
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign exactly 20% of the distinct sales to the test set."""
    return exact_split(
        read_raw_sales(spark, data_dir), "transaction_id", TEST_FRACTION, SEED
    )
