"""Least-squares regression of sale price on year and property type, over all sales."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.columns import rename
from tallyhouse.operators.features import one_hot
from tallyhouse.operators.parallel_lines import (
    ParallelLines,
    fit_by_group,
    holdout_score,
)
from tallyhouse.operators.regression import (
    fit_candidate_models,
    fit_least_squares,
    regression_metrics,
)
from tallyhouse.operators.reshape import unpivot_column_groups
from tallyhouse.operators.rows import filter_by_values, exclude_value
from tallyhouse.operators.sampling import is_in_test_set
from tallyhouse.plans.sales.records import (
    HOME_TYPES,
    OTHER_TYPE,
    SUMMARY_KEYS,
    filter_priced_and_dated,
    read_sales,
    read_sales_csv,
    typed_sales,
)
from tallyhouse.plans.sales.samples import SEED, TEST_FRACTION

CATEGORY_LEVELS = {"property_type": HOME_TYPES, "is_new_build": ["N", "Y"]}

_TYPE_INDICATORS = [f"property_type_{code}" for code in HOME_TYPES[1:]]
FEATURE_SETS = {
    "year": ["transaction_year"],
    "year_type": ["transaction_year", *_TYPE_INDICATORS],
    "year_type_new_build": ["transaction_year", *_TYPE_INDICATORS, "is_new_build_Y"],
}


def filter_home_sales(sales: DataFrame) -> DataFrame:
    """Keep sales that have a price, a date and one of the four residential property types."""
    return filter_priced_and_dated(
        filter_by_values(sales, "property_type", *HOME_TYPES)
    )


def with_holdout(sales: DataFrame) -> DataFrame:
    """Flag about 20% of sales as ``is_test``. Duplicates of a sale go to the same split."""
    return sales.withColumn(
        "is_test", is_in_test_set("transaction_id", TEST_FRACTION, SEED)
    )


def fit_price_model(sales: DataFrame) -> ParallelLines:
    """Regress price on year, with a shared slope and an intercept per property type."""
    return ParallelLines.fit(sales, "transaction_year", "price", "property_type")


def score_price_model(
    spark: SparkSession, source: str, *, multiline: bool = False
) -> DataFrame:
    """Fit and evaluate the model on an 80/20 train/test split of the source CSV files."""
    sales = _prepare_model_data(
        typed_sales(read_sales_csv(spark, source, multiline=multiline))
    )
    return holdout_score(sales, "transaction_year", "price", "property_type", "is_test")


def price_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted price of each sale in the test set."""
    sales = _prepare_model_data(read_sales(spark, data_dir))
    test_df = sales.filter("is_test").selectExpr(
        "transaction_id", "property_type", "transaction_year", "price AS actual_price"
    )
    return fit_price_model(sales.filter("NOT is_test")).predict(
        test_df, "predicted_price"
    )


def price_model_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per town to compare yearly price growth and goodness of fit."""
    sales = filter_home_sales(read_sales(spark, data_dir))
    town_models = fit_by_group(
        sales, "transaction_year", "price", "property_type", ["town"]
    )
    return rename(town_models, {"row_count": "sale_count", "slope": "yearly_growth"})


def price_features_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one-hot encoded feature table, dropping each categorical column's first level."""
    sales = exclude_value(read_sales(spark, data_dir), "property_type", OTHER_TYPE)
    features = one_hot(
        sales.select("transaction_id", "price", "transaction_year", *CATEGORY_LEVELS),
        CATEGORY_LEVELS,
    )
    return features.toDF(*(name.lower() for name in features.columns))


def price_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model coefficients, with the new-build flag as a second categorical feature."""
    train_df = _encode_home_sales(read_sales(spark, data_dir)).filter("NOT is_test")
    return fit_least_squares(
        train_df, FEATURE_SETS["year_type_new_build"], "price"
    ).terms(spark)


def price_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate nested feature sets on the same test set to measure each feature's contribution."""
    encoded_sales = _encode_home_sales(read_sales(spark, data_dir))
    models = fit_candidate_models(
        encoded_sales.filter("NOT is_test"), FEATURE_SETS, "price"
    )
    predictions = {
        name: {"predicted": model.prediction()} for name, model in models.items()
    }
    scored_sales = unpivot_column_groups(
        encoded_sales.filter("is_test"), ["price"], "features", predictions
    )
    return regression_metrics(scored_sales, "price", "predicted", ["features"])


def price_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors per year and property type to show where the linear model fits poorly."""
    predictions = price_model_predictions(spark, data_dir)
    return regression_metrics(
        predictions, "actual_price", "predicted_price", SUMMARY_KEYS
    )


def _encode_home_sales(sales: DataFrame) -> DataFrame:
    valid_sales = filter_by_values(
        filter_home_sales(sales), "is_new_build", *CATEGORY_LEVELS["is_new_build"]
    )
    return one_hot(with_holdout(valid_sales), CATEGORY_LEVELS)


def _prepare_model_data(sales: DataFrame) -> DataFrame:
    return with_holdout(
        filter_priced_and_dated(exclude_value(sales, "property_type", OTHER_TYPE))
    )
