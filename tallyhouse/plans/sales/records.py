"""The sales schema, readers and cleaning steps shared by all sales jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import leading_date, minute_timestamp, whole_number
from tallyhouse.functions.recoding import replace_substrings
from tallyhouse.functions.scales import year_label
from tallyhouse.operators.columns import (
    Step,
    convert_columns,
    drop,
    insert,
    chain_steps,
)
from tallyhouse.operators.rows import drop_null_rows
from tallyhouse.sources.csv_files import read_headerless_csv
from tallyhouse.sources.tables import read_table

# The fields of the headerless files, in order. Cleaned tables keep the first ten.
SALE_FIELDS = [
    "transaction_id",
    "price",
    "transaction_date",
    "postcode",
    "property_type",
    "is_new_build",
    "duration",
    "paon",
    "saon",
    "street",
    "locality",
    "town",
    "district",
    "county",
    "sale_category",
    "record_status",
]
KEPT_FIELDS = SALE_FIELDS[:10]
DROPPED_FIELDS = SALE_FIELDS[10:]
MALFORMED_LINE_COLUMN = "misfit_line"

# Property type codes and their display names.
TYPE_NAMES = {"D": "Detached", "F": "Flat", "O": "Other", "S": "Semi", "T": "Terraced"}

# "Other" covers anything from garages to office blocks, so models exclude it.
OTHER_TYPE = "O"
HOME_TYPES = [code for code in TYPE_NAMES if code != OTHER_TYPE]

SUMMARY_KEYS = ["transaction_year", "property_type"]


def read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full sales table with all columns as strings."""
    return read_table(spark, data_dir, "price_paid")


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full sales table with typed prices and dates."""
    return typed_sales(read_raw_sales(spark, data_dir))


def read_sales_csv(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read headerless sales CSVs as 16 string columns, plus the raw line if its field count is wrong."""
    return read_headerless_csv(
        spark, path, SALE_FIELDS, misfits_to=MALFORMED_LINE_COLUMN, multiline=multiline
    )


def typed_sales(raw_sales: DataFrame) -> DataFrame:
    """Parse the integer price and the date (null if invalid), and add ``transaction_year``."""
    sales = convert_columns(
        raw_sales, {"price": whole_number, "transaction_date": leading_date}
    )
    return sales.withColumn("transaction_year", F.year("transaction_date"))


def filter_priced_and_dated(sales: DataFrame) -> DataFrame:
    """Keep typed sales with a non-null price and date."""
    return drop_null_rows(sales, ["price", "transaction_date", "transaction_year"])


def summarise_sales(sales: DataFrame) -> DataFrame:
    """Count typed sales and sum their prices by year and property type."""
    return sales.groupBy(SUMMARY_KEYS).agg(
        F.count("*").alias("sale_count"), F.sum("price").alias("price_sum")
    )


def build_cleaning_step(strict: bool = False) -> Step:
    """Return a step that cleans raw sales for analysis.

    It drops the last six fields, decodes the property type, converts the price to a bigint and the
    date to a timestamp, and inserts the year as a string column after the date. An unparseable
    price or date becomes null, or fails the job if ``strict``.
    """
    conversions = {
        "price": lambda name: whole_number(name, "bigint"),
        "transaction_date": minute_timestamp,
    }

    def add_year(df: DataFrame) -> DataFrame:
        position = df.columns.index("transaction_date") + 1
        return insert(df, "transaction_year", year_label("transaction_date"), position)

    return chain_steps(
        lambda df: drop(df, DROPPED_FIELDS),
        lambda df: df.withColumn(
            "property_type", replace_substrings("property_type", TYPE_NAMES)
        ),
        lambda df: convert_columns(df, conversions, strict),
        add_year,
    )
