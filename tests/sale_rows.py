"""Build synthetic sales and monthly file lines for record-level job tests."""

import csv
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.sales.monthly_lines import LINE_SCHEMA
from tallyhouse.plans.sales.records import SALE_FIELDS


def sale(
    transaction_id: str,
    price: object,
    property_type: str = "D",
    year: int = 2020,
    status: str = "A",
) -> list:
    """Return the 16 string fields of a raw sale record."""
    leading_fields = [
        transaction_id,
        str(price),
        f"{year}-06-01 00:00",
        "AB1 2CD",
        property_type,
    ]
    return [*leading_fields, *["x"] * 10, status]


def line(line_id: int, month: int, fields: list) -> tuple:
    """Return a (line_id, file_month, raw_line) row for the given month of 2023."""
    return line_id, date(2023, month, 1), ",".join(f'"{field}"' for field in fields)


def create_sales_df(spark: SparkSession, sales: list) -> DataFrame:
    """Create a raw sales DataFrame with all columns typed as strings."""
    return spark.createDataFrame(
        sales, ", ".join(f"{name} string" for name in SALE_FIELDS)
    )


def create_lines_df(spark: SparkSession, lines: list) -> DataFrame:
    """Create a DataFrame of monthly file lines."""
    return spark.createDataFrame(lines, LINE_SCHEMA)


def write_sales_file(path: Path, sales: list) -> str:
    """Write sales to a headerless CSV file and return its parent directory."""
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows(sales)
    return str(path.parent)
