"""Clean, validate and append the raw lines of the monthly files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import null_if_empty
from tallyhouse.operators.rows import append, deduplicate_with_count
from tallyhouse.operators.snapshots import snapshot
from tallyhouse.plans.sales.records import (
    KEPT_FIELDS,
    SALE_FIELDS,
    read_raw_sales,
    typed_sales,
    build_cleaning_step,
)
from tallyhouse.session import new_work_dir
from tallyhouse.sources.csv_lines import parse_lines_permissive, parse_lines
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_table

log = logging.getLogger(__name__)

LINE_SCHEMA = "line_id bigint, file_month date, raw_line string"
ADD, CHANGE, DELETE = "A", "C", "D"
STATUSES = (ADD, CHANGE, DELETE)

# Validation errors for a typed line. The first matching condition determines the verdict.
_ERROR_CONDITIONS = {
    "blank": "raw_line IS NULL OR raw_line = ''",
    "bad_quoting": "field_count IS NULL",
    "wrong_field_count": f"field_count != {len(SALE_FIELDS)}",
    "no_id": "transaction_id IS NULL",
    "bad_price": "price IS NULL",
    "bad_date": "transaction_date IS NULL",
    "bad_status": f"record_status IS NULL OR record_status NOT IN {STATUSES}",
}


@dataclass(frozen=True)
class QuarantineResult:
    """The accepted and quarantine tables, with line counts per verdict."""

    accepted: StoredTable
    quarantine: StoredTable
    verdict_counts: dict[str, int]


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all monthly files."""
    return read_table(spark, data_dir, "price_paid_lines")


def parse_sale_lines(lines: DataFrame) -> DataFrame:
    """Add the 16 parsed sale fields as string columns, dropping malformed lines."""
    return parse_lines(lines, "raw_line", SALE_FIELDS)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the typed fields and a ``verdict`` column: ``ok`` or the first validation error."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{verdict}'"
        for verdict, condition in _ERROR_CONDITIONS.items()
    )
    typed_lines = typed_sales(parse_lines_permissive(lines, "raw_line", SALE_FIELDS))
    return typed_lines.withColumn(
        "verdict", F.expr(f"CASE {when_clauses} ELSE 'ok' END")
    )


def quarantine_lines(lines: DataFrame, output: str) -> QuarantineResult:
    """Write valid lines to a typed table and quarantine the rest with their verdict and raw text."""
    is_valid = F.col("verdict") == "ok"
    validated = snapshot(
        validate_lines(lines).withColumn(
            "raw_line", F.when(~is_valid, F.col("raw_line"))
        ),
        **{
            verdict: F.expr(f"count_if(verdict = '{verdict}')")
            for verdict in ["ok", *_ERROR_CONDITIONS]
        },
    )
    accepted = StoredTable(lines.sparkSession, f"{output}/accepted")
    accepted.overwrite(
        validated.rows.filter(is_valid).drop("raw_line", "field_count", "verdict")
    )
    quarantine = StoredTable(lines.sparkSession, f"{output}/quarantine")
    diagnostic_columns = ["verdict", "field_count", "transaction_id", "paon"]
    quarantine.overwrite(
        validated.rows.filter(~is_valid).select(*lines.columns, *diagnostic_columns)
    )
    log.info("Verdicts on %d lines: %s", validated.row_count, validated.metrics)
    return QuarantineResult(accepted, quarantine, validated.metrics)


def csv_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split monthly lines into accepted and quarantine tables, and return each line's verdict."""
    output = output or new_work_dir(spark, "lines")
    result = quarantine_lines(read_lines(spark, data_dir), output)
    valid_lines = result.accepted.read().withColumns(
        {"verdict": F.lit("ok"), "field_count": F.lit(len(SALE_FIELDS))}
    )
    output_columns = ["line_id", "verdict", "field_count", "transaction_id", "paon"]
    return append(
        valid_lines.select(output_columns),
        result.quarantine.read().select(output_columns),
    )


def price_paid_wrangle(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Apply the shared cleaning step to every well-formed monthly line."""
    sales = parse_sale_lines(read_lines(spark, data_dir)).select(
        "line_id", *SALE_FIELDS
    )
    return sales.transform(build_cleaning_step(strict))


def price_paid_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the monthly lines with the full sales table and deduplicate, counting occurrences."""
    base_sales = read_raw_sales(spark, data_dir)
    monthly_sales = parse_sale_lines(read_lines(spark, data_dir))
    blanks_as_null = [null_if_empty(name).alias(name) for name in KEPT_FIELDS]
    return deduplicate_with_count(
        append(base_sales.select(blanks_as_null), monthly_sales.select(KEPT_FIELDS))
    )
