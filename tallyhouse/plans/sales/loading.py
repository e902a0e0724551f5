"""Batch jobs that ingest the full sales dataset from headerless CSV files."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import rename
from tallyhouse.operators.rows import append
from tallyhouse.plans.sales.records import (
    KEPT_FIELDS,
    MALFORMED_LINE_COLUMN,
    SUMMARY_KEYS,
    read_sales_csv,
    summarise_sales,
    typed_sales,
    build_cleaning_step,
)
from tallyhouse.sources.files import fingerprint_files
from tallyhouse.sources.stored import StoredTable

log = logging.getLogger(__name__)


def load_sales(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    table_format: str = "parquet",
    partition_by_year: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Load the sales files into a raw table and a clean, typed table, and return the clean one.

    Both are written as plain files, at ``<output>/raw`` and ``<output>/clean``. Columns found only
    in an earlier version of the clean table are retained as nulls. Lines without exactly 16 fields
    are parsed permissively, and their full text is saved to ``<output>/misfits``.
    """
    raw = StoredTable(spark, f"{output}/raw", table_format)
    _write_raw_table(read_sales_csv(spark, source, multiline=multiline), raw, output)
    raw_df = raw.read()
    log.info("Loaded %d sales as %s", raw.row_count(), raw_df.schema.simpleString())

    clean = StoredTable(spark, f"{output}/clean", table_format)
    clean.overwrite(
        rename(
            typed_sales(raw_df.select(KEPT_FIELDS)),
            {"property_type": "property_type_code"},
        ),
        merge_schema=True,
        partition_by=["transaction_year"] if partition_by_year else [],
    )
    return clean.read()


def summarise_sales_files(
    spark: SparkSession, source: str, *, multiline: bool = False
) -> DataFrame:
    """Aggregate sale counts and price totals from the files by year and property type label.

    Only the first five fields are used, so lines with too few or too many fields are included.
    """
    sales = read_sales_csv(spark, source, multiline=multiline).transform(
        build_cleaning_step()
    )
    return sales.groupBy(SUMMARY_KEYS).agg(
        F.count("transaction_id").alias("transaction_id_count"),
        F.sum("price").alias("price_sum"),
    )


def log_row_count(table_name: str, row_count: int) -> None:
    """Log the row count of a refreshed table."""
    log.info("The %s table has %d rows", table_name, row_count)


def refresh_sales(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    table_format: str = "parquet",
    multiline: bool = False,
    report: Callable[[str, int], None] = log_row_count,
) -> dict[str, StoredTable]:
    """Refresh the raw, clean and summary tables from the sales files, in that order.

    Each table records a fingerprint of its source files, so a rerun after an interruption skips
    completed tables. Readers see a table's old version until the new one is fully written.
    ``report`` is called with each table's name and row count once it is up to date. Lines
    without exactly 16 fields are handled as in ``load_sales``.
    """
    tables = {
        name: StoredTable(spark, f"{output}/{name}", table_format)
        for name in ("raw", "clean", "summary")
    }
    builders = {
        "clean": lambda: typed_sales(tables["raw"].read().select(KEPT_FIELDS)),
        "summary": lambda: summarise_sales(tables["clean"].read()),
    }
    source_metadata = {
        "files": fingerprint_files(spark, source),
        "format": table_format,
        "multiline": multiline,
    }
    lines = read_sales_csv(spark, source, multiline=multiline)
    if tables["raw"].note() != source_metadata:
        _write_raw_table(lines, tables["raw"], output, source_metadata)
    elif _malformed_lines_table(spark, output).note() != source_metadata:
        _write_malformed_lines(lines, output, source_metadata)
    for name, table in tables.items():
        if table.note() != source_metadata:
            table.overwrite(builders[name](), note=source_metadata)
        report(name, table.row_count())
    return tables


def control_totals(tables: Mapping[str, StoredTable]) -> DataFrame:
    """Read the refreshed tables back and return control totals for reconciliation."""
    total_exprs = {
        "raw": ("count(*)", "bigint(NULL)"),
        "clean": ("count(*)", "sum(price)"),
        "summary": ("coalesce(sum(sale_count), 0)", "sum(price_sum)"),
    }
    totals = []
    for name, (sale_count, price_sum) in total_exprs.items():
        df = tables[name].read()
        totals.append(
            df.selectExpr(
                f"'{name}' AS table_name",
                f"{len(df.columns)} AS column_count",
                "count(*) AS row_count",
                f"{sale_count} AS sale_count",
                f"{price_sum} AS price_sum",
            )
        )
    return append(*totals)


def _write_raw_table(
    lines: DataFrame, raw: StoredTable, output: str, note: dict | None = None
) -> None:
    """Write the raw table, rescanning the source only if there are malformed lines to save."""
    observation = Observation()
    raw.overwrite(
        lines.observe(
            observation, F.count(MALFORMED_LINE_COLUMN).alias("misfits")
        ).drop(MALFORMED_LINE_COLUMN),
        note=note,
    )
    _write_malformed_lines(
        lines if observation.get["misfits"] else lines.limit(0), output, note
    )


def _write_malformed_lines(lines: DataFrame, output: str, note: dict | None) -> None:
    malformed_table = _malformed_lines_table(lines.sparkSession, output)
    malformed_table.overwrite(
        lines.filter(F.col(MALFORMED_LINE_COLUMN).isNotNull()), note=note
    )
    if count := malformed_table.row_count():
        log.warning(
            "%d lines do not have 16 fields; their text is at %s",
            count,
            malformed_table.path,
        )


def _malformed_lines_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/misfits")
