"""Merge monthly inserts, updates and deletes into the sales table.

Each row is versioned by the line that last changed it, and deleted sales are kept as tombstones.
Merges are therefore idempotent and order-independent: an older line never overwrites a newer one.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.rows import get_latest_records
from tallyhouse.operators.snapshots import snapshot
from tallyhouse.plans.sales.monthly_lines import (
    DELETE,
    STATUSES,
    parse_sale_lines,
    read_lines,
)
from tallyhouse.plans.sales.records import SALE_FIELDS, read_raw_sales
from tallyhouse.session import new_work_dir
from tallyhouse.sources.changes import MergeOnReadTable
from tallyhouse.sources.csv_lines import parse_lines_permissive

log = logging.getLogger(__name__)

SALE_KEY = ["transaction_id"]
LINE_ORDER = ["file_month", "line_id"]


@dataclass(frozen=True)
class MergeCounts:
    """Counts of sales inserted, replaced and deleted by a merge, and of invalid lines skipped."""

    inserted: int
    replaced: int
    deleted: int
    skipped_lines: int


@dataclass(frozen=True)
class ParsedChanges:
    """Valid ``changes``, and the ``skipped`` lines with a rejection ``reason`` for each."""

    changes: DataFrame
    skipped: DataFrame
    skipped_count: int


def parse_sale_changes(lines: DataFrame) -> DataFrame:
    """Parse valid lines into change records: sale fields, ordering columns and ``is_deleted``."""
    return _select_changes(parse_sale_lines(lines))


def split_changes_and_rejects(lines: DataFrame) -> ParsedChanges:
    """Parse the lines once and split them into valid changes and rejected lines."""
    reason = (
        F.when(~F.col("field_count").eqNullSafe(len(SALE_FIELDS)), "malformed")
        .when(F.col("transaction_id").isNull(), "no_id")
        .otherwise("bad_status")
    )
    parsed = parse_lines_permissive(lines, "raw_line", SALE_FIELDS)
    parsed_snapshot = snapshot(
        parsed.withColumn("raw_line", F.when(~_is_valid_change(), F.col("raw_line"))),
        skipped=F.count_if(~_is_valid_change()),
    )
    skipped = parsed_snapshot.rows.filter(~_is_valid_change()).select(
        *lines.columns, reason.alias("reason")
    )
    return ParsedChanges(
        _select_changes(parsed_snapshot.rows),
        skipped,
        parsed_snapshot.metrics["skipped"],
    )


def open_sales_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Open the sales table under a job's output directory."""
    return MergeOnReadTable(spark, f"{output}/sales", SALE_KEY, LINE_ORDER)


def write_initial_load(raw_sales: DataFrame, table: MergeOnReadTable) -> None:
    """Initialise the base table with deduplicated sales, unless it already exists."""
    if not table.base.exists():
        metadata_defaults = [
            "date(NULL) AS file_month",
            "bigint(NULL) AS line_id",
            "false AS is_deleted",
        ]
        table.base.overwrite(
            raw_sales.select(SALE_FIELDS).distinct().selectExpr("*", *metadata_defaults)
        )


def fold_sales(spark: SparkSession, output: str) -> None:
    """Compact batch and streaming sales changes into ``<output>/sales/base``."""
    open_sales_table(spark, output).fold()


def read_current_sales(table: MergeOnReadTable) -> DataFrame:
    """Read the current sales, excluding tombstones."""
    return table.read().filter("NOT is_deleted").drop("is_deleted")


def merge_lines(lines: DataFrame, table: MergeOnReadTable) -> MergeCounts:
    """Merge monthly change lines into the sales table, writing only the changed rows."""
    parsed = split_changes_and_rejects(lines)
    latest_changes = get_latest_records(parsed.changes, SALE_KEY, LINE_ORDER)
    stored_versions = table.read().selectExpr(
        *SALE_KEY,
        "struct(file_month, line_id) AS decided_by",
        "NOT is_deleted AS existed",
    )
    matched_versions = stored_versions.join(parsed.changes, SALE_KEY, "left_semi")
    newer_changes = snapshot(
        latest_changes.join(matched_versions, SALE_KEY, "left").filter(
            "decided_by IS NULL OR decided_by < struct(file_month, line_id)"
        ),
        inserted=F.expr("count_if(existed IS NOT TRUE AND NOT is_deleted)"),
        replaced=F.expr("count_if(existed AND NOT is_deleted)"),
        deleted=F.expr("count_if(existed AND is_deleted)"),
    )
    if newer_changes.row_count:
        table.changes.append(newer_changes.rows.select(latest_changes.columns))
    counts = MergeCounts(**newer_changes.metrics, skipped_lines=parsed.skipped_count)
    log.info("Merged into %s: %s", table.base.path, counts)
    return counts


def price_paid_merge_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the initial load, merge the monthly changes and return the current sales."""
    table = open_sales_table(spark, output or new_work_dir(spark, "sales"))
    write_initial_load(read_raw_sales(spark, data_dir), table)
    merge_lines(read_lines(spark, data_dir), table)
    return read_current_sales(table).select(*SALE_FIELDS[:5], "town", "line_id")


def _select_changes(parsed: DataFrame) -> DataFrame:
    is_deleted = (F.col("record_status") == DELETE).alias("is_deleted")
    return parsed.filter(_is_valid_change()).select(
        *SALE_FIELDS, *LINE_ORDER, is_deleted
    )


def _is_valid_change() -> Column:
    has_valid_status = F.col("record_status").isin(*STATUSES).eqNullSafe(True)
    return F.col("transaction_id").isNotNull() & has_valid_status
