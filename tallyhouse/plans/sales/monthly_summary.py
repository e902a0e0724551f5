"""Incrementally maintain a summary of all sales as of each monthly file.

Each month's summary is the previous summary plus that month's deltas: a changed sale is subtracted
from its old group and, unless deleted, added to its new one. Under the output directory,
``summary`` holds the result. ``originals`` and ``versions`` hold the group keys and price of the
base sales (the full table) and of every change, respectively, so raw text is parsed only once.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.rows import append, get_latest_records
from tallyhouse.operators.snapshots import checkpoint, snapshot
from tallyhouse.plans.sales.merging import LINE_ORDER, SALE_KEY, parse_sale_changes
from tallyhouse.plans.sales.monthly_lines import read_lines
from tallyhouse.plans.sales.records import SUMMARY_KEYS, read_raw_sales, typed_sales
from tallyhouse.session import new_work_dir, run_concurrently
from tallyhouse.sources.changes import BatchTable
from tallyhouse.sources.stored import StoredTable

log = logging.getLogger(__name__)

_SUMMARY_INPUT_COLUMNS = [*SALE_KEY, *SUMMARY_KEYS, "price"]

# priced_count distinguishes a group whose prices sum to 0 from one with only null prices.
_METRIC_COLUMNS = ["sale_count", "priced_count", "price_sum"]


def get_applied_months(spark: SparkSession, output: str) -> list[date]:
    """Return the months in the stored summary."""
    return sorted(map(date.fromisoformat, _summary_table(spark, output).note()))


def refresh_monthly_summary(
    raw_sales: DataFrame, lines: DataFrame, output: str
) -> list[date]:
    """Apply monthly lines to the stored summary and return the refreshed months.

    ``lines`` may be one new file, late-arriving lines for an earlier month, or the full history;
    monthly batches that were already applied are skipped. Late-arriving lines trigger a recompute
    from their month onwards. ``raw_sales`` is read only on the first run. The summary and its
    batch metadata are committed atomically, so a failed run cannot leave a month partially applied.
    """
    spark = lines.sparkSession
    summary = _summary_table(spark, output)
    versions = BatchTable(spark, f"{output}/versions")
    originals = StoredTable(spark, f"{output}/originals")
    applied_digests = summary.note()
    changed_months = _find_changed_months(lines, applied_digests)
    if not changed_months and summary.exists():
        return []

    def store_originals() -> None:
        if not originals.exists():
            originals.overwrite(
                typed_sales(raw_sales).select(_SUMMARY_INPUT_COLUMNS).distinct()
            )

    changes = typed_sales(
        parse_sale_changes(lines.filter(F.col("file_month").isin(list(changed_months))))
    )
    changes = changes.select(*_SUMMARY_INPUT_COLUMNS, *LINE_ORDER, "is_deleted")
    run_concurrently(spark, [store_originals, lambda: versions.append(changes)])
    for month, digest in changed_months.items():
        applied_digests.setdefault(month.isoformat(), []).append(digest)
    months = sorted(map(date.fromisoformat, applied_digests))
    unaffected_months = [month for month in months if month < min(changed_months)]
    pending_months = months[len(unaffected_months) :]

    deltas = _compute_deltas(
        originals.read(),
        versions.read(),
        pending_months,
        from_scratch=not unaffected_months,
    )
    retained_dfs = []
    if unaffected_months:
        retained_dfs = [
            summary.read().filter(F.col("file_month") <= unaffected_months[-1])
        ]
        baseline = (
            retained_dfs[0]
            .filter(F.col("file_month") == unaffected_months[-1])
            .drop("file_month")
        )
        deltas = append(deltas, baseline.withColumn("step", F.lit(1)))
    summary.overwrite(
        append(_accumulate_deltas(deltas, pending_months), *retained_dfs),
        note=applied_digests,
    )
    log.info("Applied %d months to %s", len(pending_months), summary.path)
    return pending_months


def read_monthly_summary(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored sales totals per year and property type as of each monthly file."""
    return _summary_table(spark, output).read().drop("priced_count")


def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh and return the stored totals per year and property type as of each monthly file."""
    output = output or new_work_dir(spark, "monthly-summary")
    refresh_monthly_summary(
        read_raw_sales(spark, data_dir), read_lines(spark, data_dir), output
    )
    return read_monthly_summary(spark, output)


def _summary_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/summary")


def _find_changed_months(
    lines: DataFrame, applied_digests: Mapping[str, list[str]]
) -> dict[date, str]:
    """Hash each month's line IDs and return the digests not yet applied, keyed by month."""
    digest_expr = F.expr("concat_ws('-', count(*), hex(bit_xor(xxhash64(line_id))))")
    batches = lines.groupBy("file_month").agg(digest_expr).collect()
    return {
        month: digest
        for month, digest in batches
        if digest not in applied_digests.get(month.isoformat(), [])
    }


def _compute_deltas(
    sales: DataFrame,
    changes: DataFrame,
    pending_months: Sequence[date],
    from_scratch: bool,
) -> DataFrame:
    """Compute net deltas per group and ``step`` (1 and up for pending months, 0 for earlier ones).

    Each version of a sale is added at its own step and subtracted at the next version's step.
    Base sales are added at step 1 if the summary is built ``from_scratch``. Otherwise only
    sales that changed in a pending month are processed.
    """
    step = F.array_position(_month_array(pending_months), F.col("file_month")).cast(
        "int"
    )
    changes = changes.withColumn("step", step)
    if not from_scratch:
        changed_keys = (
            changes.filter(F.col("file_month") >= pending_months[0])
            .select(SALE_KEY)
            .distinct()
        )
        changed_keys = snapshot(changed_keys)
        sales, changes = (
            join_lookup(df, changed_keys, SALE_KEY, "inner") for df in (sales, changes)
        )
    version_window = Window.partitionBy(SALE_KEY).orderBy("step")
    versions = checkpoint(
        get_latest_records(changes, [*SALE_KEY, "step"], LINE_ORDER).withColumns(
            {
                "next_step": F.lead("step").over(version_window),
                "last_step": F.lag("step").over(version_window),
            }
        )
    )
    first_changes = versions.filter("last_step IS NULL").selectExpr(
        *SALE_KEY, "step AS next_step"
    )
    initial_step = F.lit(1 if from_scratch else 0)
    originals = sales.join(first_changes, SALE_KEY, "left").withColumn(
        "step", initial_step
    )
    return (
        append(originals, versions.filter("NOT is_deleted").select(originals.columns))
        .selectExpr(
            *SUMMARY_KEYS, "price", "stack(2, step, 1, next_step, -1) AS (step, sign)"
        )
        .filter("step > 0")
        .groupBy("step", *SUMMARY_KEYS)
        .agg(
            F.expr("sum(sign) AS sale_count"),
            F.expr("sum(if(price IS NULL, 0, sign)) AS priced_count"),
            F.expr("sum(bigint(price) * sign) AS price_sum"),
        )
    )


def _accumulate_deltas(deltas: DataFrame, pending_months: Sequence[date]) -> DataFrame:
    """Compute running totals by applying each delta to its month and all later months."""
    effective_months = F.slice(
        _month_array(pending_months), F.col("step"), len(pending_months)
    )
    return (
        deltas.withColumn("file_month", F.explode(effective_months))
        .groupBy("file_month", *SUMMARY_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
        .filter("sale_count > 0")
        .withColumn("price_sum", F.expr("if(priced_count > 0, price_sum, NULL)"))
    )


def _month_array(months: Sequence[date]) -> Column:
    return F.lit([month.isoformat() for month in months]).cast("array<date>")
