"""Weekly case totals from a stream of daily reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import week_start
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.runner import update_summary_table, read_parquet_stream

REPORT_SCHEMA = (
    "area_code string, country string, report_date date, new_cases bigint, "
    "published_at timestamp_ntz"
)
LATE_AFTER_DAYS = 7


def keep_weekly_cases_current(
    spark: SparkSession, source: str, output: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Update the stored weekly case totals per country and return them.

    Reports are deduplicated by area and date, keeping the first to arrive. There is no watermark,
    so a report updates its week no matter how late it arrives.
    """
    reports = read_parquet_stream(spark, source, REPORT_SCHEMA, files_per_batch)
    reports = reports.dropDuplicates(["area_code", "report_date"])
    merge_funcs = {
        "report_count": F.sum,
        "late_reports": F.sum,
        "cases": F.sum,
        "peak_cases": F.max,
    }
    return update_summary_table(
        reports, StoredTable(spark, f"{output}/weeks"), _aggregate_by_week, merge_funcs
    )


def _aggregate_by_week(reports: DataFrame) -> DataFrame:
    delay_days = F.datediff(F.col("published_at").cast("date"), "report_date")
    return reports.groupBy(
        "country", week_start("report_date").alias("week_start")
    ).agg(
        F.count("*").alias("report_count"),
        F.count_if(delay_days > LATE_AFTER_DAYS).alias("late_reports"),
        F.sum("new_cases").alias("cases"),
        F.max("new_cases").alias("peak_cases"),
    )
