"""Rolling, cumulative and weekly measures per area.

Reports are deduplicated before windowing, so each window has one row per calendar day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import rate_per, week_start
from tallyhouse.functions.parsing import scientific_whole_number
from tallyhouse.operators.reconcile import reconcile_reported_total
from tallyhouse.operators.time_windows import (
    Timeline,
    rolling_window,
    prior_period,
    period_to_date,
    window_measures,
)
from tallyhouse.sources.tables import read_table

REPORT_KEY = ["area_code", "report_date"]
AREA_TIMELINE = Timeline(["area_code"], "report_date")
POPULATION_YEAR = "2018/19"


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily reports. Rows with the same area and date are exact duplicates."""
    return read_table(spark, data_dir, "daily_cases")


def case_window_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged, rolling mean and month-to-date cases, tests and ventilated beds per area."""
    measures = ["new_cases", "new_tests", "ventilated_beds"]
    measure_columns = [F.col(name).cast("bigint") for name in measures]
    reports = (
        read_reports(spark, data_dir).select(*REPORT_KEY, *measure_columns).distinct()
    )
    variants = {
        "prior_day": prior_period(1),
        "prior_week": prior_period(7),
        "mean_7_days": rolling_window(7, F.avg),
        "month_to_date": period_to_date("month"),
    }
    return window_measures(reports, AREA_TIMELINE, measures, variants)


def reconcile_running_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's daily tests with the daily change in its reported running total."""
    reported_total = scientific_whole_number("cum_tests").alias("stated_total")
    reports = read_reports(spark, data_dir).select(
        *REPORT_KEY, "new_tests", reported_total
    )
    return reconcile_reported_total(
        reports.distinct(), AREA_TIMELINE, "new_tests", "stated_total"
    )


def case_weekly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cases per 100,000 people by area, using populations from ``area_returns``."""
    populations = (
        read_table(spark, data_dir, "area_returns")
        .filter((F.col("year_text") == POPULATION_YEAR) & (F.col("population") > 0))
        .groupBy(F.col("org_code").alias("area_code"))
        .agg(F.max("population").alias("population"))
    )
    return (
        read_reports(spark, data_dir)
        .select(*REPORT_KEY, "new_cases")
        .distinct()
        .groupBy("area_code", week_start("report_date").alias("week_start"))
        .agg(
            F.count("new_cases").alias("days_reported"),
            F.sum("new_cases").alias("cases"),
        )
        .join(populations, "area_code", "left")
        .withColumn("rate_per_100000", rate_per("cases", "population", 100_000))
    )
