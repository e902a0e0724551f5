"""Datasets for the daily case charts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.recoding import compare, map_codes
from tallyhouse.functions.scales import (
    floor_to_break,
    censor,
    day_month_label,
    get_month_breaks,
    thousands_label,
)
from tallyhouse.operators.charts import (
    line_segments,
    assign_reveal_frames,
    stack_segments,
    with_level,
)
from tallyhouse.operators.columns import rename
from tallyhouse.operators.joins import with_global_aggregates
from tallyhouse.operators.reshape import compare_periods
from tallyhouse.operators.rows import filter_greater_than
from tallyhouse.operators.snapshots import checkpoint
from tallyhouse.plans.cases.measures import REPORT_KEY, read_reports
from tallyhouse.sources.csv_files import read_csv

# Country colour palette shared by all charts.
COUNTRY_COLOURS = {
    "Aldmark": "#5694ca",
    "Corvany": "#003078",
    "Dunwyn": "#d4351c",
    "North Brelland": "#ffdd00",
}

CASE_LIMITS = (0, 60_000)
CASE_BREAKS = range(10_000, 70_001, 10_000)
DATE_BREAKS = get_month_breaks(date(2020, 3, 1), date(2021, 3, 1), step=2)
LOCKDOWN_LEVEL = 40_000
FIRST_LOCKDOWN = date(2020, 3, 20)
COMPARED_DATES = (date(2021, 1, 2), date(2021, 3, 2))
ANIMATION_CUTOFF_DATE = date(2021, 2, 1)


def stacked_daily_bars(reports: DataFrame) -> DataFrame:
    """Stack daily cases by country, adding date and country totals, legend order and colours."""
    cases = F.sum("new_cases").alias("cases")
    bars = checkpoint(reports.groupBy("report_date", "country").agg(cases))
    segments = stack_segments(bars, ["report_date"], "country", "cases").withColumns(
        {
            "date_total": F.sum("cases").over(Window.partitionBy("report_date")),
            "country_total": F.sum("cases").over(Window.partitionBy("country")),
        }
    )
    with_legend = with_level(segments, "country", "legend_order", reverse=True)
    return with_legend.withColumn("colour", map_codes("country", COUNTRY_COLOURS))


def report_daily_cases(
    spark: SparkSession, source: str, *, multiline: bool = False
) -> DataFrame:
    """Build the daily stacked bar chart data from CSV reports with a header row."""
    schema = "report_date date, country string, new_cases bigint"
    return stacked_daily_bars(read_csv(spark, source, schema, multiline=multiline))


def case_line_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily case series per area, split at nulls and values outside the axis limits."""
    shown_cases = censor("new_cases", *CASE_LIMITS).alias("shown_cases")
    points = read_reports(spark, data_dir).select(*REPORT_KEY, shown_cases).distinct()
    lines = line_segments(points, ["area_code"], "report_date", "shown_cases")
    return lines.select(*REPORT_KEY, "point_index", "shown_cases", "segment_index")


def case_start_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's daily cases on 2 January and 2 March 2021, for a dumbbell chart."""
    reports = read_reports(spark, data_dir)
    pairs = compare_periods(
        reports, ["area_code"], "report_date", "new_cases", *COMPARED_DATES
    )
    return rename(
        pairs, {"start": "start_cases", "end": "end_cases", "change": "case_change"}
    )


def case_reveal_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign animation frames to each point in the case series after 1 February 2021."""
    points = read_reports(spark, data_dir).select(*REPORT_KEY, "new_cases")
    animated_points = filter_greater_than(points, "report_date", ANIMATION_CUTOFF_DATE)
    return assign_reveal_frames(animated_points, ["area_code"], "report_date")


def case_reference_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each report with the lockdown threshold and date, adding label anchors for both."""
    points = read_reports(spark, data_dir).select(*REPORT_KEY, "new_cases")
    level_side = compare(
        "new_cases", LOCKDOWN_LEVEL, greater="above", equal="at", less="below"
    )
    event_side = compare(
        "report_date", FIRST_LOCKDOWN, greater="after", equal="on", less="before"
    )
    classified_points = points.withColumns(
        {"level_side": level_side, "event_side": event_side}
    )
    label_anchors = {
        "label_date": F.min("report_date"),
        "label_cases": F.max("new_cases"),
    }
    return with_global_aggregates(classified_points, points, **label_anchors)


def case_step_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin reports by the date and case axis breaks, with counts, case totals and labels."""
    buckets = (
        read_reports(spark, data_dir)
        .groupBy(
            floor_to_break("report_date", DATE_BREAKS).alias("date_break"),
            floor_to_break("new_cases", CASE_BREAKS).alias("case_break"),
        )
        .agg(F.count("*").alias("report_count"), F.sum("new_cases").alias("case_sum"))
    )
    return buckets.select(
        "date_break",
        "case_break",
        day_month_label("date_break").alias("date_label"),
        thousands_label("case_break").alias("case_label"),
        "report_count",
        "case_sum",
    )
