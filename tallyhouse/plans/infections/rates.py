"""Reshape and summarise sheets whose rate columns are named ``<region>__<measure>``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import finite, is_finite
from tallyhouse.functions.recoding import compare
from tallyhouse.functions.scales import censor, month_year_label, percent_label
from tallyhouse.operators.columns import convert_columns, select_columns
from tallyhouse.operators.reshape import unpivot_column_groups, to_long
from tallyhouse.operators.sheets import average_sheet_measures
from tallyhouse.sources.csv_files import read_csv_as_text
from tallyhouse.sources.tables import read_table

RELEASE_KEY = ["study_id", "released_on"]
SHEET_KEY = [*RELEASE_KEY, "survey_date"]
SEPARATOR = "__"
MEASURES = ["lower", "central", "upper"]

ALERT_LEVEL = 0.02
RATE_LIMITS = (0.0, 0.04)


def read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide-format sheets for all studies and releases."""
    return read_table(spark, data_dir, "infection_survey")


def rate_column(region: str, measure: str) -> str:
    """Return the column name for a region and measure."""
    return f"{region}{SEPARATOR}{measure}"


def extract_regions(sheets: DataFrame) -> list[str]:
    """Extract the distinct regions from the column names, preserving column order."""
    rate_columns = (name for name in sheets.columns if SEPARATOR in name)
    return list(dict.fromkeys(name.rsplit(SEPARATOR, 1)[0] for name in rate_columns))


def unpivot_rates(
    sheets: DataFrame, id_columns: Sequence[str] = SHEET_KEY, separator: str = SEPARATOR
) -> DataFrame:
    """Unpivot all non-ID columns to long format. Non-finite rates become null."""
    unpivoted = to_long(
        sheets,
        id_columns,
        names_to=["region", "measure_name"],
        values_to="rate",
        read_name=lambda name: name.rsplit(separator, 1),
    )
    return unpivoted.withColumn("rate", finite("rate"))


def rates_by_region(
    sheets: DataFrame, id_columns: Sequence[str] = SHEET_KEY
) -> DataFrame:
    """Unpivot to one row per region, with ``lower_rate``, ``central_rate`` and ``upper_rate``."""
    column_groups = {
        region: {
            f"{measure}_rate": rate_column(region, measure) for measure in MEASURES
        }
        for region in extract_regions(sheets)
    }
    rates = unpivot_column_groups(sheets, id_columns, "region", column_groups)
    return convert_columns(rates, {f"{measure}_rate": finite for measure in MEASURES})


def report_regional_rates(
    spark: SparkSession, source: str, *, multiline: bool = False
) -> DataFrame:
    """Average central rates per release and region, inferring regions from the CSV header."""
    raw = read_csv_as_text(spark, source, multiline=multiline)
    typed = convert_columns(
        raw, {"study_id": "bigint", "released_on": "date"}, strict=True
    )
    id_columns = [name for name in raw.columns if SEPARATOR not in name]
    means = average_sheet_measures(
        typed, id_columns, SEPARATOR, by=RELEASE_KEY, measure="central"
    )
    return means.drop("measure_name").toDF(
        *RELEASE_KEY, "region", "rate_count", "average_rate"
    )


def survey_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sheets to one row per date, region and measure."""
    return unpivot_rates(read_sheets(spark, data_dir))


def survey_estimate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimates per region and date, flagging whether lower <= central <= upper."""
    lower_check = "int(lower_rate <= central_rate)"
    upper_check = "int(central_rate <= upper_rate)"
    bands = rates_by_region(read_sheets(spark, data_dir).distinct())
    # Sum the checks so that null estimates propagate; false AND null would evaluate to false.
    return bands.withColumn("in_order", F.expr(f"{lower_check} + {upper_check} = 2"))


def survey_threshold_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each central rate with the alert threshold, applying chart limits and labels."""
    sheets = read_sheets(spark, data_dir)
    central = {
        region: rate_column(region, "central") for region in extract_regions(sheets)
    }
    window = Window.partitionBy(RELEASE_KEY)
    first_dates = {
        f"{name}_since": F.min(F.when(is_finite(name), F.col("survey_date"))).over(
            window
        )
        for name in central.values()
    }
    rates = unpivot_column_groups(
        select_columns(sheets, [*SHEET_KEY, *central.values()])
        .distinct()
        .withColumns(first_dates),
        SHEET_KEY,
        "region",
        {
            region: {"rate": name, "label_date": f"{name}_since"}
            for region, name in central.items()
        },
    )
    return rates.filter(is_finite("rate")).select(
        *SHEET_KEY,
        "region",
        censor("rate", *RATE_LIMITS).alias("shown_rate"),
        compare("rate", ALERT_LEVEL, greater="above", equal="at", less="below").alias(
            "level_side"
        ),
        percent_label("rate").alias("rate_label"),
        month_year_label("survey_date").alias("month_label"),
        "label_date",
    )


def survey_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each release's revisions to previously published central rates.

    Each rate is compared with the previous non-null rate for its date. Of the ``compared_days``,
    ``revised_days`` counts changed rates and ``left_band`` those outside the previous bounds.
    """
    window = Window.partitionBy("study_id", "survey_date", "region").orderBy(
        "released_on"
    )
    lower, central, upper = (
        F.lag(f"{measure}_rate").over(window) for measure in MEASURES
    )
    rate = F.col("central_rate")
    return (
        rates_by_region(read_sheets(spark, data_dir).distinct())
        .filter(rate.isNotNull())
        .withColumns(
            {"revision": rate - central, "left_band": ~rate.between(lower, upper)}
        )
        .filter("revision IS NOT NULL")
        .groupBy(*RELEASE_KEY, "region")
        .agg(
            F.expr("count(*) AS compared_days"),
            F.expr("count_if(revision != 0) AS revised_days"),
            F.expr("avg(revision) AS mean_revision"),
            F.expr("max(abs(revision)) AS largest_revision"),
            F.expr("count_if(left_band) AS left_band"),
        )
    )
