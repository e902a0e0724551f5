"""Parse lifespan estimates from strings like ``79.42 (79.12-79.72)``, and reshape them.

Each estimate is parsed from the first four characters and stored as an integer in thousandths of
a year, so that means, medians and differences compare exactly. Four characters allow fewer than
15,000 distinct values, which also bounds the per-group state of an exact median.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_leading_number
from tallyhouse.operators.charts import order_levels
from tallyhouse.operators.columns import convert_columns
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.reshape import unpivot_column_groups, to_long
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.tables import read_table

DISTRICT_COLUMNS = ["district_id", "world_region", "country"]
GENDERS = ["Men", "Women"]
BIRTH_YEARS = ["2010", "2030"]
ESTIMATE_WIDTH = 4
UNITS_PER_YEAR = 1000

# Maps (gender, birth year) to the name of its estimate column.
ESTIMATE_COLUMNS = {
    (gender, year): f"{gender.lower()}_{year}"
    for year in BIRTH_YEARS
    for gender in GENDERS
}


def parse_estimates(districts: DataFrame) -> DataFrame:
    """Parse the four estimate columns into thousandths of a year, or null if unparseable."""

    def parse_estimate(name: str) -> Column:
        return F.rint(parse_leading_number(name, ESTIMATE_WIDTH) * UNITS_PER_YEAR).cast(
            "int"
        )

    return convert_columns(
        districts, dict.fromkeys(ESTIMATE_COLUMNS.values(), parse_estimate)
    )


def read_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the districts with their estimates in thousandths of a year."""
    return parse_estimates(read_table(spark, data_dir, "lifespan_estimates"))


def convert_to_years(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the given columns from thousandths of a year to years."""
    return df.withColumns({name: F.col(name) / UNITS_PER_YEAR for name in columns})


def change_by_gender(estimates: DataFrame) -> DataFrame:
    """Return each district's lifespan change between the 2010 and 2030 birth cohorts, per gender.

    ``country_level`` orders the countries by their median for men born in 2010.
    """
    medians = (
        estimates.filter("country IS NOT NULL")
        .groupBy("country")
        .agg(F.median("men_2010").alias("median"))
    )
    levels = order_levels(medians, "country", "country_level", by_value="median")
    columns_by_gender = {
        gender: {
            f"lifespan_{year}": ESTIMATE_COLUMNS[gender, year] for year in BIRTH_YEARS
        }
        for gender in GENDERS
    }
    ranked = join_lookup(estimates, levels, ["country"])
    metric_columns = ["lifespan_2010", "lifespan_2030", "lifespan_change"]
    changes = unpivot_column_groups(
        ranked, [*DISTRICT_COLUMNS, "country_level"], "gender", columns_by_gender
    ).withColumn("lifespan_change", F.col("lifespan_2030") - F.col("lifespan_2010"))
    return convert_to_years(changes, metric_columns).select(
        *DISTRICT_COLUMNS, "gender", *metric_columns, "country_level"
    )


def report_lifespan_change(
    spark: SparkSession, source: str, *, multiline: bool = False
) -> DataFrame:
    """Compute the change in life expectancy per district from CSV files with a header."""
    string_fields_ddl = ", ".join(
        f"{name} string" for name in [*DISTRICT_COLUMNS[1:], *ESTIMATE_COLUMNS.values()]
    )
    districts = read_csv(
        spark, source, f"district_id bigint, {string_fields_ddl}", multiline=multiline
    )
    return change_by_gender(parse_estimates(districts))


def lifespan_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot estimates to one row per district, gender and birth year, without the intervals."""
    long_df = to_long(
        read_estimates(spark, data_dir),
        DISTRICT_COLUMNS,
        list(ESTIMATE_COLUMNS.values()),
        names_to=["gender", "birth_year"],
        values_to="lifespan",
        read_name=lambda name: name.capitalize().split("_"),
    )
    return convert_to_years(long_df, ["lifespan"])


def lifespan_gender_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one lifespan column per gender, plus the gender gap, by district and birth year."""
    columns_by_year = {
        year: {gender.lower(): ESTIMATE_COLUMNS[gender, year] for gender in GENDERS}
        for year in BIRTH_YEARS
    }
    pairs = unpivot_column_groups(
        read_estimates(spark, data_dir), DISTRICT_COLUMNS, "birth_year", columns_by_year
    )
    with_gap = pairs.withColumn("gender_gap", F.col("women") - F.col("men"))
    return convert_to_years(with_gap, ["men", "women", "gender_gap"])
