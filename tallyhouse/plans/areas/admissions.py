"""Age-standardised hospital admission rates by deprivation decile."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import with_global_aggregates, join_on
from tallyhouse.operators.ranking import snapshot_with_row_number

DECILES = 10
RATE_MULTIPLIER = 100_000


def standardised_admission_rates(
    people_df: DataFrame, admissions_df: DataFrame
) -> DataFrame:
    """Compute crude and age-standardised admissions per 100,000 by fiscal year and decile.

    ``people_df`` has a unique ``person_id``, ``age_group`` and ``wealth``. Deciles are ranked by
    wealth, with 1 the most deprived. ``admissions_df`` has ``person_id`` and ``admitted_on``;
    admissions with no matching person are ignored. Age groups are weighted by their population
    across all deciles, and ``rate_ratio`` is relative to the least deprived decile.
    """
    ranked = snapshot_with_row_number(people_df, ["wealth", "person_id"], "place")
    decile = F.expr(f"int({DECILES} * (place - 1) DIV {max(ranked.row_count, 1)} + 1)")
    person_strata_df = ranked.rows.select(
        "person_id", decile.alias("decile"), "age_group"
    )
    stratum_keys = ["decile", "age_group"]

    counts_df = (
        admissions_df.filter("admitted_on IS NOT NULL")
        .groupBy("person_id", F.expr("year(add_months(admitted_on, -3)) AS first_year"))
        .count()
        .join(person_strata_df, "person_id")
        .groupBy("first_year", *stratum_keys)
        .agg(F.sum("count").alias("admitted"))
    )
    strata_df = (
        person_strata_df.groupBy(stratum_keys)
        .agg(F.count("*").alias("people"))
        .withColumn("weight", F.sum("people").over(Window.partitionBy("age_group")))
    )
    with_years_df = with_global_aggregates(
        strata_df, counts_df, first_year=F.collect_set("first_year")
    )
    yearly_strata_df = with_years_df.withColumn("first_year", F.explode("first_year"))
    rates_df = (
        join_on(yearly_strata_df, counts_df, ["first_year", *stratum_keys], "left")
        .fillna(0, "admitted")
        .groupBy(
            F.expr(
                "format_string('%d/%02d', first_year, (first_year + 1) % 100) AS fiscal_year"
            ),
            "decile",
        )
        .agg(
            F.expr("sum(people) AS population"),
            F.expr("sum(admitted) AS admissions"),
            F.expr(f"{RATE_MULTIPLIER}D * sum(admitted) / sum(people) AS crude_rate"),
            F.expr(
                f"{RATE_MULTIPLIER}D * sum(admitted / people * weight) / sum(weight) AS standardised_rate"
            ),
        )
    )
    least_deprived_rate = F.expr(
        f"max(if(decile = {DECILES}, standardised_rate, NULL))"
    )
    reference_rate = least_deprived_rate.over(Window.partitionBy("fiscal_year"))
    return rates_df.withColumn(
        "rate_ratio", F.try_divide("standardised_rate", reference_rate)
    )
