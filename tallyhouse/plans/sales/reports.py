"""Aggregate reports, listings, data quality checks and views of the full sales table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import leading_date, null_if_empty, whole_number
from tallyhouse.functions.recoding import (
    map_codes,
    recode_ignoring_case,
    replace_substrings,
)
from tallyhouse.functions.scales import year_label
from tallyhouse.operators.access import ColumnPolicy, build_role_views
from tallyhouse.operators.columns import derive_from_row
from tallyhouse.operators.quality import (
    Rule,
    Unique,
    check_rules,
    is_convertible,
    is_populated,
    is_one_of,
)
from tallyhouse.operators.reshape import pivot_counts, unpivot_column_groups
from tallyhouse.operators.time_windows import (
    Timeline,
    rolling_window,
    prior_period,
    period_to_date,
    window_measures,
)
from tallyhouse.plans.sales.records import (
    OTHER_TYPE,
    SUMMARY_KEYS,
    TYPE_NAMES,
    filter_priced_and_dated,
    read_raw_sales,
    read_sales,
)

ADDRESS_FIELDS = ["saon", "paon", "street", "town", "postcode"]

PROTECTED_FIELDS = ["price", "postcode", "paon", "saon", "street"]
SALES_POLICY = ColumnPolicy(
    PROTECTED_FIELDS, {"registrar": PROTECTED_FIELDS, "analyst": ["price", "postcode"]}
)
ROLES = ["registrar", "analyst", "guest"]


def price_paid_explore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by year, by property type, and by type excluding 'Other', in a single scan."""
    sale_counts = read_sales(spark, data_dir).groupBy(SUMMARY_KEYS).count()
    breakdowns = {
        "year": {
            "category": year_label(F.make_date("transaction_year", F.lit(1), F.lit(1)))
        },
        "type": {"category": "property_type"},
        "type_without_other": {"category": "property_type"},
    }
    return (
        unpivot_column_groups(sale_counts, ["count"], "breakdown", breakdowns)
        .filter(
            f"NOT (breakdown = 'type_without_other' AND category <=> '{OTHER_TYPE}')"
        )
        .groupBy(
            "breakdown",
            "category",
            map_codes("category", TYPE_NAMES).alias("type_name"),
        )
        .agg(F.sum("count").alias("sale_count"))
    )


def town_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sale counts into a row per town and year and a column per property type."""
    pivot_values = {name.lower(): code for code, name in TYPE_NAMES.items()}
    sales = read_sales(spark, data_dir)
    return pivot_counts(
        sales, ["town", "transaction_year"], "property_type", pivot_values, "unmapped"
    )


def sales_window_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales volume and value per town, with lagged, rolling and YTD variants."""
    monthly_totals = (
        filter_priced_and_dated(read_sales(spark, data_dir))
        .groupBy("town", F.trunc("transaction_date", "month").alias("sale_month"))
        .agg(F.count("*").alias("sale_count"), F.sum("price").alias("price_sum"))
    )
    variants = {
        "prior_month": prior_period(1),
        "prior_year": prior_period(12),
        "moving_12_months": rolling_window(12),
        "year_to_date": period_to_date("year"),
    }
    timeline = Timeline(["town"], "sale_month", "month")
    return window_measures(
        monthly_totals, timeline, ["sale_count", "price_sum"], variants
    )


def property_type_recodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each sale's property type by substring, by whole value and by lookup."""
    attached_house_types = {code: TYPE_NAMES[code] for code in ("S", "T")}
    return read_raw_sales(spark, data_dir).select(
        "transaction_id",
        "property_type",
        replace_substrings("property_type", TYPE_NAMES).alias("by_substring"),
        recode_ignoring_case("property_type", attached_house_types).alias("by_value"),
        map_codes("property_type", TYPE_NAMES).alias("by_lookup"),
    )


def sale_label(sale: Mapping[str, Column]) -> Column:
    """Format a raw sale as a label like ``2003: 12, ULL ROAD, ORWICK``; null if it has no address."""
    address = F.concat_ws(
        ", ", *(null_if_empty(F.trim(sale[name])) for name in ADDRESS_FIELDS)
    )
    year = F.coalesce(
        year_label(leading_date(sale["transaction_date"])), F.lit("undated")
    )
    return F.concat(year, F.lit(": "), null_if_empty(address))


def row_function_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's ID, derived label and price, in that order."""
    sales = read_raw_sales(spark, data_dir)
    labelled_sales = derive_from_row(sales, "sale_label", sale_label, position=1)
    return labelled_sales.select(labelled_sales.columns[:3])


def price_paid_column_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each role's view of the sales, masking the columns it may not access."""
    sales = read_raw_sales(spark, data_dir).select(
        "transaction_id", "town", *PROTECTED_FIELDS
    )
    return build_role_views(sales, SALES_POLICY, ROLES)


def sales_rules() -> dict[str, Rule]:
    """Return the data quality rules for raw sales."""
    return {
        "price_not_null": is_populated("price"),
        "date_not_null": is_populated("transaction_date"),
        "postcode_not_null": is_populated("postcode"),
        "price_is_int": is_convertible("price", whole_number),
        "date_is_date": is_convertible("transaction_date", leading_date),
        "type_is_known": is_one_of("property_type", list(TYPE_NAMES)),
        "id_is_unique": Unique(["transaction_id"]),
    }


def price_paid_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw sales that violate each data quality rule."""
    return check_rules(read_raw_sales(spark, data_dir), sales_rules())
