"""Sales star schema for reporting: a fact table with date, location and property dimensions."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import snapshot_with_row_number
from tallyhouse.operators.snapshots import snapshot
from tallyhouse.plans.sales.records import read_sales
from tallyhouse.session import new_work_dir, run_concurrently
from tallyhouse.sources.stored import StoredTable

# The key column of each dimension, and the attribute columns of the non-date dimensions.
DIMENSION_KEYS = {"calendar": "date_key", "places": "place_key", "kinds": "kind_key"}
DIMENSION_ATTRIBUTES = {
    "places": ["town", "district", "county"],
    "kinds": ["property_type", "is_new_build", "duration"],
}
FACT_COLUMNS = ["transaction_id", "price", *DIMENSION_KEYS.values()]


def write_star_schema(sales: DataFrame, output_dir: str) -> None:
    """Overwrite the ``facts``, ``calendar``, ``places`` and ``kinds`` tables in ``output_dir``.

    Date keys use the yyyyMMdd format, e.g. 20200131, with 0 for null dates. The calendar covers
    every day from the first sale to the last. Surrogate keys for ``places`` and ``kinds`` are
    assigned in sorted order, so they are deterministic for a given input.
    """
    spark = sales.sparkSession
    epoch_day = F.unix_date("transaction_date")
    dim_cols = [name for names in DIMENSION_ATTRIBUTES.values() for name in names]
    deduped = sales.select(
        "transaction_id", "price", "transaction_date", *dim_cols
    ).distinct()
    staged = snapshot(deduped, first=F.min(epoch_day), end=F.max(epoch_day) + 1)

    facts = staged.rows.withColumn("date_key", _date_key())
    tables = {
        "calendar": _build_date_dimension(
            spark, staged.metrics["first"] or 0, staged.metrics["end"] or 0
        )
    }
    for name, attributes in DIMENSION_ATTRIBUTES.items():
        members = staged.rows.select(attributes).distinct()
        dimension = snapshot_with_row_number(members, attributes, DIMENSION_KEYS[name])
        tables[name], facts = dimension.rows, join_lookup(facts, dimension, attributes)
    tables["facts"] = facts.select(FACT_COLUMNS)
    writes = [
        partial(_table(spark, output_dir, name).overwrite, df)
        for name, df in tables.items()
    ]
    run_concurrently(spark, writes)


def read_star_schema(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the fact table and join it to its dimensions."""
    facts = _table(spark, output_dir, "facts").read()
    for name, key in DIMENSION_KEYS.items():
        facts = join_lookup(facts, _table(spark, output_dir, name).read(), [key])
    return facts


def sales_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales as a star schema and read them back denormalised."""
    output_dir = output_dir or new_work_dir(spark, "star-schema")
    write_star_schema(read_sales(spark, data_dir), output_dir)
    return read_star_schema(spark, output_dir)


def _table(spark: SparkSession, output_dir: str, name: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/{name}")


def _date_key() -> Column:
    year, month, day = (
        extract("transaction_date") for extract in (F.year, F.month, F.day)
    )
    return F.coalesce(year * 10_000 + month * 100 + day, F.lit(0)).cast("bigint")


def _build_date_dimension(
    spark: SparkSession, start_day: int, end_day: int
) -> DataFrame:
    days = spark.range(start_day, end_day, numPartitions=1).union(
        spark.sql("SELECT NULL")
    )
    return days.select(
        F.expr("date_from_unix_date(int(id)) AS transaction_date")
    ).select(
        _date_key().alias("date_key"),
        "transaction_date",
        F.year("transaction_date").alias("transaction_year"),
        F.month("transaction_date").alias("transaction_month"),
    )
