"""Data profiling for newly loaded tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.quality import profile_tables
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_types import read_typed_csv
from tallyhouse.sources.tables import read_table

PROFILED_TABLES = ["price_paid", "match_results", "daily_cases", "paired_points"]

TABLE_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, name AS column_name, cid::INTEGER AS column_index,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                     ELSE lower(type) END AS data_type,
           (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM {table})
               - count(cell) FILTER (type != 'DOUBLE' OR cell NOT LIKE '%nan') AS missing_count,
           (max(length(cell)) FILTER (type = 'VARCHAR'))::INTEGER AS max_length
    FROM pragma_table_info('{table}')
    LEFT JOIN (
        UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME name VALUE cell
    ) USING (name)
    GROUP BY name, cid, type
    """ for table in PROFILED_TABLES)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and each column's type and missing values for the main tables."""
    return profile_tables(
        {name: read_table(spark, data_dir, name) for name in PROFILED_TABLES}
    )


def describe_csv_types(
    spark: SparkSession,
    sources: Mapping[str, str],
    *,
    header: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Infer the schema of each named CSV source, and count non-missing values per typed column."""
    read_source = partial(read_typed_csv, spark, header=header, multiline=multiline)
    read_tasks = [partial(read_source, path) for path in sources.values()]
    return profile_tables(
        dict(zip(sources, run_concurrently(spark, read_tasks)))
    ).selectExpr(
        "table_name",
        "column_name",
        "column_index",
        "data_type AS inferred_type",
        "row_count",
        "row_count - missing_count AS filled_count",
    )
