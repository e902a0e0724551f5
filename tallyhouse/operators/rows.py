"""Filter, union and deduplicate rows."""

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns
from tallyhouse.session import shuffle_partitions


def filter_by_values(df: DataFrame, col_name: str, *values: Any) -> DataFrame:
    """Keep rows where the column equals one of ``values``."""
    return df.filter(
        column(col_name).isin(
            [_cast_to_column_type(df, col_name, value) for value in values]
        )
    )


def filter_greater_than(df: DataFrame, col_name: str, value: Any) -> DataFrame:
    """Keep rows where the column is strictly greater (or later) than ``value``."""
    return df.filter(column(col_name) > _cast_to_column_type(df, col_name, value))


def exclude_value(df: DataFrame, col_name: str, value: Any) -> DataFrame:
    """Drop rows where the column equals ``value``. Rows where it is null are kept."""
    return df.filter(
        ~column(col_name).eqNullSafe(_cast_to_column_type(df, col_name, value))
    )


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the computed ``subset`` columns, evaluating each only once.

    Spark pushes a plain filter below the projection that computes its columns, so they are
    evaluated twice. Passing them through a generator blocks this predicate pushdown.
    """
    other_cols = [name for name in df.columns if name not in subset]
    computed_df = df.select(
        *columns(other_cols), F.stack(F.lit(1), *columns(subset)).alias(*subset)
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in columns(subset))
    return computed_df.filter(is_complete).selectExpr(columns(df.columns))


def append(*dfs: DataFrame, distinct: bool = False) -> DataFrame:
    """Union DataFrames by column name, optionally removing duplicate rows."""
    union_df = reduce(lambda acc, df: acc.unionByName(df), dfs)
    return union_df.distinct() if distinct else union_df


def deduplicate_with_count(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return each distinct row with its number of occurrences."""
    return df.groupBy(columns(df.columns)).agg(F.count("*").alias(count_col))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the record with the highest ``order_by`` values for each key.

    Uses an aggregation instead of a window, so each task emits one row per key regardless of
    skew, and streaming DataFrames are supported.
    """
    other_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(columns(other_cols)), F.struct(columns(order_by))).alias(
        "_latest"
    )
    latest_df = (
        df.groupBy(columns(keys)).agg(latest).select(*columns(keys), "_latest.*")
    )
    return latest_df.select(columns(df.columns))


def repartition_for_compute(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would coalesce into too few tasks."""
    return df.repartition(shuffle_partitions(df.sparkSession), *columns(keys))


def _cast_to_column_type(df: DataFrame, col_name: str, value: Any) -> Column:
    """Cast a literal to the column's type to allow pushdown and avoid column cast errors."""
    return F.lit(value).cast(df.schema[col_name].dataType)
