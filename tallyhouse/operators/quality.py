"""Table profiling and rule-based data quality checks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from tallyhouse.functions.names import column, columns, quote_identifier
from tallyhouse.functions.parsing import null_if_empty
from tallyhouse.operators.reshape import unpivot_column_groups
from tallyhouse.operators.rows import append


@dataclass(frozen=True)
class Unique:
    """A uniqueness constraint on these columns. Each row after a key's first is one failure."""

    names: Sequence[str]


# A row-level condition or a uniqueness constraint. A condition that evaluates to null fails.
Rule = Column | Unique


def is_populated(col_name: str) -> Column:
    """Check that a value is neither null nor empty."""
    return null_if_empty(column(col_name).cast("string")).isNotNull()


def is_convertible(col_name: str, converter: Callable[[str], Column]) -> Column:
    """Check that a value, if populated, is non-null after a conversion such as ``whole_number``."""
    return ~is_populated(col_name) | converter(col_name).isNotNull()


def is_one_of(col_name: str, allowed_values: Sequence[Any]) -> Column:
    """Check that a value is one of ``allowed_values``."""
    return column(col_name).isin(list(allowed_values))


def check_rules(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Return the ``checked_rows`` and ``failed_rows`` counts for each ``rule_name``.

    All row-level conditions are evaluated in one pass without a shuffle. A uniqueness constraint
    shuffles only its key columns.
    """
    checked_count = F.count("*").alias("checked_rows")
    conditions = {
        name: rule for name, rule in rules.items() if not isinstance(rule, Unique)
    }
    aggs_per_scan = [
        {name: F.count_if(_is_violated(rule)) for name, rule in conditions.items()}
    ]
    aggs_per_scan += [
        {name: F.count("*") - _count_distinct(rule.names)}
        for name, rule in rules.items()
        if isinstance(rule, Unique)
    ]
    reports = [
        unpivot_column_groups(
            df.agg(
                checked_count,
                *(count.alias(f"_{name}") for name, count in failure_counts.items()),
            ),
            ["checked_rows"],
            "rule_name",
            {name: {"failed_rows": f"_{name}"} for name in failure_counts},
        )
        for failure_counts in aggs_per_scan
        if failure_counts
    ]
    return append(*reports).select("rule_name", "checked_rows", "failed_rows")


def faults(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that each row violates."""
    failed_rules = [
        F.when(_is_violated(rule), name) for name, rule in conditions.items()
    ]
    return F.array_compact(F.array(failed_rules))


def passes_all_rules(conditions: Mapping[str, Column]) -> Column:
    """Return whether a row satisfies every condition. The result is never null."""
    is_valid = F.lit(True)
    for rule in conditions.values():
        is_valid &= ~_is_violated(rule)
    return is_valid


def profile(df: DataFrame) -> DataFrame:
    """Profile every column in one pass: index, data type, missing count and max string length."""
    stats_exprs = ", ".join(_column_stats_expr(field) for field in df.schema)
    stats_array = f"cast(array({stats_exprs}) AS array<struct<missing_count: bigint, max_length: int>>)"
    stats_df = df.agg(
        F.count("*").alias("row_count"), F.expr(f"{stats_array} AS figures")
    )
    index = F.col("column_index")
    dtypes = [field.dataType.simpleString().removesuffix("_ntz") for field in df.schema]
    return stats_df.selectExpr(
        "row_count", "posexplode(figures) AS (column_index, figure)"
    ).select(
        F.lit(df.columns)[index].cast("string").alias("column_name"),
        index,
        F.lit(dtypes)[index].cast("string").alias("data_type"),
        "row_count",
        "figure.*",
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile several tables and union the results, labelled by ``table_name``."""
    return append(
        *(
            profile(df).select(F.lit(name).alias("table_name"), "*")
            for name, df in tables.items()
        )
    )


def _is_violated(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def _count_distinct(keys: Sequence[str]) -> Column:
    """Count distinct keys, wrapping them in a struct so that null keys are included."""
    return F.count_distinct(F.struct(columns(keys)))


def _column_stats_expr(field: StructField) -> str:
    name = quote_identifier(field.name)
    is_float = isinstance(field.dataType, DoubleType | FloatType)
    missing_count = f"count(*) - count({name})" + (
        f" + count_if(isnan({name}))" if is_float else ""
    )
    max_length = (
        f"max(length({name}))"
        if isinstance(field.dataType, StringType)
        else "int(NULL)"
    )
    return f"named_struct('missing_count', {missing_count}, 'max_length', {max_length})"
