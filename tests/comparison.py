"""Compare Spark results with expected rows and with DuckDB, ignoring row order."""

import io
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def collect_values(df: DataFrame) -> list:
    """Collect a single-column DataFrame into a list, preserving row order."""
    return [value for (value,) in df.collect()]


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has exactly the expected rows, comparing doubles within ``tolerance``."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            matches = [
                _values_match(a, b, tolerance)
                for a, b in zip(actual_row, expected_row, strict=True)
            ]
            assert all(
                matches
            ), f"{df.columns}\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_column_mapping(
    spark: SparkSession,
    column_func: Callable[[str], Column],
    cases: Mapping,
    data_type: str = "string",
) -> None:
    """Assert that ``column_func``, given a column name, maps each key of ``cases`` to its value."""
    df = spark.createDataFrame(zip(cases), f"`the.value` {data_type}")
    assert (
        dict(zip(cases, collect_values(df.select(column_func("the.value"))))) == cases
    )


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    dtypes, rows = run_sql(sql, data_dir)
    assert df.dtypes == dtypes, f"{df.dtypes}, expected {dtypes}"
    assert_rows(df, rows)


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir``, and return Spark-style dtypes and rows."""
    connection = duckdb.connect()
    try:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
                )
        result = connection.execute(sql)
        duckdb_types = [(name, str(dtype)) for name, dtype, *_ in result.description]
        dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype in duckdb_types
        ]
        return dtypes, result.fetchall()
    finally:
        connection.close()


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    exact_values = ["0" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]
