"""Select, drop, rename, cast and derive columns. Unknown column names raise an error."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tallyhouse.functions.names import ColumnLike, column, columns
from tallyhouse.functions.parsing import require_converted

Step = Callable[[DataFrame], DataFrame]
Conversion = DataType | str | Callable[[str], Column]


def chain_steps(*steps: Step) -> Step:
    """Compose transformations into one function, for use with ``DataFrame.transform``."""
    return lambda df: reduce(lambda acc, step: step(acc), steps, df)


def select_columns(
    df: DataFrame, names: Sequence[str], new_names: Sequence[str] | None = None
) -> DataFrame:
    """Select columns in the given order, renaming them by position if ``new_names`` is set."""
    selected_df = df.select(columns(names))
    return selected_df if new_names is None else selected_df.toDF(*new_names)


def drop(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the given columns."""
    _require_columns(df, names)
    return df.drop(*names)


def rename(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so two columns can swap names."""
    _require_columns(df, new_names)
    renamed = [new_names.get(name, name) for name in df.columns]
    if len(set(renamed)) < len(renamed):
        raise ValueError(f"Renaming would give two columns the same name: {renamed}")
    return df.toDF(*renamed)


def restructure_columns(
    df: DataFrame,
    *,
    dropped: Sequence[str] = (),
    renamed: Mapping[str, str] | None = None,
    picked: Sequence[str] | None = None,
    new_names: Sequence[str] | None = None,
) -> DataFrame:
    """Drop, rename, select and positionally rename columns, in that order."""
    renamed_df = rename(drop(df, dropped), renamed or {})
    return select_columns(
        renamed_df, renamed_df.columns if picked is None else picked, new_names
    )


def convert_columns(
    df: DataFrame, conversions: Mapping[str, Conversion], strict: bool = False
) -> DataFrame:
    """Convert columns by casting to a type or applying a function such as ``whole_number``.

    Values that cannot be converted become null, or fail the job if ``strict`` is set.
    """
    converted = {}
    for name, conversion in conversions.items():
        value = (
            conversion(name)
            if callable(conversion)
            else column(name).try_cast(conversion)
        )
        converted[name] = require_converted(value, name) if strict else value
    return df.withColumns(converted)


def insert(
    df: DataFrame, name: str, value: ColumnLike, position: int | None = None
) -> DataFrame:
    """Insert an expression or a copy of a column at a zero-based position (last by default)."""
    if name in df.columns:
        raise ValueError(f"There already is a column {name!r}")
    if position is not None and not 0 <= position <= len(df.columns):
        raise ValueError(
            f"Position {position} is outside a table of {len(df.columns)} columns"
        )
    projection = columns(df.columns)
    projection.insert(
        len(projection) if position is None else position, column(value).alias(name)
    )
    return df.select(projection)


def derive_from_row(
    df: DataFrame,
    name: str,
    func: Callable[[Any], Any],
    *,
    position: int | None = None,
    python_type: DataType | str | None = None,
) -> DataFrame:
    """Insert a column computed by ``func(row)``, which accesses fields as ``row["town"]``.

    By default the fields are Spark columns and ``func`` builds a native expression, which is
    fastest. If ``python_type`` is set, ``func`` can be any Python function of the row's values that
    returns that type. It then runs on the executors as an Arrow-optimised UDF.
    """
    if python_type is None:
        value = func({field: column(field) for field in df.columns})
    else:
        value = F.udf(func, python_type, useArrow=True)(F.struct(columns(df.columns)))
    return insert(df, name, F.lit(value), position)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Order columns to match ``schema``, filling missing ones with null and keeping extras last."""
    dtypes = dict(df.dtypes)
    names_by_lowercase = {name.lower(): name for name in df.columns}
    projection = []
    for field in schema:
        name = names_by_lowercase.pop(field.name.lower(), None)
        expected_type = field.dataType.simpleString()
        if name is not None and dtypes[name] != expected_type:
            raise TypeError(
                f"Column {name!r} is stored as {expected_type}, not as {dtypes[name]}"
            )
        value = F.lit(None).cast(field.dataType) if name is None else column(name)
        projection.append(value.alias(field.name))
    return df.select(*projection, *columns(names_by_lowercase.values()))


def _require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing_cols = [name for name in names if name not in df.columns]
    if missing_cols:
        raise ValueError(f"No columns {missing_cols} among {df.columns}")
