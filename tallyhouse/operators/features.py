"""One-hot encoding of categorical features."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns
from tallyhouse.functions.recoding import to_indicator

MAX_LEVELS = 1000


def find_levels(
    df: DataFrame, name: str, max_levels: int = MAX_LEVELS, *, with_null: bool = False
) -> list[Any]:
    """Collect a column's sorted distinct values, nulls last. Raises if over ``max_levels``."""
    values_df = df.select(column(name).alias("level")).filter(
        f"{with_null} OR level IS NOT NULL"
    )
    sorted_df = values_df.distinct().orderBy(F.asc_nulls_last("level"))
    levels = [row.level for row in sorted_df.take(max_levels + 1)]
    if len(levels) > max_levels:
        raise ValueError(
            f"{name} has over {max_levels} levels, too many for a column each"
        )
    return levels


def one_hot(
    df: DataFrame,
    levels_by_col: Mapping[str, Sequence[Any] | None],
    *,
    drop_first: bool = True,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Replace each categorical column with 0/1 columns named ``<column>_<level>``, placed last.

    Levels set to ``None`` are inferred from the data, raising if there are over ``max_levels``.
    A dropped first level, nulls and unlisted values are encoded as all zeros.
    """
    indicators = []
    for name, explicit_levels in levels_by_col.items():
        levels = (
            find_levels(df, name, max_levels)
            if explicit_levels is None
            else explicit_levels
        )
        for level in levels[1:] if drop_first else levels:
            indicators.append(
                to_indicator(column(name) == level).alias(f"{name}_{level}")
            )
    return df.select(
        *columns(name for name in df.columns if name not in levels_by_col), *indicators
    )
