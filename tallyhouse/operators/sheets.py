"""Wide sheets whose headers combine a subject and a measure, such as ``North-central``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns
from tallyhouse.functions.parsing import finite


def split_headers(
    df: DataFrame, ids: Sequence[str], separator: str
) -> dict[str, list[str]]:
    """Split each non-identifier header into subject and measure at its last separator."""
    parts = {name: name.rsplit(separator, 1) for name in df.columns if name not in ids}
    if invalid_headers := [name for name, pair in parts.items() if len(pair) < 2]:
        raise ValueError(
            f"{invalid_headers} are not identifiers, but have no {separator!r}"
        )
    return parts


def average_sheet_measures(
    df: DataFrame,
    ids: Sequence[str],
    separator: str,
    *,
    by: Sequence[str] = (),
    measure: str | None = None,
) -> DataFrame:
    """Compute ``value_count`` and ``average_value`` per group, ``subject`` and ``measure_name``.

    Values that are not finite numbers are ignored. If ``measure`` is set, other measures' columns
    are pruned. Aggregation runs in wide format, so only the aggregates are unpivoted.
    """
    aggregates = []
    for header, (subject, measure_name) in split_headers(df, ids, separator).items():
        if measure in (None, measure_name):
            value = finite(column(header).try_cast("double"))
            aggregates.append(
                F.struct(
                    F.lit(subject).alias("subject"),
                    F.lit(measure_name).alias("measure_name"),
                    F.count(value).alias("value_count"),
                    F.avg(value).alias("average_value"),
                )
            )
    if not aggregates:
        raise ValueError(f"No heading of {df.columns} has the measure {measure!r}")
    aggregated_df = df.groupBy(columns(by)).agg(F.array(aggregates).alias("_figures"))
    return aggregated_df.select(*columns(by), F.inline("_figures"))
