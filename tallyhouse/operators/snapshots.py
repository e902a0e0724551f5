"""Materialize DataFrames to storage that survives executor loss, with metrics from the same pass."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyhouse.functions.names import quote_identifier
from tallyhouse.session import new_work_dir, get_shared_dir

_BYTES_PER_FIELD = 8
_ITERATIONS_PER_WRITE = 8


@dataclass(frozen=True)
class Snapshot:
    """A checkpointed DataFrame with its row count, estimated size and requested metrics."""

    rows: DataFrame
    row_count: int
    byte_count: int
    metrics: dict[str, Any]
    passes: int = 0

    def projected(self, df: DataFrame) -> "Snapshot":
        """Reuse the statistics for a projection that adds only fixed-width columns."""
        added_fields = max(len(df.columns) - len(self.rows.columns), 0)
        added_bytes = added_fields * _BYTES_PER_FIELD * self.row_count
        return replace(self, rows=df, byte_count=self.byte_count + added_bytes)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def snapshot(df: DataFrame, **aggregates: Column) -> Snapshot:
    """Checkpoint the DataFrame, computing its size and any ``aggregates`` in the same pass."""
    return _snapshot_with_metrics(df, checkpoint, aggregates)


def next_snapshot(previous: Snapshot, df: DataFrame, **aggregates: Column) -> Snapshot:
    """Create the snapshot for the iteration after ``previous``.

    A checkpoint inherits Spark's size estimate, which each self-join squares, so after a dozen
    iterations it has millions of digits and query planning stalls. Writing to Parquet every few
    iterations resets the estimate to the actual size.
    """
    iteration = previous.passes + 1
    materialize = (
        checkpoint if iteration % _ITERATIONS_PER_WRITE else _materialize_to_parquet
    )
    return replace(
        _snapshot_with_metrics(df, materialize, aggregates), passes=iteration
    )


def _materialize_to_parquet(df: DataFrame) -> DataFrame:
    path = new_work_dir(df.sparkSession, "snapshot")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _snapshot_with_metrics(
    df: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    aggregates: Mapping[str, Column],
) -> Snapshot:
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation,
            F.expr("count(*) AS _rows"),
            F.expr(f"coalesce(sum({_row_size_expr(df.schema)}), 0) AS _bytes"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    metrics = observation.get
    return Snapshot(
        materialized_df, metrics.pop("_rows"), metrics.pop("_bytes"), metrics
    )


def _row_size_expr(schema: StructType) -> str:
    terms = [f"{_BYTES_PER_FIELD * (len(schema) + 1)}L"]
    for field in schema:
        name = quote_identifier(field.name)
        if isinstance(field.dataType, StringType | BinaryType):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            terms.append(f"coalesce(2L * octet_length(cast({name} AS string)), 0)")
    return " + ".join(terms)
