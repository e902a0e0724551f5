"""Row numbers and running totals for groups too large to sort in one task.

A window function processes a whole group in one task. These operators split the sorted rows into
blocks, process the blocks in parallel, and offset each by the total of the preceding blocks.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.names import ColumnLike, column, columns
from tallyhouse.operators.rows import drop_null_rows
from tallyhouse.operators.snapshots import Snapshot, checkpoint, snapshot
from tallyhouse.session import get_rows_per_block

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def add_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnLike], output_col: str
) -> DataFrame:
    """Add a 1-based global row number using a distributed sort. ``order_by`` should be unique."""
    return snapshot_with_row_number(df, order_by, output_col).rows


def snapshot_with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    output_col: str,
    data_type: str = "bigint",
) -> Snapshot:
    """Like ``add_global_row_number``, but return a snapshot with size stats for a later join."""
    sorted_df = df.orderBy(columns(order_by)).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    materialized = snapshot(sorted_df, last_id=F.max(column(output_col)))
    partition_id = F.shiftright(column(output_col), _ROW_BITS).cast("int")

    last_partition = (materialized.metrics["last_id"] or 0) >> _ROW_BITS
    sizes = (
        dict(materialized.rows.groupBy(partition_id).count().collect())
        if last_partition
        else {}
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(last_partition)), initial=1
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    row_number = partition_offset + column(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return materialized.projected(
        materialized.rows.withColumn(output_col, row_number.cast(data_type))
    )


def add_group_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    by: Sequence[str],
    output_col: str,
    *,
    largest_group: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, splitting groups too large for one task.

    Pass a known upper bound on group size as ``largest_group`` to skip the pass that counts rows
    per group.
    """
    if largest_group is not None and largest_group <= get_rows_per_block(
        df.sparkSession
    ):
        window = Window.partitionBy(columns(by)).orderBy(columns(order_by))
        return df.withColumn(output_col, F.row_number().over(window).cast("bigint"))
    numbered = running_total(snapshot(df), F.lit(1), order_by, by)
    return numbered.select(
        *columns(df.columns), F.col("running_total").alias(output_col)
    )


def add_group_row_number_from_position(
    df: DataFrame, position_col: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by a column from ``add_global_row_number``."""
    blocks = df.withColumn(
        "_block", F.floor(column(position_col) / get_rows_per_block(df.sparkSession))
    )
    numbered = _running_total_by_blocks(blocks, F.lit(1), [position_col], by)
    return numbered.select(
        *columns(df.columns), F.col("running_total").alias(output_col)
    )


def running_total(
    source: Snapshot,
    amount: ColumnLike,
    order_by: Sequence[ColumnLike],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``amount``. ``order_by`` must have no ties.

    Uses a plain window function if every group fits in one block.
    """
    if groups_fit_blocks(source, by):
        return _running_total_by_window(source.rows, column(amount), order_by, by)
    return running_total_in_blocks(source.rows, amount, order_by, by)


def running_total_in_blocks(
    df: DataFrame,
    amount: ColumnLike,
    order_by: Sequence[ColumnLike],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``running_total`` for groups of any size, split into blocks by a distributed sort."""
    block_id = F.expr(
        f"monotonically_increasing_id() DIV {get_rows_per_block(df.sparkSession)}"
    )
    # Range partitioning uses sampling, so checkpoint to keep block IDs stable across both reads.
    blocks = checkpoint(
        df.orderBy(columns([*by, *order_by])).withColumn("_block", block_id)
    )
    totals = _running_total_by_blocks(blocks, column(amount), order_by, by)
    return totals.select(*columns(df.columns), "running_total", "group_total")


def groups_fit_blocks(source: Snapshot, by: Sequence[str]) -> bool:
    """Return whether every group fits in one block and can be sorted in a single task."""
    block_size = get_rows_per_block(source.rows.sparkSession)
    if source.row_count <= block_size:
        return True
    sizes = source.rows.groupBy(columns(by)).agg(F.count("*").alias("_size"))
    return sizes.agg(F.max("_size")).first()[0] <= block_size


def get_top_n_distinct(
    df: DataFrame,
    value_col: str,
    tie_breakers: Sequence[str],
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``n`` distinct rows by non-null ``value_col``, with row numbers.

    The ``n``-th largest distinct value is a lower bound for the result. Computing it reads only one
    column and avoids the shuffle needed to deduplicate the whole table.
    """
    sorted_values = (
        df.select(column(value_col)).distinct().orderBy(column(value_col).desc())
    )
    threshold = sorted_values.limit(n).agg(F.min(column(value_col))).scalar()
    order_by = [column(value_col).desc(), *map(column, tie_breakers)]
    candidates = drop_null_rows(df, [value_col]).filter(column(value_col) >= threshold)
    top_df = candidates.distinct().orderBy(order_by).limit(n)
    return snapshot_with_row_number(top_df, order_by, output_col, "int").rows.select(
        columns([output_col, *df.columns])
    )


def _running_total_by_window(
    df: DataFrame, amount: Column, order_by: Sequence[ColumnLike], by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(columns(by)).orderBy(columns(order_by))
    frame_ends = {
        "running_total": Window.currentRow,
        "group_total": Window.unboundedFollowing,
    }
    return df.withColumns(
        {
            name: F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, end))
            for name, end in frame_ends.items()
        }
    )


def _running_total_by_blocks(
    blocks: DataFrame, amount: Column, order_by: Sequence[ColumnLike], by: Sequence[str]
) -> DataFrame:
    """Compute running totals per ``_block``, prepending a row with the preceding blocks' total."""
    data_rows = blocks.withColumns({"_amount": amount, "_is_row": F.lit(True)})
    block_sums = data_rows.groupBy(*columns(by), "_block").agg(
        F.sum("_amount").alias("_sum")
    )
    group_window = Window.partitionBy(columns(by)).orderBy("_block")
    offset_rows = _running_total_by_window(
        block_sums, F.col("_sum"), ["_block"], by
    ).select(
        *columns(by),
        "_block",
        F.lag("running_total").over(group_window).alias("_amount"),
        F.col("group_total").alias("_total"),
        F.lit(False).alias("_is_row"),
    )
    running_window = (
        Window.partitionBy(*columns(by), "_block")
        .orderBy("_is_row", *columns(order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        "running_total": F.sum("_amount").over(running_window),
        "group_total": F.first("_total").over(running_window),
    }
    combined = data_rows.unionByName(offset_rows, allowMissingColumns=True)
    return combined.withColumns(totals).filter("_is_row")
