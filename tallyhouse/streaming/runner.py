"""Run file-source streaming queries and write their results exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.names import columns
from tallyhouse.operators.columns import Step
from tallyhouse.operators.rows import append
from tallyhouse.session import SHUFFLE_SETTING, shuffle_partitions, temporary_settings
from tallyhouse.sources.stored import StoredTable

# Without a watermark, state is never evicted. RocksDB keeps it on disk rather than on the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, source: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream with the given schema."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.load(source, "parquet", schema, **options)


def write_batches(
    stream_df: DataFrame,
    path: str,
    get_last_batch_id: Callable[[], int],
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass each new batch and its ID to ``write_batch``, which commits them to ``path`` together.

    After a restart, Spark may replay the last committed batch, given by ``get_last_batch_id``.
    The replay rebuilds the streaming state but is not written again.
    """

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = get_last_batch_id()
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{path} is ahead of the stream, whose progress was lost"
            )
        if batch_id == last_batch_id:
            batch_df.write.save(format="noop", mode="append")
        else:
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch_once)
    _run_available_now(stream_df.sparkSession, writer, path)


def append_to_parquet(stream_df: DataFrame, path: str) -> None:
    """Append a stream to a Parquet table with Spark's file sink, which hides uncommitted batches."""
    writer = stream_df.writeStream.format("parquet").option("path", path)
    _run_available_now(stream_df.sparkSession, writer, path)


def overwrite_from_stream(
    stream_df: DataFrame,
    table: StoredTable,
    transform: Step,
    partition_col: str | None = None,
) -> DataFrame:
    """Overwrite ``table`` with the result of ``transform`` on each batch, and return its contents.

    If ``partition_col`` is given, only the partitions present in that result are overwritten.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if partition_col is None:
            table.overwrite(transform(batch_df), note={"batch_id": batch_id})
        else:
            table.overwrite_partitions(
                transform(batch_df), partition_col, note={"batch_id": batch_id}
            )

    write_batches(
        stream_df, table.path, lambda: table.note().get("batch_id", -1), write_batch
    )
    if not table.exists():
        write_batch(create_empty_like(stream_df), -1)
    return table.read()


def create_empty_like(stream_df: DataFrame) -> DataFrame:
    """Return an empty static DataFrame with the column names and types of a stream."""
    null_cols = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in stream_df.schema
    )
    return stream_df.sparkSession.range(0).select(*null_cols)


def update_summary_table(
    stream_df: DataFrame,
    table: StoredTable,
    aggregate: Step,
    merge_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Incrementally update a small summary table from a stream, and return its contents.

    ``aggregate`` summarises one batch. ``merge_funcs`` maps each metric column to the aggregate
    function that merges it with the stored value; the remaining columns are the grouping keys.
    """

    def merge_with_existing(batch_df: DataFrame) -> DataFrame:
        summary = aggregate(batch_df)
        if not table.exists():
            return summary
        group_keys = columns(
            name for name in summary.columns if name not in merge_funcs
        )
        agg_exprs = [merge(name).alias(name) for name, merge in merge_funcs.items()]
        return append(summary, table.read()).groupBy(group_keys).agg(*agg_exprs)

    return overwrite_from_stream(stream_df, table, merge_with_existing)


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, path: str
) -> None:
    """Process all currently available files, checkpointing to ``<path>-progress``."""
    settings = {**STATE_STORE_CONFIG, SHUFFLE_SETTING: str(shuffle_partitions(spark))}
    with temporary_settings(spark, settings):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{path}-progress"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
