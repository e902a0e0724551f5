"""Pass text to Python workers in size-limited Arrow batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.names import ColumnLike, column
from tallyhouse.llm.words import chunk_texts

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def apply_text_udf(
    text: ColumnLike, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing it UTF-8 texts in cache-sized chunks."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in chunk_texts(texts)])

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)(column(text).cast("string"))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MiB to handle long texts, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(4 << 20))
