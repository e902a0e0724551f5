"""Streaming jobs over the raw lines of the monthly sales files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.parallel_lines import ParallelLines
from tallyhouse.operators.rows import filter_by_values
from tallyhouse.plans.sales.merging import (
    read_current_sales,
    split_changes_and_rejects,
    write_initial_load,
    open_sales_table,
)
from tallyhouse.plans.sales.model import fit_price_model, filter_home_sales
from tallyhouse.plans.sales.monthly_lines import ADD, LINE_SCHEMA, parse_sale_lines
from tallyhouse.plans.sales.records import SUMMARY_KEYS, summarise_sales, typed_sales
from tallyhouse.sources.changes import BatchTable
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.runner import (
    append_to_parquet,
    update_summary_table,
    read_parquet_stream,
    write_batches,
)


def keep_sales_current(
    spark: SparkSession,
    source: str,
    output: str,
    complete_file: DataFrame,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply incoming change records to the sales table, and return the current typed sales.

    ``complete_file`` is the initial load. Each batch is parsed once and appends only its own
    changes. Precedence comes from the source lines rather than arrival order, so a late, older
    line cannot overwrite a sale or restore a deleted one, and the stream is stateless. Invalid
    lines go to ``<output>/quarantine``.
    """
    table = open_sales_table(spark, output)
    quarantine = BatchTable(spark, f"{output}/quarantine")
    write_initial_load(complete_file, table)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = split_changes_and_rejects(batch_df)
        if quarantine.last_batch() < batch_id:
            quarantine.append(parsed.skipped, batch_id)
        table.changes.append(parsed.changes, batch_id)

    lines = read_parquet_stream(spark, source, LINE_SCHEMA, files_per_batch)
    write_batches(lines, f"{output}/sales", table.changes.last_batch, write_batch)
    return typed_sales(read_current_sales(table))


def summarise_new_sales(
    spark: SparkSession, source: str, output: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain running counts and totals of added sales by year and property type.

    Lines redelivered for the same month are deduplicated. The streaming state holds a SHA-256
    digest of each line rather than its text.
    """
    lines = read_parquet_stream(spark, source, LINE_SCHEMA, files_per_batch)
    digest = F.unhex(F.sha2("raw_line", 256)).alias("digest")
    added_sales = _parse_added_sales(lines).select(
        "file_month", digest, *SUMMARY_KEYS, "price"
    )
    table = StoredTable(spark, f"{output}/summary")
    merge_funcs = {"sale_count": F.sum, "price_sum": F.sum}
    return update_summary_table(
        added_sales.distinct(), table, summarise_sales, merge_funcs
    )


def score_new_sales(
    spark: SparkSession,
    source: str,
    output: str,
    complete_file: DataFrame,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Predict the price of every added home as it arrives, and return all scores so far.

    The first run fits the model on ``complete_file`` and stores it. Every run scores with that
    stored model, so a restart does not change the predictions.
    """
    model_table = StoredTable(spark, f"{output}/model")
    if not model_table.exists():
        model_table.overwrite(
            fit_price_model(filter_home_sales(typed_sales(complete_file))).to_table()
        )
    model = ParallelLines.from_table(
        model_table.read(), "transaction_year", "property_type"
    )

    home_sales = filter_home_sales(
        _parse_added_sales(
            read_parquet_stream(spark, source, LINE_SCHEMA, files_per_batch)
        )
    )
    scores = model.predict(
        home_sales, "predicted_price", unseen_as_baseline=False
    ).selectExpr(
        "line_id", "transaction_id", "price AS actual_price", "predicted_price"
    )
    append_to_parquet(scores, f"{output}/scores")
    return spark.read.schema(scores.schema).parquet(f"{output}/scores")


def _parse_added_sales(lines: DataFrame) -> DataFrame:
    return typed_sales(filter_by_values(parse_sale_lines(lines), "record_status", ADD))
