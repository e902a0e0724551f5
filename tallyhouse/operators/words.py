"""Word counts of free text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns

# Letters and decimal digits; a single apostrophe between two of them does not end the word.
WORD_PATTERN = r"[\p{L}\p{Nd}]++(?:'[\p{L}\p{Nd}]++)*+"


def count_words(
    df: DataFrame,
    text_col: str,
    by: Sequence[str] = (),
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """Compute ``word_count`` and ``document_count`` for each lowercased ``word``.

    ``stop_words`` has a ``word`` column, which may contain duplicates. Each document emits both
    its distinct words and all its words, so both counts are plain sums and only each task's
    vocabulary is shuffled.
    """
    words = F.regexp_extract_all(F.lower(column(text_col)), F.lit(WORD_PATTERN), 0)
    word_lists_df = df.select(*columns(by), words.alias("_words")).selectExpr(
        *columns(by),
        "stack(2, true, array_distinct(_words), false, _words) AS (_distinct, _list)"
    )
    counts_df = (
        word_lists_df.select(
            *columns(by), "_distinct", F.explode("_list").alias("word")
        )
        .groupBy(*columns(by), "word")
        .agg(
            F.count_if(~F.col("_distinct")).alias("word_count"),
            F.count_if("_distinct").alias("document_count"),
        )
    )
    if stop_words is None:
        return counts_df
    filtered_df = counts_df.join(stop_words.select("word"), "word", "left_anti")
    return filtered_df.select(columns(counts_df.columns))
