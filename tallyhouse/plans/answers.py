"""Word counts of free-text answers, for a word cloud."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.words import count_words
from tallyhouse.sources.tables import read_table, repartition_if_small

# Common English words that carry no information about an answer's topic.
STOP_WORDS = (
    "a an and are as at be by for from in is it it's of on that the this to was with"
)

WORD_FREQUENCY_SQL = rf"""
WITH words AS (
    SELECT doc_id, lang,
           unnest(regexp_extract_all(
               lower(text), $$[\pL\p{{Nd}}]+(?:'[\pL\p{{Nd}}]+)*$$)) AS word
    FROM documents
)
SELECT lang, word, count(*) AS word_count, count(DISTINCT doc_id) AS document_count
FROM words
WHERE NOT list_contains(string_split($${STOP_WORDS}$$, ' '), word)
GROUP BY lang, word
"""


def word_frequency(
    spark: SparkSession, data_dir: str, stop_words: DataFrame | None = None
) -> DataFrame:
    """Count words per language, excluding those in the ``word`` column of ``stop_words``."""
    if stop_words is None:
        stop_words = spark.tvf.explode(F.split(F.lit(STOP_WORDS), " ")).toDF("word")
    answers_df = repartition_if_small(
        read_table(spark, data_dir, "documents").select("lang", "text")
    )
    return count_words(answers_df, "text", ["lang"], stop_words)
