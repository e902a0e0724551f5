"""Build a training corpus with toxicity filtering, deduplication, decontamination and mixing.

Each stage takes ``(spark, docs, sf_dir)`` and returns a filtered ``docs`` with all columns
unchanged, regardless of their names. ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Null text is treated as empty, text is never truncated, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.exact_duplicates import drop_exact_duplicates
from tallyhouse.llm.mixing import keyword_topic
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.reports import fit_corpus_lexicon, fit_corpus_mixture
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.session import new_work_dir
from tallyhouse.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove toxic documents. Rows are classified by text only, and empty texts are retained."""
    return drop_toxic(
        docs, fit_corpus_lexicon(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by id.

    Duplicate rows collapse to one row, as do all blank texts. Null ids sort last.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle similarity).

    Rows with a null id or no words are retained. Rows sharing an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents containing 80% of a benchmark item, based on each row's text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens to match the target source, language and topic proportions.

    A null source or language is its own category. Duplicate rows are kept or dropped together.
    """
    return fit_corpus_mixture(docs, keyword_topic()).sample(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet to the shared work dir."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        filtered_docs = stage(spark, docs, sf_dir)
        filtered_docs.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(filtered_docs.schema).parquet(f"{work_dir}/{name}")
    return docs
