"""Reports that run each operator with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text). Every report has one row per row of ``documents``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.names import ColumnLike
from tallyhouse.llm.corpus import left_join_lookup
from tallyhouse.llm.cross_entropy import cross_entropy_difference
from tallyhouse.llm.decontamination import score_contamination
from tallyhouse.llm.exact_duplicates import exact_duplicate_groups
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.mixing import (
    TargetMarginal,
    DataMixture,
    count_tokens,
    fit_mixture,
    keyword_topic,
)
from tallyhouse.llm.near_duplicates import near_duplicate_groups
from tallyhouse.llm.personal_data import fit_default_model
from tallyhouse.llm.personal_patterns import HIGH_CONFIDENCE_RECOGNISERS
from tallyhouse.llm.quality import fit_quality_model
from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tallyhouse.llm.secret_scan import CORE_RULES, find_secrets
from tallyhouse.llm.spans import format_spans, filter_by_kind
from tallyhouse.llm.toxicity import Lexicon, fit_lexicon
from tallyhouse.operators.snapshots import snapshot
from tallyhouse.sources.tables import read_table

# Holdout splits as (number of folds, held-out fold), assigned by the CRC-32 of the id as a string.
QUALITY_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (5, 0)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% similarity of five-word shingle sets."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and pick one to keep per group."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in 20-word windows that occur earlier, and hash the remaining text."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans. The counts and digest cover only high-confidence kinds."""
    spans = fit_default_model(spark).spans().alias("spans")
    detections = read_table(spark, data_dir, "documents").select("doc_id", spans)
    return _summarise_spans(
        detections, [recogniser.kind for recogniser in HIGH_CONFIDENCE_RECOGNISERS]
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets. The counts and digest cover only the core rules."""
    detections = find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return _summarise_spans(detections, [rule.kind for rule in CORE_RULES])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a third of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out(QUALITY_HOLDOUT)
    )
    return _predict_holdout(
        docs, fit_quality_model(docs, train_labels).score(), QUALITY_HOLDOUT
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference: those labelled good versus the whole corpus."""
    labels = read_table(spark, data_dir, "labels")
    good_ids = snapshot(
        labels.filter("quality = 1").selectExpr("doc_id", "true AS good").distinct()
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cross_entropy_difference(
        left_join_lookup(docs, good_ids, ["doc_id"]), "good"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = fit_corpus_lexicon(docs, read_table(spark, data_dir, "labels"))
    return _predict_holdout(docs, lexicon.score(), TOXICITY_HOLDOUT)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item."""
    return score_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it was sampled."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source", "lang", keyword_topic().alias("topic")
    )
    sampling_results = fit_corpus_mixture(docs, "topic").draw(docs)
    return sampling_results.withColumn("n_tokens", count_tokens()).drop("text")


def fit_corpus_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Fit the toxicity lexicon on the training split of the labels."""
    return fit_lexicon(docs, labels.filter(~_is_held_out(TOXICITY_HOLDOUT)))


def fit_corpus_mixture(docs: DataFrame, topic: ColumnLike) -> DataMixture:
    """Fit a mixture with a 50% token budget: 2% legal text, 50% English, uniform over sources."""
    marginals = [
        TargetMarginal(topic, {"legal": 0.02}),
        TargetMarginal("lang", {"en": 0.5}, exponent=0.5),
        TargetMarginal("source", exponent=0.0),
    ]
    return fit_mixture(docs, marginals, token_share=0.5)


def _is_held_out(holdout: tuple[int, int]) -> Column:
    num_folds, holdout_fold = holdout
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(
        holdout_fold
    )


def _predict_holdout(
    docs: DataFrame, score: Column, holdout: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_held_out(holdout).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _summarise_spans(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    spans = F.col("spans")
    return detections.select(
        "doc_id",
        *(
            F.size(filter_by_kind(spans, [kind])).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(spans, kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
