"""Remove passages that occur earlier in the corpus, using super-k-mer partitioning.

The partitioning follows the k-mer counter of Deorowicz et al., "KMC 2" (2015), with words in place
of letters. Each word is shuffled about three times rather than once per window, and windows are
compared byte for byte, so the result is exact.

Identical pieces (super-k-mers) are deduplicated before the shuffle. To handle skew, a phrase so
frequent that its minimiser would overfill a bucket has its windows partitioned by their own hash
across all buckets. A large corpus is shuffled in several passes to limit peak disk usage.

Texts are never truncated, and a text shorter than one window keeps all its words. Empty input
produces empty output, and other columns are ignored regardless of their names.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_batches
from tallyhouse.llm.corpus import ROW_KEY, select_keyed_texts, left_join_lookup
from tallyhouse.llm.spans import between, let, merge_spans
from tallyhouse.llm.super_kmers import (
    LOAD_SCHEMA,
    PACKET_SCHEMA,
    REPEAT_SCHEMA,
    Partitioner,
)
from tallyhouse.operators.snapshots import Snapshot, snapshot
from tallyhouse.session import shuffle_partitions, temporary_settings

BUCKET_BYTES = 12 << 20

# Hot minimisers are detected from a sample. Sampling only affects partitioning, never the result.
_SAMPLE_FRACTION = 0.02
_MAX_HOT_MINIMISERS = 1 << 20
_PIECE_BYTES_PER_BYTE = 3
# With more buckets than this, a packet holds too few pieces to compress well.
_DENSE_BUCKETS = 1 << 14

# Once the spans are materialised, let Spark delete the shuffle files before the next shuffle.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window_words: int = 20,
    minimiser_words: int = 4,
    bucket_bytes: int = BUCKET_BYTES,
    passes: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and ``kept_text`` for every row.

    Texts are split into words on ASCII whitespace. A word is removed if it falls in a window of
    ``window_words`` words that also occurs earlier in the input: under a smaller id, or earlier in
    the same text. ``removed`` lists the spans of those words, and ``kept_text`` joins the remaining
    words with single spaces.

    A null text has no words. Duplicate rows count as one document, not as repeats of each other,
    and different texts with the same id are ordered by hash. Rows with a null id are excluded from
    matching: they keep all their words and cause no removals in other rows.

    Each of the ``passes`` scans all texts and shuffles a subset of the pieces. The default is one
    pass, or two from about 70 GB of text. ``passes`` and ``bucket_bytes`` never affect the result.
    """
    if passes is not None and passes < 1:
        raise ValueError(f"There must be at least one pass, not {passes}")
    texts = select_keyed_texts(docs).withColumn(
        "variant", F.shiftrightunsigned("variant", 32)
    )
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    partitioner = _fit_partitioner(
        Partitioner(window_words, min(minimiser_words, window_words)),
        texts_with_id,
        bucket_bytes,
    )
    if passes is None:
        passes = 1 if partitioner.buckets <= _DENSE_BUCKETS else 2
    spans_snapshot = _find_spans_to_remove(texts_with_id, partitioner, passes)
    words_with_spans = left_join_lookup(texts, spans_snapshot, ROW_KEY).select(
        "doc_id",
        F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"\S+"), 0).alias(
            "words"
        ),
        F.coalesce("removed", F.array()).alias("removed"),
    )
    return words_with_spans.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.expr(
            "aggregate(removed, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed"
        ),
        "removed",
        let(F.col("words"), _build_kept_text).alias("kept_text"),
    )


def _fit_partitioner(
    partitioner: Partitioner, texts: DataFrame, bucket_bytes: int
) -> Partitioner:
    """Choose the bucket count and find hot minimisers, which would fill over 25% of a bucket."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        math.ceil(text_bytes * _PIECE_BYTES_PER_BYTE / bucket_bytes),
        2 * shuffle_partitions(texts.sparkSession),
    )
    sizes = map_batches(
        texts.sample(_SAMPLE_FRACTION, seed=0), partitioner.loads, LOAD_SCHEMA
    )
    hot_minimisers = (
        sizes.groupBy("minimiser")
        .agg(F.sum("bytes").alias("bytes"))
        .filter(F.col("bytes") > bucket_bytes * _SAMPLE_FRACTION / 4)
        .orderBy(F.desc("bytes"))
        .limit(_MAX_HOT_MINIMISERS)
    )
    hot_keys = hot_minimisers.toArrow()["minimiser"].to_numpy().view(np.uint64)
    return replace(partitioner, buckets=num_buckets, hot=np.sort(hot_keys))


def _find_spans_to_remove(
    texts: DataFrame, partitioner: Partitioner, passes: int
) -> Snapshot:
    """Return the merged ``removed`` spans of each text, accumulated over all passes."""

    def find_bucket_repeats(
        packets: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return partitioner.repeats(packets)

    spans_snapshot = None
    for pass_index in range(passes):
        build_packets = partial(partitioner.packets, turn=pass_index, passes=passes)
        buckets = map_batches(texts, build_packets, PACKET_SCHEMA).groupBy("bucket")
        spans = buckets.applyInArrow(find_bucket_repeats, REPEAT_SCHEMA)
        if spans_snapshot:
            spans = spans.unionByName(
                spans_snapshot.rows.select(*ROW_KEY, F.inline("removed"))
            )
        merged_spans = (
            spans.groupBy(ROW_KEY)
            .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("repeats"))
            .select(*ROW_KEY, merge_spans(F.col("repeats")).alias("removed"))
        )
        with temporary_settings(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
            spans_snapshot = snapshot(merged_spans)
    return spans_snapshot


def _build_kept_text(words: Column) -> Column:
    kept_segments = between(
        F.col("removed"),
        F.size(words),
        lambda start, count: F.slice(words, start + 1, count),
    )
    return F.array_join(F.flatten(kept_segments), " ")
