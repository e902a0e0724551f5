"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two word bigram models are trained, one on the target documents and one on the whole corpus. They
share their vocabulary and smoothing, and the background counts are scaled to the size of the
target, so a difference in loss reflects the text and not the amount of training data.

The vocabulary is unbounded and no bigram is pruned, so the models grow with the corpus and stay
distributed. Documents are batched into packs. Each pack's word counts are shuffled into buckets,
summed, and shuffled back as global totals. These determine which of the pack's words are in the
vocabulary, and the process repeats for bigrams. However frequent a word or bigram is, it is shuffled
once per pack. If that is still too much for one task, tree aggregation is used: intermediate groups
(relays) each pre-aggregate a subset of the packs.

Every row contributes its full text, including duplicates and rows with a null id. Empty input gives
empty output, and other columns are ignored regardless of their names.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.functions.names import ColumnLike, column
from tallyhouse.llm import bigrams
from tallyhouse.llm.batches import map_batches
from tallyhouse.operators.snapshots import Snapshot, checkpoint, snapshot
from tallyhouse.session import shuffle_partitions


def cross_entropy_difference(
    docs: DataFrame,
    is_target: ColumnLike,
    *,
    smoothing: float = 1000.0,
    pack_tokens: int = 750_000,
    packs_per_task: int = 50_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    Losses are in bits per token. ``score`` is target loss minus background loss, so a lower score
    means the text is more like those where ``is_target`` is true; null counts as false. Scoring is
    leave-one-out: a row's own counts are excluded from both models, but its duplicates' are not.

    Tokens are words, ignoring ASCII case and punctuation, plus one end token, which is the only
    token of a null or empty text. The vocabulary is every word that occurs at least twice in the
    target, with no size limit. All other words map to a single unknown token. The conditional
    probability of a word is ``(bigram count + smoothing * p) / (context count + smoothing)``, where
    ``p`` is its add-one unigram probability. With no target rows, all scores are 0. ``pack_tokens``
    and ``packs_per_task`` limit memory per task and do not affect the result.
    """
    if packs_per_task < 2:
        raise ValueError(f"A task must add up at least 2 packs, not {packs_per_task}")
    texts = docs.select(
        F.expr("bigint(doc_id) AS doc_id"),
        F.expr("string(text) AS text"),
        column(is_target).eqNullSafe(True).alias("is_target"),
    )
    packs = _build_packs(texts, pack_tokens)
    num_tokens = packs.metrics["words_in_all"] + packs.metrics["ends_in_all"]
    num_buckets = max(
        math.ceil(num_tokens / pack_tokens), shuffle_partitions(docs.sparkSession)
    )
    build_word_requests = partial(bigrams.word_requests, buckets=num_buckets)
    word_requests = map_batches(
        packs.rows.drop("doc_ids"), build_word_requests, bigrams.COUNTS_SCHEMA
    )
    models = _build_models(
        packs,
        _count_vocabulary(word_requests, packs.row_count, packs_per_task),
        smoothing,
    )

    def build_bigram_requests(pack: pa.Table, totals: pa.Table) -> pa.Table:
        return bigrams.build_bigram_requests(pack, totals, num_buckets)

    def score_pack(pack: pa.Table, totals: pa.Table) -> pa.Table:
        return models.losses(pack, totals)

    by_pack = packs.rows.groupBy("pack")
    word_totals = checkpoint(_totals(word_requests, packs.row_count, packs_per_task))
    with_word_totals = by_pack.cogroup(word_totals.groupBy("pack"))
    bigram_requests = with_word_totals.applyInArrow(
        build_bigram_requests, bigrams.COUNTS_SCHEMA
    )
    bigram_totals = _totals(bigram_requests, packs.row_count, packs_per_task)
    ngram_totals = word_totals.selectExpr("*", "1 AS width").union(
        bigram_totals.selectExpr("*", "2")
    )
    losses = by_pack.cogroup(ngram_totals.groupBy("pack")).applyInArrow(
        score_pack, bigrams.LOSS_SCHEMA
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _build_packs(texts: DataFrame, pack_tokens: int) -> Snapshot:
    """Materialize the texts as packs with unique ids, recording word and end-token counts."""
    make_packs = partial(bigrams.make_packs, pack_tokens=pack_tokens)
    packs = map_batches(texts, make_packs, bigrams.PACK_SCHEMA)
    count_exprs = {
        "words_in_target": "in_target",
        "words_in_all": "in_all",
        "ends_in_target": "size(array_remove(is_target, false))",
        "ends_in_all": "size(is_target)",
    }
    metrics = {
        name: F.expr(f"coalesce(sum({count_expr}), 0)")
        for name, count_expr in count_exprs.items()
    }
    return snapshot(
        packs.withColumn("pack", F.monotonically_increasing_id()), **metrics
    )


def _build_models(
    packs: Snapshot, vocab_stats: list[int], smoothing: float
) -> bigrams.BigramModels:
    """Build the model parameters shared by all packs. Out-of-vocabulary words count as UNKNOWN."""
    word_counts, end_counts = (
        np.array([packs.metrics[f"{name}_in_target"], packs.metrics[f"{name}_in_all"]])
        for name in ("words", "ends")
    )
    vocab_size, *in_vocab_counts = vocab_stats
    special_token_counts = np.column_stack([end_counts, word_counts - in_vocab_counts])
    return bigrams.BigramModels(
        bigrams.FIRST_WORD + vocab_size,
        word_counts + end_counts,
        special_token_counts,
        smoothing,
    )


def _count_vocabulary(
    requests: DataFrame, num_inputs: int, max_fan_in: int
) -> list[int]:
    """Return the vocabulary size and the in-vocabulary word counts of the target and the corpus."""
    while num_inputs > max_fan_in:
        num_inputs = math.ceil(num_inputs / max_fan_in)
        by_relay = _group_by_relay(requests, num_inputs)
        requests = by_relay.applyInArrow(bigrams.merged_request, bigrams.COUNTS_SCHEMA)
    by_bucket = requests.groupBy("bucket")
    bucket_stats = by_bucket.applyInArrow(
        bigrams.vocabulary_size, bigrams.VOCABULARY_SCHEMA
    )
    return [total or 0 for total in bucket_stats.groupBy().sum().first()]


def _totals(requests: DataFrame, num_inputs: int, max_fan_in: int) -> DataFrame:
    """Return the global counts for each request's keys, using tree aggregation as needed."""
    if num_inputs <= max_fan_in:
        return requests.groupBy("bucket").applyInArrow(
            bigrams.total_counts, bigrams.COUNTS_SCHEMA
        )
    num_relays = math.ceil(num_inputs / max_fan_in)
    by_relay = _group_by_relay(requests, num_relays)
    merged = by_relay.applyInArrow(bigrams.merged_request, bigrams.COUNTS_SCHEMA)
    relay_totals = _totals(merged, num_relays, max_fan_in).groupBy("pack", "bucket")
    return by_relay.cogroup(relay_totals).applyInArrow(
        bigrams.relayed_counts, bigrams.COUNTS_SCHEMA
    )


def _group_by_relay(requests: DataFrame, num_relays: int) -> GroupedData:
    with_relay = requests.withColumn("relay", F.pmod(F.xxhash64("pack"), num_relays))
    return with_relay.groupBy("relay", "bucket")
