import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from tallyhouse.llm.cross_entropy import cross_entropy_difference
from tallyhouse.llm.words import LOWERCASE_NO_PUNCTUATION_TABLE
from tests.comparison import assert_rows, collect_values
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

SCHEMA = "doc_id bigint, text string, wanted boolean"


def expected_leave_one_out_scores(rows, smoothing):
    doc_tokens = [
        (text or "").encode().translate(LOWERCASE_NO_PUNCTUATION_TABLE).split()
        for _, text, _ in rows
    ]
    target_indices = [index for index, row in enumerate(rows) if row[2]]
    word_counts = Counter(
        word for index in target_indices for word in doc_tokens[index]
    )
    vocab_size = 2 + sum(count >= 2 for count in word_counts.values())
    doc_bigrams = [
        list(
            pairwise(
                [
                    "end",
                    *(word if word_counts[word] >= 2 else "unknown" for word in words),
                    "end",
                ]
            )
        )
        for words in doc_tokens
    ]

    def compute_loss(held_out_index, doc_indices):
        scale = sum(len(doc_bigrams[n]) for n in target_indices) / sum(
            len(doc_bigrams[n]) for n in doc_indices
        )
        train_bigrams = [
            bigram
            for n in doc_indices
            if n != held_out_index
            for bigram in doc_bigrams[n]
        ]
        bigram_counts = Counter(train_bigrams)
        unigram_counts = Counter(word for _, word in train_bigrams)
        total_bits = 0
        for prev_word, word in doc_bigrams[held_out_index]:
            unigram_prob = (scale * unigram_counts[word] + 1) / (
                scale * len(train_bigrams) + vocab_size
            )
            smoothed_count = (
                scale * bigram_counts[prev_word, word] + smoothing * unigram_prob
            )
            total_bits -= math.log2(
                smoothed_count / (scale * unigram_counts[prev_word] + smoothing)
            )
        return total_bits / len(doc_bigrams[held_out_index])

    for index, row in enumerate(rows):
        target_loss = compute_loss(index, target_indices)
        corpus_loss = compute_loss(index, range(len(rows)))
        yield row[0], len(
            doc_bigrams[index]
        ), target_loss, corpus_loss, target_loss - corpus_loss


@pytest.mark.parametrize(
    "limits", [{}, {"pack_tokens": 500}, {"pack_tokens": 500, "packs_per_task": 3}]
)
def test_losses_match_leave_one_out_reference(spark, limits):
    texts = [
        *(generate_text(seed, 5 * seed) for seed in range(30)),
        generate_text(99, 9000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [(n, text, [True, False, None][n % 3]) for n, text in enumerate(texts)]
    rows += [rows[3], (None, "Ba, co; BA co!", True)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(12)
    scores = cross_entropy_difference(docs, "wanted", smoothing=20.0, **limits)
    assert_rows(scores, expected_leave_one_out_scores(rows, 20.0))


def test_non_target_texts_with_target_word_order_score_lowest(spark):
    rng = random.Random(0)
    words = "the cat sat on a mat and then slept well".split()
    ordered = [" ".join((words * 9)[n % 10 :][: 30 + n % 40]) for n in range(200)]
    shuffled = [" ".join(rng.choices(words, k=50)) for _ in range(200)]
    rows = [(n, text, n < 100) for n, text in enumerate(ordered + shuffled)]
    scores = cross_entropy_difference(spark.createDataFrame(rows, SCHEMA), "wanted")
    assert_rows(
        scores.selectExpr("doc_id", "score < 0"), [(n, n < 200) for n in range(400)]
    )


def test_word_seen_twice_is_in_vocabulary_regardless_of_target_size(spark):
    # Synthetic data: 2.5 million filler words, a rare word, and an out-of-vocabulary replacement.
    filler = spark.range(10, 260, 1, 2).selectExpr("id", "repeat('a b ', 5000)", "true")
    rows = [(0, "a quokka b", True)] * 2 + [
        (1, "a quokka b", False),
        (2, "a xqzzv b", False),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).union(filler)
    scores = cross_entropy_difference(docs, "wanted")
    losses = dict(scores.select("doc_id", "target_loss").collect())
    assert losses[1] < losses[2] - 1


def test_scores_are_zero_without_target_rows(spark):
    docs = spark.createDataFrame([(1, "a b a b", False), (2, None, None)], SCHEMA)
    assert collect_values(cross_entropy_difference(docs, "wanted").select("score")) == [
        0.0,
        0.0,
    ]
