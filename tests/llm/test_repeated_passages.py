import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tallyhouse.llm.super_kmers import Partitioner
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    generate_text,
    split_words,
)


def expected_passage_removals(rows, width):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_indices.update(range(start, start + width))
            seen.add(window)
        kept_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), kept_text


@pytest.mark.parametrize("passes", [None, 3])
def test_keeps_only_first_occurrence_of_repeated_passage(spark, passes):
    passage = generate_text(0, 55)
    long_text = generate_text(1, 70_000)
    texts = [
        f"{generate_text(seed, 30)}\n{passage} {generate_text(-seed, seed)}"
        for seed in range(10, 20)
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 0, 2000),
        generate_text(2, 25) + " " + generate_text(2, 25),
        "so " * 90,
    ]
    texts += [
        passage.upper(),
        passage.replace(" ", "\t "),
        generate_text(3, 19),
        generate_text(3, 19),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(random.Random(0).sample(range(-50, 50), len(texts)), texts))
    result = remove_repeated_passages(corpus(spark, rows), passes=passes)
    assert_rows(result.drop("removed"), expected_passage_removals(rows, 20))


@pytest.mark.parametrize("bucket_bytes", [8000, 8])
def test_hot_minimisers_and_small_buckets_do_not_affect_results(
    spark, no_broadcasts, bucket_bytes
):
    rng = random.Random(1)
    fragments = ["a", "b", "c", "all rights reserved"]
    rows = [
        (doc_id, " ".join(rng.choices(fragments, k=rng.randint(0, 12))))
        for doc_id in range(1500)
    ]
    result = remove_repeated_passages(
        corpus(spark, rows),
        window_words=9,
        minimiser_words=2,
        bucket_bytes=bucket_bytes,
    )
    assert_rows(result.drop("removed"), expected_passage_removals(rows, 9))


def test_hot_minimiser_windows_are_distributed_across_buckets():
    texts = [
        f"{generate_text(seed, 1)} all rights reserved {generate_text(-seed, 2)}"
        for seed in range(1, 900)
    ]
    docs = pa.record_batch({"doc_id": range(899), "variant": [0] * 899, "text": texts})
    (loads,) = Partitioner(5, 2).loads([docs])
    minimisers, counts = np.unique(
        loads["minimiser"].to_numpy().view(np.uint64), return_counts=True
    )

    def get_max_bucket_share(hot_minimisers):
        (packets,) = Partitioner(5, 2, buckets=20, hot=hot_minimisers).packets([docs])
        sizes = [len(packed) for packed in packets["texts"].to_pylist()]
        return max(sizes) / sum(sizes)

    assert (
        get_max_bucket_share(minimisers[counts > 50])
        < 0.08
        < get_max_bucket_share(minimisers[:0])
    )


def test_duplicate_rows_count_as_one_document_and_null_id_rows_are_unchanged(spark):
    docs = corpus(
        spark, [(1, "a b c"), (1, "a b c"), (None, "a b x y"), (2, "b c x y"), (2, "z")]
    )
    result = remove_repeated_passages(docs, window_words=2)
    expected = [(1, "[]", "a b c")] * 2 + [
        (None, "[]", "a b x y"),
        (2, "[{0, 2}]", "x y"),
    ]
    expected.append((2, "[]", "z"))
    assert_rows(result.selectExpr("doc_id", "string(removed)", "kept_text"), expected)
