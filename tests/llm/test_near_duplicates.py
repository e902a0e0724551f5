import random
from collections import defaultdict
from itertools import combinations

import pytest

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import select_keyed_texts
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallyhouse.llm.rare_shingles import assign_rare_shingle_buckets
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    generate_text,
    get_shingles,
    find_connected_components,
)


def expected_near_duplicates(rows, threshold_pct):
    shingles = {
        doc_id: get_shingles((text or "").encode().lower().split())
        for doc_id, text in rows
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def assign_shuffled_ids(texts):
    return list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 260)),
        (7, 7),
        (201, 300),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components = connected_components(
        spark.createDataFrame([*edges, (None, 3)], "a bigint, b bigint")
    )
    assert_rows(
        components.rows, [(node, root) for node, root in roots.items() if root < node]
    )


def test_groups_match_all_pairs_reference(spark):
    revisions = [generate_text(0, 120)]
    for step in range(8):
        revisions.append(replace_random_words(revisions[-1], step, 1))
    words = generate_text(1, 104).split(" ")
    at_threshold = " ".join(words[:89])
    below_threshold = " ".join(words[16:])
    long_text = generate_text(2, 60_000)
    texts = [
        *revisions,
        " ".join(words),
        at_threshold,
        below_threshold,
        long_text,
        replace_random_words(long_text, 0, 500),
    ]
    rows = assign_shuffled_ids(
        [
            *texts,
            generate_text(3, 50),
            generate_text(3, 50).upper(),
            *EDGE_CASE_TEXTS * 2,
        ]
    )
    groups = near_duplicate_groups(corpus(spark, rows), MinHash(threshold=0.85))
    assert_rows(groups, expected_near_duplicates(rows, 85))


@pytest.mark.parametrize("block", [2000, 9000], ids=["many blocks", "few blocks"])
def test_splitting_large_bucket_into_blocks_preserves_matches(
    spark, no_broadcasts, block
):
    variants = [
        replace_random_words(generate_text(0, 150), seed, seed % 5)
        for seed in range(120)
    ]
    rows = assign_shuffled_ids(
        variants + [replace_random_words(text, 999, 1) for text in variants[3::5]]
    )
    groups = near_duplicate_groups(
        corpus(spark, rows), MinHash(0.85), block_shingles=block
    )
    expected = expected_near_duplicates(rows, 85)
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 80
    assert_rows(groups, expected)


@pytest.mark.parametrize("sampled", [0, 40])
def test_similar_texts_share_a_rare_shingle_regardless_of_sample_size(spark, sampled):
    texts = [
        replace_random_words(generate_text(0, 150), seed, seed % 7)[
            : 900 - seed % 3 * 40
        ]
        for seed in range(200)
    ]
    docs = select_keyed_texts(corpus(spark, enumerate(texts)))
    buckets = defaultdict(set)
    for row in assign_rare_shingle_buckets(
        docs, docs.limit(sampled), MinHash(0.85)
    ).collect():
        buckets[row.doc_id].add(row.bucket)
    shingles = [get_shingles(text.split()) for text in texts]
    pairs = list(combinations(range(200), 2))
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) >= 0.85 * len(shingles[a] | shingles[b])
    }
    candidate_pairs = {(a, b) for a, b in pairs if buckets[a] & buckets[b]}
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < len(pairs) / 3 or not sampled


def test_null_ids_are_kept_and_rows_sharing_an_id_are_kept_or_dropped_together(spark):
    first, second, third = (generate_text(seed, 80) for seed in range(3))
    expected = [(None, first), (None, first), (1, first), (1, first), (4, third)]
    duplicates = [(2, replace_random_words(first, 0, 1)), (2, second), (3, second)]
    assert_rows(drop_near_duplicates(corpus(spark, expected + duplicates)), expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_lsh_bands_satisfy_false_negative_bound(threshold):
    minhash = MinHash(threshold)
    num_bands = minhash.hashes // minhash.band_width
    assert (1 - threshold**minhash.band_width) ** num_bands <= minhash.miss_chance
    assert (
        (threshold - 0.2) * minhash.hashes
        < minhash.least_agreement
        <= threshold * minhash.hashes
    )


def test_minhash_rejects_too_few_hashes():
    with pytest.raises(ValueError, match="too few"):
        MinHash(0.5, hashes=8)
