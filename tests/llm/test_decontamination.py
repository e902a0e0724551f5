import string

import pytest

from tallyhouse.llm.decontamination import (
    ContainmentConfig,
    find_benchmark_matches,
    score_contamination,
    drop_contaminated,
)
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    generate_text,
    get_shingles,
    split_words,
)

ITEM_SCHEMA = "item_id bigint, text string"
PUNCTUATION_TO_SPACE = str.maketrans(dict.fromkeys(string.punctuation, " "))


def get_normalised_shingles(text, width=5):
    return get_shingles(
        split_words((text or "").casefold().translate(PUNCTUATION_TO_SPACE)), width
    )


def runs_of(text):
    return set().union(*(get_normalised_shingles(text, width) for width in range(1, 6)))


@pytest.mark.parametrize(
    "method",
    [ContainmentConfig(), ContainmentConfig(threshold=0.5, index_bytes=30_000)],
)
def test_benchmark_matches_equal_brute_force_reference(spark, method):
    passages = [generate_text(size, size) for size in (3, 5, 6, 8, 14, 24, 45, 90, 400)]
    texts = [*passages, *EDGE_CASE_TEXTS, f"{generate_text(0, 80_000)} {passages[4]}"]
    for seed, passage in enumerate(passages):
        words, filler = passage.split(" "), generate_text(1000 + seed, 700)
        middle = len(words) // 2
        texts.append(f"{filler} ({passage.upper()})!! {filler}")
        texts.append(" ".join([*words[: middle + 4], filler, *words[middle:]]))
        texts += [
            f"{filler} {replace_random_words(passage, num_edits, num_edits)}"
            for num_edits in (1, 2, 3)
        ]
    items = list(enumerate([*passages, None, "", "?!"]))

    shingled_items = [
        (item_id, get_normalised_shingles(text))
        for item_id, text in items
        if get_normalised_shingles(text)
    ]
    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(runs_of, texts))
        for item_id, item_shingles in shingled_items
        if len(item_shingles & doc_shingles) / len(item_shingles) >= method.threshold
    ]
    benchmark = spark.createDataFrame(items + items[:2], ITEM_SCHEMA)
    matches = find_benchmark_matches(corpus(spark, enumerate(texts)), benchmark, method)
    assert_rows(matches.drop("variant", "containment"), expected)


def test_items_shorter_than_a_shingle_are_found_inside_longer_documents(spark):
    items = [
        "red",
        "red fox",
        "Red fox, runs",
        "red fox runs far",
        "red fox runs far off",
    ]
    benchmark = spark.createDataFrame(list(enumerate(items, 1)), ITEM_SCHEMA)
    item_ids_by_text = {
        f"{generate_text(0, 200)} RED fox (runs) far off {generate_text(1, 200)}": [
            1,
            2,
            3,
            4,
            5,
        ],
        f"red fox runs far {generate_text(2, 70)}": [1, 2, 3, 4],
        f"{generate_text(3, 70)} red fox": [1, 2],
        "runs far off": [],
        "a red fox runs": [1, 2, 3],
        "far runs fox red": [1],
        "tired fox runs far": [],
    }
    matches = find_benchmark_matches(
        corpus(spark, enumerate(item_ids_by_text)).coalesce(1), benchmark
    )
    assert_rows(
        matches.select("doc_id", "item_id", "containment"),
        [
            (doc_id, item_id, 1.0)
            for doc_id, item_ids in enumerate(item_ids_by_text.values())
            for item_id in item_ids
        ],
    )


def test_rows_are_scored_independently_and_ties_use_lowest_item_id(spark):
    leak = generate_text(0, 20)
    other_leak = generate_text(1, 20)
    clean = generate_text(2, 20)
    benchmark = spark.createDataFrame(
        [(8, leak), (7, leak), (None, other_leak)], ITEM_SCHEMA
    )
    docs = corpus(
        spark, [(1, leak), (1, leak), (1, clean), (None, other_leak), (None, None)]
    )
    assert_rows(
        score_contamination(docs, benchmark),
        [(1, True, 2, 7, 1.0)] * 2
        + [
            (1, False, 0, None, 0.0),
            (None, True, 1, None, 1.0),
            (None, False, 0, None, 0.0),
        ],
    )
    assert_rows(drop_contaminated(docs, benchmark), [(1, clean), (None, None)])
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 5
