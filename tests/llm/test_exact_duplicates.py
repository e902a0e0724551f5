import hashlib
import random
from collections import defaultdict

from tallyhouse.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, split_words


def expected_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append((doc_id, text))
    for content, members in groups.items():
        canonical = min(
            members, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
        )
        digest = hashlib.sha256(content.encode()).hexdigest()
        yield from (
            (row[0], canonical[0], len(members), row == canonical, digest)
            for row in members
        )


def test_distinguishes_texts_built_from_the_same_blocks(spark):
    rng = random.Random(0)
    fragments = ["ab", "ba", "a", " ", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(600)]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS[:-1]))
    assert_rows(
        exact_duplicate_groups(corpus(spark, rows), block_bytes=2),
        expected_exact_duplicates(rows),
    )


def test_groups_match_reference_with_skewed_blocks(spark, no_broadcasts):
    texts = ["the same header, " + "xyz"[n % 3] * (n % 2) for n in range(1500)]
    rows = [
        *enumerate(texts),
        (2000, "the same  header,"),
        (2001, "the same header, unique"),
    ]
    assert_rows(
        exact_duplicate_groups(corpus(spark, rows), block_bytes=7),
        expected_exact_duplicates(rows),
    )


def test_handles_null_ids_duplicate_ids_and_long_texts(spark):
    long_text = "0123456789" * 400
    rows = [
        (None, "a b"),
        (5, "a\tb"),
        (None, "c"),
        (None, "c"),
        (None, "d  "),
        (6, "d"),
    ]
    rows += [
        (1, long_text),
        (1, long_text),
        (2, long_text + "!"),
        (2, "other"),
        (3, "oth er"),
    ]
    assert_rows(
        exact_duplicate_groups(corpus(spark, rows)), expected_exact_duplicates(rows)
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    expected = [(1, "a b", {"k": 1}), (None, "c", None), (4, " ", None)]
    duplicates = [
        (0, "ab", None),
        (1, "a b", {"k": 2}),
        (None, "c", None),
        (3, None, None),
    ]
    docs = spark.createDataFrame(
        duplicates + expected, "doc_id int, text string, row map<string, int>"
    )
    assert_rows(drop_exact_duplicates(docs), expected)
