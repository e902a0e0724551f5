"""Test that filters and lookups agree across broadcast, bitmap-prefiltered and shuffle joins."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    only_rows,
    sifted,
    left_join_lookup,
    without_rows,
)
from tallyhouse.operators.snapshots import snapshot
from tests.comparison import assert_rows, collect_values
from tests.llm.corpora import corpus

LISTED_ROWS = [(n << 20, f"text {n}") for n in range(-50, 50)] + [
    (None, "a"),
    (7, None),
    (7, None),
]
UNLISTED_ROWS = [(n, f"text {n}") for n in range(10, 1000)] + [
    (None, "b"),
    (7, ""),
    (0, "other"),
]
EXTRA_COLUMNS = {"slot": 1, "Bits": 2, "a.b": 3}
BROADCAST_THRESHOLDS = {
    "broadcast": 1 << 20,
    "bitmap": 1500,
    "full bitmap": 30,
    "no broadcast": -1,
}


@pytest.mark.parametrize("bound", BROADCAST_THRESHOLDS)
def test_filters_return_same_rows_for_any_broadcast_threshold(
    spark, limit_broadcasts, bound
):
    limit_broadcasts(BROADCAST_THRESHOLDS[bound])
    extra_cols = {name: F.lit(value) for name, value in EXTRA_COLUMNS.items()}
    docs = corpus(spark, LISTED_ROWS + UNLISTED_ROWS).withColumns(extra_cols)
    keys = snapshot(select_keyed_texts(corpus(spark, LISTED_ROWS)).select(ROW_KEY))
    for filter_func, expected in [
        (only_rows, LISTED_ROWS),
        (without_rows, UNLISTED_ROWS),
    ]:
        filtered_df = filter_func(docs, keys)
        assert filtered_df.columns == docs.columns
        assert_rows(filtered_df, [(*row, *EXTRA_COLUMNS.values()) for row in expected])


@pytest.mark.parametrize("bound", BROADCAST_THRESHOLDS)
def test_left_join_lookup_matches_int_and_bigint_join_keys(
    spark, limit_broadcasts, bound
):
    limit_broadcasts(BROADCAST_THRESHOLDS[bound])
    rows = LISTED_ROWS + UNLISTED_ROWS
    values_by_id = {n: -n for n in range(0, 700, 7)}
    lookup = snapshot(
        spark.createDataFrame(list(values_by_id.items()), "doc_id int, mark int")
    )
    joined_df = left_join_lookup(corpus(spark, rows), lookup, ["doc_id"])
    assert_rows(
        joined_df, [(doc_id, text, values_by_id.get(doc_id)) for doc_id, text in rows]
    )


def test_bitmap_prefilter_excludes_most_unmatched_documents_from_shuffle(
    spark, limit_broadcasts
):
    limit_broadcasts(BROADCAST_THRESHOLDS["bitmap"])
    docs = spark.range(10_000).toDF("doc_id")
    candidates_df, unmatched_df = sifted(docs, snapshot(docs.filter("doc_id < 200")))
    assert set(range(200)) <= set(collect_values(candidates_df))
    assert unmatched_df.count() > 9_000
