import hashlib

import pytest

from tallyhouse.operators import sampling
from tests.comparison import assert_column_mapping, collect_sorted_rows, collect_values


@pytest.mark.parametrize(
    ("keys", "share", "held"),
    [(1, 0.2, 1), (15, 0.2, 3), (1001, 0.2, 201), (9, 0, 0), (9, 1, 9)],
)
def test_exact_split_rounds_test_set_size_up(spark, keys, share, held):
    split = collect_sorted_rows(
        sampling.exact_split(spark.range(keys).union(spark.range(1)), "id", share, 42)
    )
    assert sorted(row[0] for row in split) == list(range(keys))
    assert [row[1] for row in split].count("test") == held
    assert {row[2:] for row in split} == {(keys - held, held)}


def test_exact_split_depends_on_seed_not_row_order(spark):
    keys_df = spark.range(300)
    split = collect_sorted_rows(sampling.exact_split(keys_df, "id", 0.2, 42))
    assert split == collect_sorted_rows(
        sampling.exact_split(keys_df.repartition(7), "id", 0.2, 42)
    )
    assert split != collect_sorted_rows(sampling.exact_split(keys_df, "id", 0.2, 43))


def test_holdout_is_reproducible_outside_spark(spark):
    def expected_is_test(key):
        return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) < 0.2 * 2**32

    cases = {
        f"sale {number}": expected_is_test(f"sale {number}") for number in range(200)
    }
    assert_column_mapping(
        spark, lambda column: sampling.is_in_test_set(column, 0.2, 42), cases
    )


def test_unseeded_sample_is_materialized_once(spark):
    sample = sampling.sample_rows(spark.range(100_000), 0.01)
    assert 800 < sample.row_count < 1200
    assert len(set(collect_values(sample.rows))) == sample.row_count


def test_sample_per_group_preserves_small_groups_and_is_partition_independent(spark):
    df = spark.range(1003).selectExpr("if(id < 3, NULL, 'large') AS grp", "id")
    sample = collect_sorted_rows(sampling.sample_per_group(df, ["grp"], "id", 10))
    assert [(group, size) for group, _, size in sample] == [("large", 1000)] * 10 + [
        (None, 3)
    ] * 3
    assert sample == collect_sorted_rows(
        sampling.sample_per_group(df.repartition(9), ["grp"], "id", 10)
    )
