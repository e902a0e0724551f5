import random
from collections import Counter

from pyspark.sql import functions as F

from tallyhouse.operators.ranking import (
    add_global_row_number,
    add_group_row_number,
    add_group_row_number_from_position,
    running_total,
    get_top_n_distinct,
)
from tallyhouse.operators.snapshots import snapshot
from tests.comparison import assert_rows, collect_values


def generate_skewed_rows(num_rows=400):
    rng = random.Random(1)
    groups = ["hot", "hot", "hot", "a", "b", None]
    return [
        (rng.choice(groups), key, rng.choice([None, -3, 5, 5, key]))
        for key in range(num_rows)
    ]


def test_global_and_group_row_numbers_are_consecutive(spark, any_limits):
    data = generate_skewed_rows()
    df = spark.createDataFrame(data, "grp string, key int, value int")
    ranked_df = add_global_row_number(
        df, [F.desc_nulls_last("value"), "key"], "overall"
    )

    expected, group_counts = [], Counter()
    sorted_rows = sorted(data, key=lambda row: (row[2] is None, -(row[2] or 0), row[1]))
    for position, row in enumerate(sorted_rows, start=1):
        group_counts[row[0]] += 1
        expected.append((*row, position, group_counts[row[0]]))
    assert_rows(
        add_group_row_number_from_position(ranked_df, "overall", ["grp"], "within"),
        expected,
    )
    assert_rows(
        add_group_row_number(
            ranked_df, ["overall"], ["grp"], "within", largest_group=400
        ),
        expected,
    )


def test_global_row_number_handles_empty_partitions(spark, tight_limits):
    assert_rows(
        add_global_row_number(spark.range(2), [F.desc("id")], "place"), [(1, 1), (0, 2)]
    )
    assert_rows(add_global_row_number(spark.range(0), ["id"], "place"), [])


def test_running_total_matches_python_reference(spark, any_limits):
    data = [(group, key, value or 0) for group, key, value in generate_skewed_rows()]
    df = spark.createDataFrame(data[::-1], "grp string, key int, value int")

    cumulative_sums, totals = [], Counter()
    for group, _, value in data:
        totals[group] += value
        cumulative_sums.append(totals[group])
    expected = [
        (*row, total, totals[row[0]]) for row, total in zip(data, cumulative_sums)
    ]
    assert_rows(running_total(snapshot(df), "value", ["key"], ["grp"]), expected)


def test_running_total_distributes_large_group_across_partitions(spark, tight_limits):
    totals_df = running_total(snapshot(spark.range(4000)), F.lit(1), ["id"])
    counts_df = (
        totals_df.filter("running_total = id + 1")
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = collect_values(counts_df.select("count"))
    assert sum(partition_sizes) == 4000
    assert len(partition_sizes) > 1


def test_get_top_n_distinct_deduplicates_and_breaks_ties(spark):
    data = [("a", 9)] * 5 + [("c", 7), ("b", 7), ("d", 7), ("e", 1), ("f", None)]
    df = spark.createDataFrame(data, "id string, price int")
    assert_rows(
        get_top_n_distinct(df, "price", ["id"], 3),
        [(1, "a", 9), (2, "b", 7), (3, "c", 7)],
    )
    assert get_top_n_distinct(df, "price", ["id"], 100).count() == 5
