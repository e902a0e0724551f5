import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import joins
from tallyhouse.operators.joins import join_lookup, with_global_aggregates, anti_join
from tallyhouse.operators.snapshots import snapshot
from tests.comparison import assert_rows, get_physical_plan, collect_values


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("unused_keys", [1, 500])
def test_join_lookup_is_null_safe_and_preserves_duplicates(
    spark, any_limits, how, unused_keys
):
    df = spark.createDataFrame([(1,)] * 50 + [(None,), (2,), (3,)], "`a.key` int")
    lookup_data = [(1, "one"), (None, "none"), (2, "two"), (2, "deux")]
    lookup_data += [(100 + i, "unused") for i in range(unused_keys)]
    lookup_df = spark.createDataFrame(lookup_data, "`a.key` long, name string")
    matched = [(1, "one")] * 50 + [(None, "none"), (2, "two"), (2, "deux")]
    unmatched = [(3, None)] if how == "left" else []
    assert_rows(join_lookup(df, lookup_df, ["a.key"], how), matched + unmatched)


def test_join_lookup_broadcasts_by_byte_size_not_row_count(spark):
    df = spark.range(10)
    small_lookup_df = df.selectExpr("id", "'x' AS text")
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(df, small_lookup_df, ["id"])
    )
    large_lookup_df = df.selectExpr("id", "repeat(string(id), 2000000) AS text")
    assert "Broadcast" not in get_physical_plan(
        join_lookup(df, large_lookup_df, ["id"])
    )


def test_skewed_key_is_distributed_across_partitions(spark, tight_limits):
    df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "if(id % 10 < 9, 0, id) AS key"
    )
    joined_df = join_lookup(
        df, spark.range(8000).selectExpr("id AS key", "id AS value"), ["key"]
    )
    partition_sizes = collect_values(
        joined_df.groupBy(F.spark_partition_id()).count().select("count")
    )
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 2200


def test_mildly_skewed_keys_are_distributed_at_high_partition_counts(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(joins, "shuffle_partitions", lambda _: 2000)
    ids_df = spark.range(0, 200_000, numPartitions=8)
    df = ids_df.selectExpr("if(id % 1000 < 450, id % 150, id) AS key")
    joined_df = join_lookup(
        df, spark.range(1000).selectExpr("id AS key", "id AS value"), ["key"]
    )
    key_partitions = joined_df.selectExpr(
        "key", "spark_partition_id() AS task"
    ).toPandas()
    assert len(key_partitions) == 200_000
    assert (
        key_partitions[key_partitions.key < 150].groupby("key").task.nunique().min()
        == 8
    )


def test_with_global_aggregates_avoids_join(spark):
    df = spark.range(3)
    result = with_global_aggregates(
        df, df.where("id > 0"), low=F.min("id"), total=F.sum("id")
    )
    assert_rows(result, [(0, 1, 3), (1, 1, 3), (2, 1, 3)])
    assert "Join" not in get_physical_plan(result)


def test_anti_join_is_null_safe(spark):
    df = spark.createDataFrame([(1,), (None,), (2,)], "key int")
    assert_rows(anti_join(df, df.where("key IS NULL OR key = 1"), ["key"]), [(2,)])


def test_snapshot_materializes_rows_and_collects_metrics(spark):
    result = snapshot(
        spark.range(5).selectExpr("id", "uuid() AS token"), last=F.max("id")
    )
    assert (result.row_count, result.metrics) == (5, {"last": 4})
    assert result.byte_count >= 5 * 36
    assert "Range" not in get_physical_plan(result.rows)
