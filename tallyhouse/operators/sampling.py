"""Random samples and train/test splits.

Splits and per-group samples are based on a seeded hash of a key, so they do not depend on the
order or partitioning of the input.
"""

import logging
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.snapshots import Snapshot, snapshot

log = logging.getLogger(__name__)


def sample_rows(df: DataFrame, fraction: float, seed: int | None = None) -> Snapshot:
    """Sample rows with probability ``fraction``, checkpointing so the sample is drawn only once."""
    sample = snapshot(
        df.sample(withReplacement=False, fraction=float(fraction), seed=seed)
    )
    log.info("The sample has %d rows", sample.row_count)
    return sample


def compare_sample_counts(
    df: DataFrame, by: Sequence[str], one_in_n: int, seed: int | None = None
) -> DataFrame:
    """Compare each group's ``true_count`` with its estimate from a sample, in a single pass."""
    counts_df = (
        df.withColumn("_sampled", F.rand(seed) < 1 / one_in_n)
        .groupBy(columns(by))
        .agg(
            F.count("*").alias("true_count"),
            F.count_if("_sampled").alias("sample_count"),
        )
    )
    return counts_df.withColumn("estimated_count", F.col("sample_count") * one_in_n)


def sample_per_group(
    df: DataFrame, by: Sequence[str], key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows uniformly from each group and add its row count as ``group_size``.

    Selects the rows with the lowest hashes of ``key``, which must be unique. A histogram of the
    hashes in power-of-two buckets gives a cutoff for each large group, so only about ``size`` to
    ``2 * size`` of its rows are sorted.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(column(key), F.lit(seed)), 1)
    bucketed_df = df.withColumn("_power", F.ceil(F.log2(key_hash + 1.0)))
    group_window = Window.partitionBy(columns(by))
    cutoffs_df = (
        bucketed_df.groupBy(*columns(by), "_power")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_so_far", F.sum("_rows").over(group_window.orderBy("_power")))
        .filter(F.col("_so_far") >= size)
        .groupBy(columns(by))
        .agg(F.min("_power").alias("_cut"), F.max("_so_far").alias("group_size"))
    )
    return (
        join_lookup(bucketed_df, cutoffs_df, by)
        .filter("_cut IS NULL OR _power <= _cut")
        .withColumn(
            "group_size", F.coalesce("group_size", F.count("*").over(group_window))
        )
        .withColumn(
            "_place", F.row_number().over(group_window.orderBy(key_hash, column(key)))
        )
        .filter(F.col("_place") <= size)
        .select(*columns(df.columns), "group_size")
    )


def is_in_test_set(key: str, test_fraction: float, seed: int) -> Column:
    """Flag about ``test_fraction`` of the keys as test data. The split is stable as data grows.

    Uses the first eight hex digits of the MD5 of ``<seed>:<key>``, so any tool can reproduce it.
    """
    if not 0 <= test_fraction < 1:
        raise ValueError(
            f"The test share must lie from 0 to below 1, unlike {test_fraction}"
        )
    digest = F.md5(F.concat_ws("", F.lit(f"{seed}:"), column(key).cast("string")))
    return digest < f"{math.ceil(test_fraction * 2**32):08x}"


def exact_split(df: DataFrame, key: str, test_fraction: float, seed: int) -> DataFrame:
    """Assign exactly ``test_fraction`` of the distinct keys, rounded up, to the test set.

    Returns one row per key with its ``subset_name`` and the sizes ``train_rows`` and ``test_rows``.
    """
    keys = snapshot(df.select(column(key)).distinct())
    test_count = math.ceil(Fraction(str(test_fraction)) * keys.row_count)
    is_test = _is_in_lowest_n(
        keys, key, F.xxhash64(column(key), F.lit(seed)), test_count
    )
    return keys.rows.select(
        column(key),
        F.when(is_test, "test").otherwise("train").alias("subset_name"),
        F.lit(keys.row_count - test_count).cast("bigint").alias("train_rows"),
        F.lit(test_count).cast("bigint").alias("test_rows"),
    )


def _is_in_lowest_n(keys: Snapshot, key: str, key_hash: Column, n: int) -> Column:
    """Build a predicate matching the ``n`` keys with the lowest hashes, without a global sort.

    Hashes are uniform, so their leading bits split k keys into about sqrt(k) buckets of sqrt(k).
    Bucket counts identify the bucket containing the cutoff, and only that bucket is sorted.
    """
    if n == 0:
        return F.lit(False)
    bucket = F.shiftright(key_hash, 64 - min(keys.row_count.bit_length() // 2 + 1, 20))
    remaining = n
    for cutoff_bucket, bucket_size in sorted(
        keys.rows.groupBy(bucket).count().collect()
    ):
        if remaining <= bucket_size:
            break
        remaining -= bucket_size
    sort_key = F.struct(key_hash.alias("draw"), column(key).alias("key"))
    bucket_df = keys.rows.filter(bucket == cutoff_bucket).select(
        sort_key.alias("ticket")
    )
    return (
        sort_key
        <= bucket_df.orderBy("ticket").limit(remaining).agg(F.max("ticket")).scalar()
    )
