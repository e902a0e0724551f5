"""Subdivide hot groups by prefix filtering on rare shingles, without missing any similar pair.

Under a global shingle ordering, two similar sets must share a shingle in their prefixes, or too few
would remain to reach the required overlap (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008). This holds for any ordering. With common shingles sorted last, the
prefix of a heavily edited copy consists of its own edits, so it produces very few candidate pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import apply_text_udf
from tallyhouse.llm.corpus import ROW_KEY, with_join_hint
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.words import lengths_to_bounds, get_segment_ids, concat_ranges
from tallyhouse.operators.snapshots import checkpoint, snapshot

_MAX_COMMON_SHINGLES = 1 << 20


def assign_rare_shingle_buckets(
    texts: DataFrame, sample: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return ``ROW_KEY``, ``n_shingles`` and ``bucket``, such that similar texts share a bucket.

    Shingle frequencies are estimated from ``sample``, which affects bucket sizes but not recall.
    """
    common_shingles, frequencies = _find_common_shingles(sample, minhash)
    threshold_num, threshold_den = minhash.ratio

    def extract_prefixes(batch: list[bytes]) -> pa.Array:
        shingles, bounds = minhash.sets(batch)
        sizes = np.diff(bounds)
        indices = np.searchsorted(common_shingles[:-1], shingles)
        order = np.lexsort(
            [
                shingles,
                frequencies[indices] * (common_shingles[indices] == shingles),
                get_segment_ids(sizes),
            ]
        )
        prefix_lengths = np.minimum(
            sizes * (threshold_den - threshold_num) // threshold_den + 1, sizes
        )
        prefixes = _to_list_array(
            shingles[order[concat_ranges(bounds[:-1], prefix_lengths)]],
            lengths_to_bounds(prefix_lengths),
        )
        return pa.StructArray.from_arrays([sizes, prefixes], ["size", "rarest"])

    prefix_col = apply_text_udf(
        "text", extract_prefixes, "struct<size: bigint, rarest: array<bigint>>"
    )
    entries = checkpoint(texts.select(*ROW_KEY, prefix_col.alias("set"))).selectExpr(
        *ROW_KEY, "set.size AS n_shingles", "posexplode(set.rarest) AS (place, bucket)"
    )

    def build_positional_filter(size_col: str) -> str:
        return f"(n_shingles - place) * {threshold_num + threshold_den} >= (n_shingles + {size_col}) * {threshold_num}"

    bucket_stats = entries.groupBy("bucket").agg(
        F.expr(
            f"min(n_shingles) FILTER (WHERE {build_positional_filter('n_shingles')}) AS smallest"
        ),
        F.count("*").alias("members"),
    )
    eligible_buckets = snapshot(
        bucket_stats.filter("members > 1 AND smallest IS NOT NULL").drop("members")
    )
    candidates = entries.join(with_join_hint(eligible_buckets), "bucket").filter(
        build_positional_filter("smallest")
    )
    return candidates.select(*ROW_KEY, "n_shingles", "bucket")


def _find_common_shingles(
    sample: DataFrame, minhash: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's repeated shingles, sorted, and their counts, each with a trailing 0."""
    shingle_sets = apply_text_udf(
        "text", lambda batch: _to_list_array(*minhash.sets(batch)), "array<bigint>"
    )
    counts = (
        sample.select(F.explode(shingle_sets).alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    most_common = (
        counts.filter("count > 1")
        .orderBy(F.desc("count"))
        .limit(_MAX_COMMON_SHINGLES)
        .toArrow()
    )
    shingles = most_common["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return np.pad(shingles[order], (0, 1)), np.pad(
        most_common["count"].to_numpy()[order], (0, 1)
    )


def _to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds, values.view(np.int64))
