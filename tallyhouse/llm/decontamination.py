"""Find benchmark items inside documents by size-partitioned MinHash containment search.

A short item has almost no Jaccard similarity to a long document that contains it, so whole-document
signatures cannot find it. Items are therefore partitioned by size, as in Zhu et al., "LSH Ensemble"
(2016), and each partition is searched with signatures of document segments that are no longer than
its items. For a given hash function, an item's minimum-hash shingle is in the document with
probability equal to the containment, and is then its segment's minimum at least half of the time.
This holds regardless of document length and shingle positions. Every candidate is verified against
all shingles of the document. Items with fewer words than a shingle are indexed separately by word
count, and searched in the same pass using document shingles of that width.

The index is shipped to the tasks, so documents are not shuffled. A benchmark too large for one index
is sharded, with one pass over the documents per shard. Each shard's matches are checkpointed before
the next index is built, so only one index is in memory at a time.

Each row is evaluated independently on its full text, so duplicate rows get the same result and a
null or empty text is clean. Empty input gives empty output. Other columns, regardless of their
names, are omitted from the reports and preserved by the filter.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_batches
from tallyhouse.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    with_join_hint,
    without_rows,
)
from tallyhouse.llm.words import (
    LOWERCASE_NO_PUNCTUATION_TABLE,
    lengths_to_bounds,
    distinct_per_text,
    make_hash_family,
    get_segment_ids,
    concat_ranges,
    mark_run_starts,
    segment_sums,
    shingles,
    split_words,
    chunk_texts,
)
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.snapshots import checkpoint, snapshot

# Partition p contains items with at least 2^p shingles, and is searched with segments of 2^p.
_PARTITIONS = 7
_MAX_SEGMENT_WIDTH = 1 << (_PARTITIONS - 1)
_SLOTS_PER_MINHASH = 32
_MATCH_SCHEMA = (
    "doc_id bigint, variant bigint, item_id bigint, shared bigint, item_shingles bigint"
)


@dataclass(frozen=True)
class ContainmentConfig:
    """Configuration for the containment search.

    A document matches an item if it contains at least the fraction ``threshold`` of the item's
    distinct ``shingle_words``-word shingles, ignoring case and ASCII punctuation. ``miss_chance``
    bounds the false negative probability for an item exactly at the threshold. ``index_bytes`` is
    the approximate maximum index size per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-9
    index_bytes: int = 64 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {self.threshold}"
            )

    @property
    def hashes(self) -> int:
        """The number of hash functions needed to satisfy ``miss_chance``."""
        return math.ceil(math.log(self.miss_chance) / math.log(1 - self.threshold / 2))

    def shingles(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hash the shingles of each text, in order."""
        return shingles(
            _casefold_texts(texts), self.shingle_words, LOWERCASE_NO_PUNCTUATION_TABLE
        )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) it contains.

    The columns are the document's ``ROW_KEY``, ``item_id``, ``shared``, ``item_shingles`` and
    ``containment``. An item with no words never matches, and one shorter than a shingle matches
    every document that contains its words consecutively. Items are deduplicated. Null ids are
    reported as null.
    """
    items = snapshot(benchmark.selectExpr("bigint(item_id)", "string(text)").distinct())
    index_bytes = 4 * items.byte_count + items.row_count * config.hashes * (
        16 + _SLOTS_PER_MINHASH
    )
    num_shards = max(math.ceil(index_bytes / config.index_bytes), 1)

    def search_shard(shard: int) -> DataFrame:
        shard_items = items.rows.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
        )
        search_batches = partial(
            _search_indexes, indexes=_build_indexes(shard_items.toArrow(), config)
        )
        return checkpoint(
            map_batches(select_keyed_texts(docs), search_batches, _MATCH_SCHEMA)
        )

    matches = reduce(DataFrame.union, map(search_shard, range(num_shards)))
    return matches.withColumn("containment", F.col("shared") / F.col("item_shingles"))


def score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``item_id`` and ``containment`` per row.

    The last two describe the best match from ``find_benchmark_matches``, with ties broken by the
    smallest item id. For a clean document they are null and 0.
    """
    matches = find_benchmark_matches(docs, benchmark, config).distinct()
    match_stats = matches.groupBy(ROW_KEY).agg(
        F.count("*").alias("n_items"),
        F.expr("min(struct(-containment, item_id)).item_id AS item_id"),
        F.max("containment").alias("containment"),
    )
    doc_keys = select_keyed_texts(docs).select(ROW_KEY)
    return join_on(
        doc_keys, with_join_hint(snapshot(match_stats)), ROW_KEY, "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(containment, 0) AS containment",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Remove documents that contain a benchmark item. An empty benchmark removes nothing."""
    contaminated_keys = (
        find_benchmark_matches(docs, benchmark, config).select(ROW_KEY).distinct()
    )
    return without_rows(docs, snapshot(contaminated_keys))


class _BenchmarkIndex:
    """Index of MinHash values and full shingle sets. Every item must have at least one word."""

    def __init__(self, items: pa.Table, config: ContainmentConfig) -> None:
        shingle_sets = [
            distinct_per_text(*config.shingles(chunk))
            for _, chunk in chunk_texts(items["text"])
        ]
        self.item_ids = items["item_id"].combine_chunks()
        self.sets = np.concatenate(
            [shingle_hashes for shingle_hashes, _ in shingle_sets]
        )
        self.sizes = np.concatenate([np.diff(bounds) for _, bounds in shingle_sets])
        self.starts = lengths_to_bounds(self.sizes)[:-1]
        # A single shingle is the minimum under every hash function, so one function is enough.
        num_hashes = config.hashes if (self.sizes > 1).any() else 1
        self.method = config
        self.functions = list(zip(*make_hash_family(num_hashes, config.seed)))

        partitions = np.minimum(np.log2(self.sizes), _PARTITIONS - 1).astype(np.uint64)
        self.partitions = set(partitions.tolist())
        # Keys are MinHash value plus partition, so a segment only matches its own size partition.
        minhashes = [
            np.minimum.reduceat(a * self.sets + b, self.starts)
            for a, b in self.functions
        ]
        keys = (np.array(minhashes) + partitions).ravel()
        order = np.argsort(keys)
        self.keys, self.key_items = keys[order], order % max(len(self.sizes), 1)
        self.slots = np.zeros(
            1 << (len(keys) * _SLOTS_PER_MINHASH // 2).bit_length(), bool
        )
        self.slots[self._slot(keys)] = True

    def search(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Search a batch of documents and yield batches of verified matches."""
        for row_slice, texts in chunk_texts(batch["text"]):
            shingle_hashes, bounds = self.method.shingles(texts)
            matches = [
                self._verified(
                    row_slice.start + i,
                    shingle_hashes[bounds[i] : bounds[i + 1]],
                    candidates,
                )
                for i, candidates in self._candidates(shingle_hashes, bounds)
            ]
            if matches:
                row_indices, item_indices, shared_counts = np.concatenate(
                    matches, axis=1
                )
                yield pa.record_batch(
                    {
                        **{name: batch[name].take(row_indices) for name in ROW_KEY},
                        "item_id": self.item_ids.take(item_indices),
                        "shared": shared_counts,
                        "item_shingles": self.sizes[item_indices],
                    }
                )

    def _candidates(
        self, shingle_hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text's index with the items that share a MinHash with one of its segments."""
        text_indices, keys = self._likely_keys(shingle_hashes, bounds)
        is_indexed = (
            self.keys.take(np.searchsorted(self.keys, keys), mode="clip") == keys
        )
        order = np.flatnonzero(is_indexed)[np.argsort(text_indices[is_indexed])]
        run_starts = np.flatnonzero(mark_run_starts(text_indices[order]))
        for text_index, text_keys in zip(
            text_indices[order][run_starts], np.split(keys[order], run_starts[1:])
        ):
            text_keys = np.unique(text_keys)
            starts, ends = (
                np.searchsorted(self.keys, text_keys, side)
                for side in ("left", "right")
            )
            yield text_index, np.unique(
                self.key_items[concat_ranges(starts, ends - starts)]
            )

    def _likely_keys(
        self, shingle_hashes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and segment MinHash keys that pass the bitmap prefilter.

        Each grid column is one maximum-width segment, padded with its text's last shingle.
        Taking the minimum of each pair of rows gives the MinHashes of segments twice as long.
        """
        segment_counts = -(-np.diff(bounds) // _MAX_SEGMENT_WIDTH)
        text_indices = get_segment_ids(segment_counts)
        starts = bounds[text_indices] + _MAX_SEGMENT_WIDTH * concat_ranges(
            0, segment_counts
        )
        positions = starts + np.arange(_MAX_SEGMENT_WIDTH)[:, None]
        grid = shingle_hashes[np.minimum(positions, bounds[text_indices + 1] - 1)]
        candidate_texts, candidate_keys = [], []
        for multiplier, offset in self.functions:
            minhashes = multiplier * grid
            minhashes += offset
            for partition in range(max(self.partitions) + 1):
                if partition:
                    minhashes = np.minimum(minhashes[::2], minhashes[1::2])
                if partition in self.partitions:
                    keys = minhashes.ravel() + np.uint64(partition)
                    hits = np.flatnonzero(self.slots.take(self._slot(keys)))
                    candidate_texts.append(
                        text_indices[hits % max(len(text_indices), 1)]
                    )
                    candidate_keys.append(keys[hits])
        return np.concatenate(candidate_texts), np.concatenate(candidate_keys)

    def _verified(
        self, row_index: int, doc_shingles: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return row index, item index and shared shingle count for items meeting the threshold."""
        doc_shingles = np.sort(doc_shingles)
        sizes = self.sizes[candidates]
        item_shingles = self.sets[concat_ranges(self.starts[candidates], sizes)]
        is_present = (
            doc_shingles.take(np.searchsorted(doc_shingles, item_shingles), mode="clip")
            == item_shingles
        )
        shared_counts = segment_sums(is_present, lengths_to_bounds(sizes))
        matches = np.array(
            [np.full(len(candidates), row_index), candidates, shared_counts]
        )
        return matches[:, shared_counts / sizes >= self.method.threshold]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self.slots) - 1)


def _build_indexes(items: pa.Table, config: ContainmentConfig) -> list[_BenchmarkIndex]:
    """Build one index per shingle width, capped at each item's word count. Skip wordless items."""
    tokenized = (
        split_words(_casefold_texts(texts), LOWERCASE_NO_PUNCTUATION_TABLE)
        for _, texts in chunk_texts(items["text"])
    )
    word_counts = np.concatenate([np.diff(chunk.bounds) for chunk in tokenized])
    widths = np.minimum(word_counts, config.shingle_words)
    return [
        _BenchmarkIndex(
            items.filter(widths == width), replace(config, shingle_words=width)
        )
        for width in np.unique(widths[widths > 0]).tolist()
    ]


def _search_indexes(
    batches: Iterator[pa.RecordBatch], indexes: list[_BenchmarkIndex]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index in indexes:
            yield from index.search(batch)


def _casefold_texts(texts: Sequence[bytes]) -> list[bytes]:
    return [text.decode(errors="replace").casefold().encode() for text in texts]
