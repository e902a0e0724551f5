"""MinHash text signatures and task-local verification of candidate pairs."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.words import (
    LOWERCASE_TABLE,
    lengths_to_bounds,
    distinct_per_text,
    make_hash_family,
    concat_ranges,
    segment_sums,
    shingles,
    chunk_texts,
)

SKETCH_TYPE = "struct<n_shingles: bigint, digest: binary, signature: binary>"
BYTES_PER_MINHASH = 2

_CACHED_VALUES = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and operations for near-duplicate detection.

    Words are split on ASCII whitespace, with A-Z lowercased. Two texts are similar if the Jaccard
    similarity of their sets of ``shingle_words``-word shingles is at least ``threshold``; shingles
    are compared as 64-bit hashes. LSH banding and signature verification are tuned so that the
    false negative probability for a pair exactly at the threshold is at most about ``miss_chance``.
    It falls steeply above the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 256
    miss_chance: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {self.threshold}"
            )
        if (1 - self.threshold) ** self.hashes > self.miss_chance:
            raise ValueError(
                f"{self.hashes} hashes are too few for the threshold {self.threshold}"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and denominator, for exact comparison at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @cached_property
    def band_width(self) -> int:
        """The maximum number of MinHash values per LSH band that satisfies ``miss_chance``."""
        return max(
            width
            for width in range(1, self.hashes + 1)
            if (1 - self.threshold**width) ** (self.hashes // width) <= self.miss_chance
        )

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching MinHash values for a pair to need an exact comparison."""
        match_prob, tail_prob = self.threshold, 0.0
        for matches in range(self.hashes):
            mismatches = self.hashes - matches
            tail_prob += (
                math.comb(self.hashes, matches)
                * match_prob**matches
                * (1 - match_prob) ** mismatches
            )
            if tail_prob > self.miss_chance / 100:
                return matches
        return self.hashes

    def sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and their bounds."""
        return distinct_per_text(*shingles(texts, self.shingle_words, LOWERCASE_TABLE))

    def sketch(self, texts: list[bytes]) -> pa.Array:
        """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
        shingle_hashes, bounds = self.sets(texts)
        digests = [
            xxhash.xxh3_128_digest(shingle_hashes[start:end])
            for start, end in pairwise(bounds)
        ]
        signatures = [row.tobytes() for row in self._signatures(shingle_hashes, bounds)]
        return pa.StructArray.from_arrays(
            [
                np.diff(bounds),
                pa.array(digests, pa.binary()),
                pa.array(signatures, pa.binary()),
            ],
            ["n_shingles", "digest", "signature"],
        )

    def merge_similar(
        self, texts: pa.Array, labels: np.ndarray, sides: np.ndarray
    ) -> np.ndarray:
        """Assign each connected component of similar texts its minimum label.

        Pairs on the same side, and pairs that already share a label, are skipped. The most likely
        matches are checked first, so a near-duplicate cluster needs about one exact check per text.
        """
        signatures, shingle_ids, sizes = self._numbered_sets(texts)
        starts = lengths_to_bounds(sizes)
        labels = labels.copy()
        numerator, denominator = self.ratio
        is_member = np.zeros(len(shingle_ids), bool)
        for row in range(len(sizes) - 1):
            later_rows = slice(row + 1, None)
            is_candidate = (labels[later_rows] != labels[row]) & (
                sides[later_rows] != sides[row]
            )
            candidates = self._verified(
                signatures, row, np.flatnonzero(is_candidate) + row + 1
            )
            row_shingles = shingle_ids[starts[row] : starts[row + 1]]
            batch_size = 4
            is_member[row_shingles] = True
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = batch_size * 8
                is_shared = is_member[
                    shingle_ids[concat_ranges(starts[batch], sizes[batch])]
                ]
                shared_counts = segment_sums(is_shared, lengths_to_bounds(sizes[batch]))
                is_similar = shared_counts * denominator >= numerator * (
                    sizes[row] + sizes[batch] - shared_counts
                )
                if is_similar.any():
                    labels_to_merge = labels[[row, *batch[is_similar]]]
                    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
                    candidates = candidates[labels[candidates] != labels[row]]
            is_member[row_shingles] = False
        return labels

    def _verified(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that share enough MinHash values with the row, best match first."""
        match_counts = (signatures[candidates] == signatures[row]).sum(
            axis=1, dtype=np.int32
        )
        passed = match_counts >= self.least_agreement
        return candidates[passed][np.argsort(-match_counts[passed], kind="stable")]

    def _numbered_sets(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the signatures, the shingle sets as dense zero-based ids, and the set sizes."""
        shingle_sets = [self.sets(chunk) for _, chunk in chunk_texts(texts)]
        signatures = np.concatenate(
            [self._signatures(*chunk) for chunk in shingle_sets]
        )
        _, shingle_ids = np.unique(
            np.concatenate([hashes for hashes, _ in shingle_sets]), return_inverse=True
        )
        return (
            signatures,
            shingle_ids,
            np.concatenate([np.diff(bounds) for _, bounds in shingle_sets]),
        )

    def _signatures(self, shingle_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute MinHashes by multiply-add-shift hashing of 32-bit keys, keeping 16 bits of each."""
        multipliers, offsets = make_hash_family(self.hashes, self.seed)
        keys = shingle_hashes >> np.uint64(32)
        non_empty_rows = np.flatnonzero(np.diff(bounds))
        starts = bounds[non_empty_rows]
        minhashes = np.zeros((self.hashes, len(non_empty_rows)), np.uint64)
        batch_size = max(_CACHED_VALUES // max(len(keys), 1), 1)
        for batch_start in range(0, self.hashes if len(keys) else 0, batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            hashed = multipliers[batch, None] * keys
            hashed += offsets[batch, None]
            np.minimum.reduceat(hashed, starts, axis=1, out=minhashes[batch])
        signatures = np.zeros((len(bounds) - 1, self.hashes), np.uint16)
        signatures[non_empty_rows] = (minhashes.T >> np.uint64(32)).astype(np.uint16)
        return signatures
