"""Pack integer columns into one compressed value to reduce shuffle row count and size."""

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

from tallyhouse.llm.words import mix64, mark_run_starts


def pack(columns: Sequence[np.ndarray] | np.ndarray) -> bytes:
    """Compress equal-length columns, grouping bytes by significance for better compression."""
    values = np.ascontiguousarray(columns, "<i8")
    byte_planes = values.view(np.uint8).reshape(*values.shape, 8).transpose(0, 2, 1)
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes, column_count: int) -> np.ndarray:
    """Decompress the output of ``pack`` into an array with one row per original column."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        column_count, 8, -1
    )
    return np.ascontiguousarray(byte_planes.transpose(0, 2, 1)).view("<i8")[:, :, 0]


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Hash 64-bit keys uniformly into buckets."""
    return (mix64(keys.view(np.uint64)) % np.uint64(buckets)).view(np.int64)


def runs(sorted_buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each bucket id with the slice covering its rows."""
    starts = np.flatnonzero(mark_run_starts(sorted_buckets)).tolist()
    for start, end in zip(starts, [*starts[1:], len(sorted_buckets)]):
        yield int(sorted_buckets[start]), slice(start, end)
