"""Words and word shingles of many texts at once, as NumPy arrays inside a task.

Texts are UTF-8 bytes. An *alphabet* is a table for ``bytes.translate`` that turns every separator
into a space, and may fold case. Results are flat arrays with ``bounds``: the values of text ``i``
are ``values[bounds[i]:bounds[i + 1]]``.
"""

import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

PRESERVE_CASE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = PRESERVE_CASE_TABLE.lower()
LOWERCASE_NO_PUNCTUATION_TABLE = bytes(
    32 if chr(byte) in string.punctuation else byte for byte in LOWERCASE_TABLE
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ROW_OVERHEAD = 64


class WordOffsets(NamedTuple):
    """Where the words of some texts lie in ``data``, which holds the texts one after another."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def chunk_texts(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield runs of whole texts, each small enough for the processor's cache, with their rows."""
    chunk, size, first = [], 0, 0
    for text in texts.cast(pa.large_binary()):
        if size >= CHUNK_BYTES:
            yield slice(first, first + len(chunk)), chunk
            chunk, size, first = [], 0, first + len(chunk)
        chunk.append(text.as_py() or b"")
        size += len(chunk[-1]) + _ROW_OVERHEAD
    yield slice(first, first + len(chunk)), chunk


def split_words(texts: Sequence[bytes], alphabet: bytes) -> WordOffsets:
    """Find the words of all texts."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(alphabet)
    in_word = np.frombuffer(data, np.uint8) != 32
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    text_starts = lengths_to_bounds([len(text) + 1 for text in texts])
    return WordOffsets(data, starts, ends, np.searchsorted(starts, text_starts))


def hash_words(words: WordOffsets) -> np.ndarray:
    """Hash every word to 64 bits, reading it eight bytes at a time."""
    eight_bytes = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))
    pieces = (words.ends - words.starts + 7) >> 3
    piece_bounds = lengths_to_bounds(pieces)
    word = get_segment_ids(pieces)
    offsets = (words.starts - 8 * piece_bounds[:-1])[word] + np.arange(
        0, 8 * len(word), 8
    )
    remaining = words.ends[word] - offsets
    values = eight_bytes[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return segment_sums(
        mix64(values + remaining.view(np.uint64) * _GOLDEN), piece_bounds
    )


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    runs = hashes[:count].copy()
    for offset in range(1, width):
        runs *= _GOLDEN
        runs += hashes[offset : offset + count]
    return mix64(runs)


def shingles(
    texts: Sequence[bytes], width: int, alphabet: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's runs of ``width`` words, in order. Fewer words than that are one shingle."""
    words = split_words(texts, alphabet)
    word_counts = np.diff(words.bounds)
    padded_bounds = lengths_to_bounds(np.maximum(word_counts, width))
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], word_counts)] = hash_words(words)
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return hash_ngrams(padded, width)[
        concat_ranges(padded_bounds[:-1], counts)
    ], lengths_to_bounds(counts)


def distinct_per_text(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Turn each text's values into a sorted set."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_new = mark_run_starts(values)
    is_new[bounds[bounds < len(values)]] = True
    return values[is_new], lengths_to_bounds(is_new)[bounds]


def make_hash_family(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Draw the odd multipliers and the offsets of ``count`` functions ``a * x + b`` mod 2^64."""
    stream = mix64(
        (np.arange(1, 2 * count + 1, dtype=np.uint64) + np.uint64(seed << 32)) * _GOLDEN
    )
    return stream[:count] | np.uint64(1), stream[count:]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def lengths_to_bounds(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Turn the lengths of consecutive segments into their bounds."""
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(np.asarray(counts, np.int64), out=bounds[1:])
    return bounds


def get_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Give every value the number of its segment."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` over all segments."""
    bounds = lengths_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers of each segment, giving zero for an empty one."""
    totals = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, totals.dtype), totals])[bounds])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Mark each value that differs from the one before it."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return is_new
