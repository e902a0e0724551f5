"""Cut texts into super-k-mers, and find the repeated windows of one bucket, inside a task.

A *window* is a run of ``k`` words, and its *minimiser* is the least hash of a shorter run in it.
Consecutive windows mostly share their minimiser, so they are cut out as one *piece*. Equal windows
have equal minimisers, and thus meet when pieces are sent to the bucket of their minimiser.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tallyhouse.llm.packing import assign_buckets, pack, runs, unpack
from tallyhouse.llm.words import (
    PRESERVE_CASE_TABLE,
    lengths_to_bounds,
    hash_ngrams,
    hash_words,
    get_segment_ids,
    concat_ranges,
    mark_run_starts,
    split_words,
    chunk_texts,
)

PACKET_SCHEMA = "bucket bigint, places binary, texts binary"
REPEAT_SCHEMA = "doc_id bigint, variant bigint, start int, end int"
LOAD_SCHEMA = "minimiser bigint, bytes bigint"

_DOC_ID, _VARIANT, _START, _WINDOWS, _BUCKET = range(5)
_FLUSH_BYTES = 24 << 20


class Pieces(NamedTuple):
    """Texts with a column of ``places`` each: document, variant, first word, windows and bucket.

    A piece without text is already known to repeat an earlier one.
    """

    places: np.ndarray
    texts: pa.Array

    @staticmethod
    def joined(parts: Sequence["Pieces"]) -> "Pieces":
        """Put several sets of pieces together."""
        places, texts = zip(*parts)
        return Pieces(np.concatenate(places, axis=1), pa.concat_arrays(texts))

    def take(self, rows: np.ndarray) -> "Pieces":
        """Pick pieces by number."""
        return Pieces(self.places[:, rows], self.texts.take(rows))

    def lengths(self) -> np.ndarray:
        """Return the bytes of each text."""
        return pc.binary_length(self.texts).to_numpy()

    def first_and_later(self) -> tuple[np.ndarray, np.ndarray]:
        """Sort by exact text and place. Return each text's first piece, and the later ones."""
        codes = self.texts.dictionary_encode().indices.to_numpy()
        order = np.lexsort([*self.places[[_START, _VARIANT, _DOC_ID]], codes])
        places = self.places[:_WINDOWS, order]
        is_first = mark_run_starts(codes[order])
        is_later = (places != places[:, is_first][:, np.cumsum(is_first) - 1]).any(
            axis=0
        )
        is_known = self.lengths()[order] == 0
        return order[is_first & ~is_known], order[is_later | is_known]


@dataclass(frozen=True)
class Partitioner:
    """Sends windows to buckets. A window with a ``hot`` minimiser goes by its own hash instead."""

    window_words: int
    minimiser_words: int
    buckets: int = 1
    hot: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    def loads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turn documents into the minimiser and the size of each piece."""
        for routes, pieces in self._cut_batches(batches):
            yield pa.record_batch(
                {"minimiser": routes.view(np.int64), "bytes": pieces.lengths()}
            )

    def packets(
        self, batches: Iterator[pa.RecordBatch], turn: int = 0, passes: int = 1
    ) -> Iterator[pa.RecordBatch]:
        """Turn documents into packets of pieces, one per bucket for every few megabytes.

        The buckets are dealt out over ``passes``, and only those of this ``turn`` are filled.
        """
        held, size = [], 0
        for _, cut in self._cut_batches(batches):
            pieces = cut.take(np.flatnonzero(cut.places[_BUCKET] % passes == turn))
            if not len(pieces.texts):
                continue
            held.append(pieces)
            size += pieces.texts.nbytes + pieces.places.nbytes
            if size >= _FLUSH_BYTES:
                held, size, full = [], 0, Pieces.joined(held)
                yield _pack_pieces(full)
        if held:
            yield _pack_pieces(Pieces.joined(held))

    def repeats(self, packets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turn the packets of one bucket into the spans of words that repeat an earlier window."""
        held = []
        for batch in packets:
            pieces = Pieces.joined([*held, _unpack_pieces(batch)])
            first, later = pieces.first_and_later()
            held = [pieces.take(first)]
            yield self._spans(pieces.places[:, later])
        windows = self._colliding_windows(*held)
        yield self._spans(windows.places[:, windows.first_and_later()[1]])

    def _cut_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, Pieces]]:
        for batch in batches:
            keys = np.array([batch["doc_id"].to_numpy(), batch["variant"].to_numpy()])
            for rows, texts in chunk_texts(batch["text"]):
                routes, pieces = self._cut(keys[:, rows], texts)
                if len(routes):
                    yield routes, pieces

    def _cut(self, keys: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, Pieces]:
        words = split_words(
            [b" ".join(text.split()) for text in texts], PRESERVE_CASE_TABLE
        )
        counts = np.maximum(np.diff(words.bounds) - self.window_words + 1, 0)
        windows = concat_ranges(words.bounds[:-1], counts)
        text_of = get_segment_ids(counts)
        routes = self._routes(hash_words(words), windows)

        heads = np.flatnonzero(mark_run_starts(routes) | mark_run_starts(text_of))
        first = windows[heads]
        text_of = text_of[heads]
        routes = routes[heads]
        sizes = np.diff(heads, append=len(windows))
        starts = first - words.bounds[text_of]
        places = np.array(
            [*keys[:, text_of], starts, sizes, assign_buckets(routes, self.buckets)]
        )
        ends = words.ends[first + sizes + self.window_words - 2]
        return routes, Pieces(
            places, _extract_byte_ranges(words.data, words.starts[first], ends)
        )

    def _routes(self, hashes: np.ndarray, windows: np.ndarray) -> np.ndarray:
        least = hash_ngrams(hashes, self.minimiser_words)
        covered = 1
        while (
            shift := min(
                covered, self.window_words - self.minimiser_words + 1 - covered
            )
        ) > 0:
            least = np.minimum(least[:-shift], least[shift:])
            covered = covered + shift
        routes = least[windows]
        if len(self.hot):
            is_hot = (
                self.hot.take(np.searchsorted(self.hot, routes), mode="clip") == routes
            )
            routes[is_hot] = hash_ngrams(hashes, self.window_words)[windows[is_hot]]
        return routes

    def _colliding_windows(self, pieces: Pieces) -> Pieces:
        """Sort all windows by hash, and cut out those that share one to compare them in full."""
        data = bytearray()
        hashes = []
        starts = []
        ends = []
        for rows, texts in chunk_texts(pieces.texts):
            words = split_words(texts, PRESERVE_CASE_TABLE)
            windows = concat_ranges(words.bounds[:-1], pieces.places[_WINDOWS, rows])
            hashes.append(hash_ngrams(hash_words(words), self.window_words)[windows])
            starts.append(len(data) + words.starts[windows])
            ends.append(len(data) + words.ends[windows + self.window_words - 1])
            data += words.data
        hashes, starts, ends = map(np.concatenate, (hashes, starts, ends))
        order = np.argsort(hashes)
        is_new = mark_run_starts(hashes[order])
        colliding = order[~(is_new & np.roll(is_new, -1))]

        counts = pieces.places[_WINDOWS]
        piece = get_segment_ids(counts)[colliding]
        places = pieces.places[:, piece]
        places[_START] += colliding - lengths_to_bounds(counts)[piece]
        places[_WINDOWS] = 1
        return Pieces(
            places, _extract_byte_ranges(data, starts[colliding], ends[colliding])
        )

    def _spans(self, places: np.ndarray) -> pa.RecordBatch:
        ends = places[_START] + places[_WINDOWS] + self.window_words - 1
        return pa.record_batch(
            {
                "doc_id": places[_DOC_ID],
                "variant": places[_VARIANT],
                "start": places[_START].astype(np.int32),
                "end": ends.astype(np.int32),
            }
        )


def _extract_byte_ranges(
    data: bytes | bytearray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    parts = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return pa.array(parts, pa.large_binary())


def _pack_pieces(pieces: Pieces) -> pa.RecordBatch:
    """Pack pieces by bucket. Of equal pieces only the first takes its text along."""
    first, later = pieces.first_and_later()
    rows = np.concatenate([first, later])
    lengths = pieces.lengths()[rows] * (np.arange(len(rows)) < len(first))
    order = np.lexsort([rows, pieces.places[_BUCKET, rows]])
    rows, lengths = rows[order], lengths[order]
    places = pieces.places[:, rows]
    offsets = lengths_to_bounds(lengths)
    data = memoryview(pieces.texts.take(rows[lengths > 0]).buffers()[2])
    packets = [
        {
            "bucket": bucket,
            "places": pack([*places[:_BUCKET, own], lengths[own]]),
            "texts": zstandard.compress(
                data[offsets[own.start] : offsets[own.stop]], 1
            ),
        }
        for bucket, own in runs(places[_BUCKET])
    ]
    return pa.RecordBatch.from_pylist(packets)


def _unpack_pieces(packets: pa.RecordBatch) -> Pieces:
    columns = [unpack(packed, _BUCKET + 1) for packed in packets["places"].to_pylist()]
    *places, lengths = np.concatenate(columns, axis=1)
    data = b"".join(map(zstandard.decompress, packets["texts"].to_pylist()))
    buffers = [None, pa.py_buffer(lengths_to_bounds(lengths)), pa.py_buffer(data)]
    return Pieces(
        np.array(places),
        pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
    )
