"""Count and score word bigrams inside a task.

A *pack* holds the token ids of many documents, each followed by ``END``. That token is also the
context of the next document's first word, so the bigrams of a pack are its adjacent tokens.

Ids refer to the pack's own sorted list of word hashes. Between packs, words and bigrams go by their
64-bit hashes, the *keys*. A bucket is a range of keys, so sorted keys are in the order of buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.packing import pack, runs, unpack
from tallyhouse.llm.words import (
    LOWERCASE_NO_PUNCTUATION_TABLE,
    hash_ngrams,
    hash_words,
    get_segment_ids,
    split_words,
    chunk_texts,
)

PACK_SCHEMA = (
    "doc_ids array<bigint>, is_target array<boolean>, tokens binary, words binary,"
    " in_target bigint, in_all bigint"
)
VOCABULARY_SCHEMA = "words bigint, in_target bigint, in_all bigint"
COUNTS_SCHEMA = "pack bigint, bucket bigint, counts binary"
LOSS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)

END, UNKNOWN, FIRST_WORD = range(3)

# Words that the target has only once stand for those that it lacks, and give UNKNOWN its counts.
_MIN_WORD_COUNT = 2


class _DocumentChunk(NamedTuple):
    """Consecutive documents, with the hashes of all their words."""

    doc_ids: pa.Array
    is_target: np.ndarray
    lengths: np.ndarray
    words: np.ndarray


def make_packs(
    batches: Iterator[pa.RecordBatch], pack_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Turn documents into packs, each with its number of words in the target and in all."""
    for stretch in _chunk_documents(batches, pack_tokens):
        words, ids = np.unique(stretch.words, return_inverse=True)
        whole = [0, len(stretch.lengths)]
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(whole, stretch.doc_ids),
                "is_target": pa.ListArray.from_arrays(
                    whole, pa.array(stretch.is_target)
                ),
                "tokens": [
                    pack([np.insert(ids + FIRST_WORD, np.cumsum(stretch.lengths), END)])
                ],
                "words": [pack([np.diff(words, prepend=0)])],
                "in_target": [stretch.lengths[stretch.is_target].sum()],
                "in_all": [len(ids)],
            }
        )


def word_requests(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Send each pack's distinct words, with their counts, to their buckets."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        tokens, doc, is_target = _decode_pack(row)
        counts = np.array(
            [np.bincount(tokens, is_target[doc]), np.bincount(tokens)], np.int64
        )
        yield from _build_requests(
            row["pack"], _words(row), counts[:, FIRST_WORD:], buckets
        ).to_batches()


def build_bigram_requests(
    packs: pa.Table, word_answers: pa.Table, buckets: int
) -> pa.Table:
    """Send one pack's distinct bigrams, with their counts, to their buckets."""
    (row,) = packs.to_pylist()
    tokens, doc, is_target = _decode_pack(row)
    tokens = _replace_oov_tokens(tokens, _merge_responses(word_answers))
    bigrams, _, counts = _sum_by_key(
        _compute_bigram_keys(tokens, _words(row)), is_target[doc], None
    )
    return _build_requests(row["pack"], bigrams, counts, buckets)


def vocabulary_size(requests: pa.Table) -> pa.Table:
    """Count the vocabulary's words in one bucket, and their uses in the target and in all."""
    _, _, totals = _aggregate_requests(requests)
    in_target, in_all = totals[:, totals[0] >= _MIN_WORD_COUNT]
    return pa.table(
        {
            "words": [len(in_all)],
            "in_target": [in_target.sum()],
            "in_all": [in_all.sum()],
        }
    )


def total_counts(requests: pa.Table) -> pa.Table:
    """Add up one bucket's counts, and answer each pack with the totals of its keys."""
    _, shares, totals = _aggregate_requests(requests)
    return _build_responses(requests, shares, totals)


def merged_request(requests: pa.Table) -> pa.Table:
    """Turn the requests that one ``relay`` holds for a bucket into a single request of its own."""
    keys, _, totals = _aggregate_requests(requests)
    return pa.table(
        {
            "pack": requests["relay"][:1],
            "bucket": requests["bucket"][:1],
            "counts": [pack([np.diff(keys, prepend=0), *totals])],
        }
    )


def relayed_counts(requests: pa.Table, answer: pa.Table) -> pa.Table:
    """Split the answer to a merged request among the packs that asked."""
    _, shares, _ = _aggregate_requests(requests)
    return _build_responses(requests, shares, unpack(answer["counts"][0].as_py(), 2))


@dataclass(frozen=True)
class BigramModels:
    """What all packs share of the two models.

    ``kinds`` is the number of distinct tokens. For the target and then for all documents, ``sizes``
    has the number of tokens, and ``mark_counts`` the uses of ``END`` and ``UNKNOWN``.
    """

    kinds: int
    sizes: np.ndarray
    mark_counts: np.ndarray
    smoothing: float

    def losses(self, packs: pa.Table, answers: pa.Table) -> pa.Table:
        """Give each document of one pack its bits per token under both models.

        ``answers`` has the totals of the pack's words, of ``width`` 1, and of its bigrams, of 2.
        """
        (row,) = packs.to_pylist()
        tokens, doc, is_target = _decode_pack(row)
        widths = answers["width"].to_numpy()
        word_totals, totals = (
            _merge_responses(answers.filter(widths == width)) for width in (1, 2)
        )
        tokens = _replace_oov_tokens(tokens, word_totals)
        token_counts = np.concatenate([self.mark_counts, word_totals], axis=1)
        _, which = np.unique(
            _compute_bigram_keys(tokens, _words(row)), return_inverse=True
        )
        lengths = np.bincount(doc)
        own_pairs = _count_in_document(which, doc)
        own_tokens = _count_in_document(tokens, doc)
        sizes, kinds = self.sizes, self.kinds

        def loss(model: int, is_counted: np.ndarray) -> np.ndarray:
            scale = sizes[0] / max(sizes[model], 1)
            is_own = is_counted[doc]
            uses = scale * (token_counts[model][tokens] - own_tokens * is_own)
            chance = (uses + 1) / (
                scale * (sizes[model] - lengths * is_counted) + kinds
            )[doc]
            chance *= self.smoothing
            chance += scale * (totals[model][which] - own_pairs * is_own)
            contexts = np.roll(uses, 1)
            contexts[np.roll(tokens, 1) == END] = uses[tokens == END]
            return (
                np.bincount(doc, np.log2((contexts + self.smoothing) / chance))
                / lengths
            )

        return pa.table(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "n_tokens": lengths,
                "target_loss": loss(0, is_target),
                "background_loss": loss(1, np.ones_like(is_target)),
            }
        )


def _chunk_documents(
    batches: Iterator[pa.RecordBatch], pack_tokens: int
) -> Iterator[_DocumentChunk]:
    def joined(parts: list[_DocumentChunk]) -> _DocumentChunk:
        doc_ids, *others = zip(*parts)
        return _DocumentChunk(pa.concat_arrays(doc_ids), *map(np.concatenate, others))

    held, size = [], 0
    for batch in batches:
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        for rows, texts in chunk_texts(batch["text"]):
            words = split_words(texts, LOWERCASE_NO_PUNCTUATION_TABLE)
            lengths = np.diff(words.bounds)
            hashes = hash_words(words).view(np.int64)
            held.append(
                _DocumentChunk(batch["doc_id"][rows], is_target[rows], lengths, hashes)
            )
            size += len(hashes) + len(lengths)
            if size >= pack_tokens:
                yield joined(held)
                held, size = [], 0
    if size:
        yield joined(held)


def _build_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, buckets: int
) -> pa.Table:
    """Cut sorted keys and their counts into one request per bucket."""
    shares = dict(runs((((keys >> 32) + (1 << 31)) * buckets) >> 32))
    packed = [
        pack([np.diff(keys[own], prepend=0), *counts[:, own]])
        for own in shares.values()
    ]
    return pa.table(
        {
            "pack": pa.array([sender] * len(shares), pa.int64()),
            "bucket": pa.array(list(shares), pa.int64()),
            "counts": pa.array(packed, pa.binary()),
        }
    )


def _aggregate_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the distinct keys, those of each request by number, and their summed counts."""
    parts = [unpack(packed, 3) for packed in requests["counts"].to_pylist()]
    asked = np.concatenate([np.cumsum(part[0]) for part in parts])
    keys, which, totals = _sum_by_key(
        asked, *np.concatenate([part[1:] for part in parts], axis=1)
    )
    return (
        keys,
        np.split(which, np.cumsum([part.shape[1] for part in parts])[:-1]),
        totals,
    )


def _build_responses(
    requests: pa.Table, shares: list[np.ndarray], totals: np.ndarray
) -> pa.Table:
    answers = pa.array([pack(totals[:, share]) for share in shares], pa.binary())
    return requests.select(["pack", "bucket"]).append_column("counts", answers)


def _merge_responses(answers: pa.Table) -> np.ndarray:
    """Join the answers to one pack into both totals of its sorted keys, if it has any."""
    if not len(answers):
        return np.zeros((2, 0), np.int64)
    parts = [
        unpack(packed, 2) for packed in answers.sort_by("bucket")["counts"].to_pylist()
    ]
    return np.concatenate(parts, axis=1)


def _sum_by_key(
    keys: np.ndarray, in_target: np.ndarray, in_all: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each key's number among them, and both of their summed counts."""
    distinct, which = np.unique(keys, return_inverse=True)
    sums = [np.bincount(which, weights) for weights in (in_target, in_all)]
    return distinct, which, np.array(sums).astype(np.int64)


def _decode_pack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a pack's tokens, the number of each token's document, and the documents' flags."""
    (tokens,) = unpack(row["tokens"], 1)
    lengths = np.diff(np.flatnonzero(tokens == END), prepend=-1)
    return tokens, get_segment_ids(lengths), np.array(row["is_target"])


def _words(row: dict) -> np.ndarray:
    return np.cumsum(unpack(row["words"], 1)[0])


def _replace_oov_tokens(tokens: np.ndarray, word_totals: np.ndarray) -> np.ndarray:
    """Replace the words outside the vocabulary by ``UNKNOWN``."""
    is_known = np.concatenate(
        [np.ones(FIRST_WORD, bool), word_totals[0] >= _MIN_WORD_COUNT]
    )
    return np.where(is_known[tokens], tokens, UNKNOWN)


def _compute_bigram_keys(tokens: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Give each token the key of the bigram that it ends."""
    hashes = np.concatenate([[END, UNKNOWN], words]).view(np.uint64)
    return hash_ngrams(hashes[np.insert(tokens, 0, END)], 2).view(np.int64)


def _count_in_document(values: np.ndarray, doc: np.ndarray) -> np.ndarray:
    keys = doc * (values.max() + 1) + values
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts.astype(np.int32)[which]
