"""Classify text quality with boosted trees over document-level features.

Trees are fitted to a bounded sample of labelled documents. Scoring is one pass without a shuffle.

Scores depend only on the full text, so null ids, duplicate rows and other columns of any name are
supported. Ties between tree splits resolve to the first. Empty input yields empty output.
"""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallyhouse.functions.names import ColumnLike
from tallyhouse.llm.batches import apply_text_udf
from tallyhouse.llm.boosting import BoostedTrees, BoostingTrainer
from tallyhouse.llm.corpus import sample_labelled_docs
from tallyhouse.llm.words import (
    LOWERCASE_TABLE,
    lengths_to_bounds,
    distinct_per_text,
    hash_ngrams,
    hash_words,
    concat_ranges,
    segment_sums,
    split_words,
)

MAX_TRAINING_ROWS = 30_000

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "white_space": string.whitespace,
}
_SHORT_WORD, _LONG_WORD, _PHRASE_WORDS = 3, 20, 5

# All features after the first four are fractions of the byte, word, n-gram or line count.
FEATURE_NAMES = (
    "bytes",
    "words",
    "word_length",
    "words_per_line",
    *_CHARACTER_CLASSES,
    "short_words",
    "long_words",
    "repeated_words",
    "stuttered_words",
    "repeated_phrases",
    "repeated_lines",
)


@dataclass(frozen=True)
class QualityModel:
    """A boosted tree classifier over the text features in ``FEATURE_NAMES``."""

    trees: BoostedTrees

    def score(self, text: ColumnLike = "text") -> Column:
        """Return the probability that a text is high quality. Null is scored as empty text."""
        trees = self.trees

        def score_batch(texts: list[bytes]) -> pa.Array:
            return pa.array(trees.predict(extract_text_features(texts)))

        return apply_text_udf(text, score_batch, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    trainer: BoostingTrainer = BoostingTrainer(),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit a model to at most ``max_training_rows`` documents labelled 0 or 1 in ``labels``.

    Features are extracted on the executors, so raw texts are never collected to the driver. Without
    usable labels, every text scores 0.5.
    """

    def featurise_batch(texts: list[bytes]) -> pa.Array:
        values = extract_text_features(texts).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(FEATURE_NAMES)), values
        )

    sample = sample_labelled_docs(docs, labels, label_col, max_training_rows)
    featurised = sample.withColumn(
        "text", apply_text_udf("text", featurise_batch, "array<double>")
    )
    _, label_values, features = featurised.toArrow().sort_by("doc_id").columns
    feature_matrix = (
        features.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    return QualityModel(trainer.fit(feature_matrix, label_values.to_numpy()))


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return one feature row per text, in ``FEATURE_NAMES`` order. Empty text gives all zeros."""
    words = split_words(texts, LOWERCASE_TABLE)
    hashes = hash_words(words)
    word_lengths = words.ends - words.starts
    text_sizes = np.array([len(text) for text in texts])
    word_counts = np.diff(words.bounds)
    lines_per_text = [[line for line in text.splitlines() if line] for text in texts]
    line_counts = np.array([len(lines) for lines in lines_per_text])
    byte_counts = np.reshape(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts],
        (-1, 256),
    )
    ngram_counts = np.maximum(word_counts - _PHRASE_WORDS + 1, 0)
    ngrams = hash_ngrams(hashes, _PHRASE_WORDS)[
        concat_ranges(words.bounds[:-1], ngram_counts)
    ]
    adjacent_repeats = [
        np.count_nonzero(np.diff(hashes[start:end]) == 0)
        for start, end in pairwise(words.bounds)
    ]

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return _safe_divide(segment_sums(values, words.bounds), word_counts)

    features = {
        "bytes": text_sizes,
        "words": word_counts,
        "word_length": mean_over_words(word_lengths),
        "words_per_line": _safe_divide(word_counts, line_counts),
        **{
            name: _safe_divide(
                byte_counts[:, list(characters.encode())].sum(axis=1), text_sizes
            )
            for name, characters in _CHARACTER_CLASSES.items()
        },
        "short_words": mean_over_words(word_lengths <= _SHORT_WORD),
        "long_words": mean_over_words(word_lengths >= _LONG_WORD),
        "repeated_words": _duplicate_fraction(hashes, word_counts),
        "stuttered_words": _safe_divide(np.array(adjacent_repeats), word_counts),
        "repeated_phrases": _duplicate_fraction(ngrams, ngram_counts),
        "repeated_lines": _safe_divide(
            line_counts - [len(set(lines)) for lines in lines_per_text], line_counts
        ),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return numerators / np.maximum(denominators, 1)


def _duplicate_fraction(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    _, distinct_bounds = distinct_per_text(values, lengths_to_bounds(counts))
    return _safe_divide(counts - np.diff(distinct_bounds), counts)
