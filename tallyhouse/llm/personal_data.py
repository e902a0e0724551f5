"""Detect and redact personal data (PII) by scoring candidate spans with boosted trees.

Recognisers find candidate spans, favouring recall. High-confidence candidates are always accepted
on format alone. Trees score the others by format and context, and each kind has a threshold
calibrated on held-out examples. Detection is a single row-level Spark SQL expression, so it needs
no Python UDF or shuffle. Only training collects data to the driver, as a bounded feature sample.

Spans depend only on the full text, so null ids, duplicate rows and other columns of any name are
supported. Empty input yields empty output.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.names import ColumnLike, column
from tallyhouse.llm.boosting import BoostedTrees, BoostingTrainer
from tallyhouse.llm.personal_examples import generate_synthetic_examples
from tallyhouse.llm.personal_patterns import (
    HIGH_CONFIDENCE_RECOGNISERS,
    LOW_CONFIDENCE_RECOGNISERS,
    features,
    get_candidate_kind,
    find_candidate_spans,
)
from tallyhouse.llm.spans import make_span, let, redact_spans, prefix_scan

MAX_TRAINING_SPANS = 50_000

_SYNTHETIC_EXAMPLE_COUNT = 8_000
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class PersonalDataModel:
    """Boosted trees that score low-confidence spans, with a score threshold for each kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    def spans(self, text: ColumnLike = "text") -> Column:
        """Return the PII spans in a text, with ``kind``, ``start``, ``end`` and ``score``.

        Offsets are in code points. Spans are sorted by start, then by recogniser order.
        High-confidence spans score 1 and are always kept. A low-confidence span is dropped if it is
        nested in another selected span; for identical offsets, the higher-scoring span is kept.
        Null or empty text has no spans.
        """
        min_scores = F.lit(
            [0.0] * len(HIGH_CONFIDENCE_RECOGNISERS)
            + [self.thresholds[r.kind] for r in LOW_CONFIDENCE_RECOGNISERS]
        )

        def score_candidate(candidate: Column) -> Column:
            model_score = let(
                features(candidate), lambda row: self.trees.predict_column(row)
            )
            score = F.when(_is_high_confidence(candidate), 1.0).otherwise(model_score)
            return make_span(
                candidate, candidate["rank"], get_candidate_kind(candidate), score=score
            )

        candidates = F.transform(
            find_candidate_spans(column(text).cast("string")), score_candidate
        )
        selected = F.filter(
            candidates, lambda span: span["score"] >= min_scores[span["rank"]]
        )
        return F.sort_array(_drop_nested_spans(selected))

    def redact(self, text: ColumnLike = "text", mask: str = "[PERSONAL]") -> Column:
        """Replace PII with ``mask``, merging overlapping spans. Null text returns null."""
        return let(
            self.spans(text), lambda spans: redact_spans(column(text), spans, mask)
        )


def fit_personal_data_model(
    examples: DataFrame,
    *,
    precision: float = 0.98,
    trainer: BoostingTrainer = BoostingTrainer(
        trees=40, depth=5, bins=32, learning_rate=0.3
    ),
    max_training_spans: int = MAX_TRAINING_SPANS,
) -> PersonalDataModel:
    """Fit a model to texts whose ``spans`` (``kind``, ``start``, ``end``) annotate all their PII.

    A candidate is labelled positive if it covers an annotated span of the same kind. At most
    ``max_training_spans`` candidates are used. A quarter of the texts is held out, and each kind's
    threshold is the lowest that achieves ``precision`` on that set. A kind that cannot achieve it
    is never selected. Raises ``ValueError`` if the examples have no low-confidence candidates.
    """
    candidate = F.col("proposal")
    is_positive = F.exists(
        "spans",
        lambda span: (span["kind"] == get_candidate_kind(candidate))
        & (span["start"] >= candidate["start"])
        & (span["end"] <= candidate["end"]),
    )
    sample = (
        examples.select(
            "text",
            "spans",
            F.explode(find_candidate_spans(F.col("text"))).alias("proposal"),
        )
        .filter(~_is_high_confidence(candidate))
        .select(
            F.xxhash64("text", "proposal").alias("lot"),
            get_candidate_kind(candidate),
            features(candidate),
            is_positive.eqNullSafe(True),
            F.pmod(F.xxhash64("text"), _CALIBRATION_FOLDS) == 0,
        )
        .orderBy("lot")
        .limit(max_training_spans)
        .collect()
    )
    if not sample:
        raise ValueError("The examples hold nothing that the model would have to judge")
    _, kinds, feature_matrix, labels, held_out = map(np.array, zip(*sample))
    trees = trainer.fit(feature_matrix[~held_out], labels[~held_out].astype(float))
    scores = trees.predict(feature_matrix)
    calibration_masks = {
        recogniser.kind: held_out & (kinds == recogniser.kind)
        for recogniser in LOW_CONFIDENCE_RECOGNISERS
    }
    return PersonalDataModel(
        trees,
        {
            kind: calibrate_threshold(scores[mask], labels[mask], precision)
            for kind, mask in calibration_masks.items()
        },
    )


def fit_default_model(spark: SparkSession) -> PersonalDataModel:
    """Fit a model to synthetic sentences. Annotated texts from the corpus give better results."""
    return fit_personal_data_model(
        generate_synthetic_examples(spark, _SYNTHETIC_EXAMPLE_COUNT)
    )


def calibrate_threshold(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the threshold maximising recall at ``precision``, midway to the next lower score."""
    unique_scores, score_indices = np.unique(scores, return_inverse=True)
    positives = np.bincount(score_indices, labels)
    totals = np.bincount(score_indices)
    meets_precision = np.cumsum(positives[::-1]) >= precision * np.cumsum(totals[::-1])
    eligible = np.flatnonzero(meets_precision[::-1] & (positives > 0))
    if not len(eligible):
        return math.inf
    return (
        float(
            unique_scores[eligible[0]]
            + (unique_scores[eligible[0] - 1] if eligible[0] else 0)
        )
        / 2
    )


def _is_high_confidence(span: Column) -> Column:
    return span["rank"] < len(HIGH_CONFIDENCE_RECOGNISERS)


def _drop_nested_spans(spans: Column) -> Column:
    def sort_key(span: Column) -> Column:
        keys = {
            "start": span["start"],
            "shortness": -span["end"],
            "doubt": -span["score"],
        }
        return F.struct(
            *(key.alias(name) for name, key in keys.items()), span.alias("span")
        )

    def drop_covered(sorted_spans: Column, running_max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: _is_high_confidence(span)
            | (i == 0)
            | (span["end"] > F.get(running_max_ends, i - 1)),
        )

    return let(
        F.sort_array(F.transform(spans, sort_key))["span"],
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda ends: drop_covered(sorted_spans, ends),
        ),
    )
