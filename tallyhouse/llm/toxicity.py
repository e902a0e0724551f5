"""Score toxicity with a weighted lexicon, matched against normalised text using Aho-Corasick.

Scoring takes a single pass with no shuffle. The lexicon is seeded with a short list of English
insults, then reweighted and extended with corpus-specific terms using labelled documents.

A score depends only on the full text, so null ids and duplicate rows are allowed and other columns
may have any name. Empty input produces empty output.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import ColumnLike
from tallyhouse.llm.batches import apply_text_udf
from tallyhouse.llm.corpus import sample_labelled_docs
from tallyhouse.llm.folding import I_OR_L, fold
from tallyhouse.operators.snapshots import checkpoint, snapshot

# Insults and threats, each weighted by the probability that an occurrence is abusive.
INITIAL_WEIGHTS = {
    "asshole*": 0.95,
    "bastard": 0.8,
    "cretin*": 0.9,
    "dumb": 0.5,
    "garbage": 0.3,
    "go to hell": 0.9,
    "hate you": 0.7,
    "idiot*": 0.9,
    "imbecile*": 0.9,
    "jerk": 0.6,
    "kill yourself": 0.99,
    "loser": 0.6,
    "moron": 0.9,
    "scum": 0.8,
    "shut up": 0.5,
    "stupid": 0.6,
    "trash": 0.3,
}
# Allowlist of harmless phrases that contain a lexicon term.
EXCEPTION_PHRASES = (
    "dumb luck",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "shut up shop",
    "soap scum",
    "trash bag",
    "trash can",
)
MAX_TRAINING_ROWS = 30_000

# Added to the word count so that a single match does not dominate the score of a very short text.
_LENGTH_SMOOTHING = 50
# Prior assumptions: one word in 10,000 is toxic, and a toxic word is 200 times as frequent in toxic
# documents as in clean ones.
_PRIOR_PROBABILITY = 1e-4
_TOXIC_LIFT = 200
_MIN_WEIGHT = 0.25
_STEM_LENGTHS = (4, 8)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases, and the logistic curve that maps density to a score.

    A term is one or more whole words. A trailing ``*`` matches any suffix.
    """

    weights: Mapping[str, float] = field(default_factory=INITIAL_WEIGHTS.copy)
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    intercept: float = -4.0
    slope: float = 50.0

    def density(self, text: ColumnLike = "text") -> Column:
        """Return the total weight of matched terms divided by the square root of the word count.

        The square root keeps a few insults from being diluted in a long text, without letting an
        isolated one flag it as toxic. Terms that start at the same word count once. A null or empty
        text has density 0.
        """
        automaton = _build_automaton(self.weights, self.exceptions)

        def compute_densities(texts: list[bytes]) -> pa.Array:
            return pa.array(
                [_compute_density(automaton, text) for text in _normalise_texts(texts)],
                pa.float64(),
            )

        return apply_text_udf(text, compute_densities, "double")

    def score(self, text: ColumnLike = "text") -> Column:
        """Return the probability, from 0 to 1, that a text is toxic."""
        return 1 / (1 + F.exp(-self.intercept - self.slope * self.density(text)))


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    base_lexicon: Lexicon = Lexicon(),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Lexicon:
    """Fit ``base_lexicon`` to at most ``max_training_rows`` documents with 0/1 ``labels``.

    If there are no usable labels, the lexicon is unchanged.
    """
    sample = checkpoint(
        sample_labelled_docs(docs, labels, label_col, max_training_rows)
    )
    lexicon = replace(
        base_lexicon, weights=_learn_weights(sample, base_lexicon.weights)
    )
    points = (
        sample.groupBy(lexicon.density().alias("density"), "label").count().collect()
    )
    return _calibrate_lexicon(lexicon, np.array(sorted(points), float).reshape(-1, 3))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), threshold: float = 0.5
) -> DataFrame:
    """Drop documents that score at or above ``threshold``. Null and empty texts are kept."""
    return docs.filter(lexicon.score() < threshold)


def _normalise_texts(texts: list[bytes]) -> list[str]:
    return [fold(text.decode(errors="replace")) for text in texts]


def _to_skeleton(text: str) -> str:
    return text.replace(I_OR_L, "i").replace("l", "i")


def _build_automaton(
    weights: Mapping[str, float], exceptions: Sequence[str]
) -> ahocorasick.Automaton:
    """Index terms padded with spaces so only whole words match. Exceptions get weight ``None``."""
    entries = defaultdict(list)
    for term, weight in [*weights.items(), *((phrase, None) for phrase in exceptions)]:
        pattern = f" {fold(term)}" if term.endswith("*") else f" {fold(term)} "
        entries[_to_skeleton(pattern)].append((pattern, weight))
    automaton = ahocorasick.Automaton()
    for skeleton, patterns in entries.items():
        automaton.add_word(skeleton, patterns)
    automaton.make_automaton()
    return automaton


def _compute_density(automaton: ahocorasick.Automaton, normalised_text: str) -> float:
    text = f" {normalised_text} "
    match_weights = defaultdict(float)
    excluded_offsets = set()
    for last, patterns in automaton.iter(_to_skeleton(text)) if len(automaton) else ():
        for pattern, weight in patterns:
            start = last + 1 - len(pattern)
            if any(
                char not in (expected, I_OR_L)
                for char, expected in zip(text[start : last + 1], pattern)
            ):
                continue
            if weight is None:
                excluded_offsets.update(range(start, last))
            else:
                match_weights[start] = max(match_weights[start], weight)
    total = sum(
        weight
        for start, weight in match_weights.items()
        if start not in excluded_offsets
    )
    return total and total / math.sqrt(
        normalised_text.count(" ") + 1 + _LENGTH_SMOOTHING
    )


def _count_word_evidence(sample: DataFrame) -> DataFrame:
    """Count the toxic and clean documents that contain each word.

    A toxic document counts only if it is the first, by id, to contain some bigram ending in the
    word. This stops duplicates of a toxic text from inflating the counts of its harmless rare words.
    """
    normalised = apply_text_udf(
        "text", lambda texts: pa.array(_normalise_texts(texts), pa.string()), "string"
    )
    tokenised = sample.select(
        "doc_id", "label", F.split(normalised, " ").alias("words")
    )
    toxic_words = (
        tokenised.filter("label = 1")
        .selectExpr("doc_id", "words", "posexplode_outer(words) AS (place, word)")
        .groupBy("word", F.expr("get(words, place - 1)"))
        .agg(F.min("doc_id").alias("doc_id"))
        .select("word", "doc_id")
        .distinct()
        .selectExpr("word", "1 AS toxic", "0 AS clean")
    )
    clean_words = tokenised.filter("label = 0").selectExpr(
        "explode(array_distinct(words)) AS word", "0 AS toxic", "1 AS clean"
    )
    words = toxic_words.union(clean_words).filter("word != ''")
    return words.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _learn_weights(
    sample: DataFrame, base_weights: Mapping[str, float]
) -> dict[str, float]:
    """Weight words and stems by their posterior probability of being toxic, given their counts."""
    counts = snapshot(
        _count_word_evidence(sample), toxic=F.sum("toxic"), clean=F.sum("clean")
    )
    if not (counts.metrics["toxic"] and counts.metrics["clean"]):
        return dict(base_weights)

    # Exclude each stem's highest toxic count, so one word cannot flag every word with that stem.
    stem_counts = (
        counts.rows.withColumn(
            "letters", F.explode(F.sequence(*map(F.lit, _STEM_LENGTHS)))
        )
        .filter("letters <= length(word)")
        .groupBy(F.expr("concat(left(word, letters), '*') AS word"))
        .agg(F.expr("sum(toxic) - max(toxic) AS toxic"), F.sum("clean").alias("clean"))
    )
    prior = F.lit(_PRIOR_PROBABILITY)
    if base_weights:
        prior_map = F.map_from_arrays(
            F.lit(list(base_weights)), F.lit([*map(float, base_weights.values())])
        )
        prior = F.coalesce(F.try_element_at(prior_map, "word"), prior)
    toxic_share = counts.metrics["toxic"] / (
        counts.metrics["toxic"] + counts.metrics["clean"]
    )
    clean_log_ratio = -math.log(1 + toxic_share * (_TOXIC_LIFT - 1))
    toxic_log_ratio = clean_log_ratio + math.log(_TOXIC_LIFT)
    log_bayes_factor = (
        F.col("toxic") * toxic_log_ratio + F.col("clean") * clean_log_ratio
    )
    inverse_bayes_factor = F.exp(
        F.least(F.greatest(-log_bayes_factor, F.lit(-50.0)), F.lit(50.0))
    )

    terms = counts.rows.union(stem_counts).select(
        "word", (prior / (prior + (1 - prior) * inverse_bayes_factor)).alias("weight")
    )
    learned = terms.filter(
        (F.col("weight") >= _MIN_WEIGHT) | F.col("word").isin(*base_weights)
    )
    return {**base_weights, **dict(sorted(learned.collect()))}


def _calibrate_lexicon(lexicon: Lexicon, points: np.ndarray) -> Lexicon:
    """Fit a logistic regression to rows of (density, label, count).

    The coefficients are L2-regularised towards their initial values, then clamped so that a text
    with no matches scores below 0.5 and an additional match never lowers the score.
    """
    density, label, count = points.T
    features = np.column_stack([np.ones(len(points)), density])
    initial_coefs = np.array([lexicon.intercept, lexicon.slope])
    l2_penalty = np.array([1.0, 0.01])

    def compute_loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        log_loss = count @ (np.logaddexp(0, logits) - label * logits)
        return log_loss + l2_penalty @ (coefs - initial_coefs) ** 2 / 2

    coefs = initial_coefs
    for _ in range(25):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (count * (probs - label)) + l2_penalty * (
            coefs - initial_coefs
        )
        hessian = (features.T * count * probs * (1 - probs)) @ features + np.diag(
            l2_penalty
        )
        newton_step = np.linalg.solve(hessian, gradient)
        coefs = min(
            (coefs - newton_step / 2**halvings for halvings in range(8)),
            key=compute_loss,
        )
    return replace(
        lexicon, intercept=min(float(coefs[0]), -1.0), slope=max(float(coefs[1]), 0.0)
    )
