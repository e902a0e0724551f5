import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import (
    TargetMarginal,
    count_tokens,
    fit_mixture,
    keyword_topic,
)
from tests.comparison import assert_column_mapping, assert_rows, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string, lang string, size bigint"


def expected_raking_weights(
    tokens, row_targets, column_targets, sample_fraction, sweeps
):
    sampled_tokens = tokens * sample_fraction
    for _ in range(sweeps):
        sampled_tokens *= (
            row_targets * tokens.sum() * sample_fraction / sampled_tokens.sum(axis=1)
        )[:, None]
        sampled_tokens *= (
            column_targets * tokens.sum() * sample_fraction / sampled_tokens.sum(axis=0)
        )
    return sampled_tokens / tokens


@pytest.mark.parametrize(("limits", "sweeps"), [("spark", 8), ("no_broadcasts", 2)])
def test_probabilities_match_matrix_raking_reference(spark, request, limits, sweeps):
    request.getfixturevalue(limits)
    sources = ["a", "b", "c", "d", "e", None]
    langs = ["en", "de", None]
    tokens = np.random.default_rng(0).integers(200, 1000, (6, 3))
    cells = [
        (source, lang, int(tokens[i, j]))
        for i, source in enumerate(sources)
        for j, lang in enumerate(langs)
    ]
    docs = spark.createDataFrame([(0, "", *cell) for cell in cells], SCHEMA)
    marginals = [
        TargetMarginal("source", exponent=0),
        TargetMarginal("lang", {"en": 0.5}, exponent=0.5),
    ]
    mixture = fit_mixture(
        docs, marginals, 0.2, tokens="size", tolerance=0, max_sweeps=sweeps
    )

    lang_weights = np.sqrt(tokens.sum(axis=0)[1:])
    lang_shares = np.array([0.5, *(0.5 * lang_weights / lang_weights.sum())])
    probabilities = expected_raking_weights(
        tokens, np.full(6, 1 / 6), lang_shares, 0.2, sweeps
    ).ravel()
    assert_rows(
        mixture.cells.rows,
        [(*cell, probability) for cell, probability in zip(cells, probabilities)],
    )


def test_sample_matches_target_shares_and_is_independent_of_partitioning(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1 + id % 7) AS text",
        "if(id % 10 < 6, 'web', if(id % 10 < 9, 'news', 'books')) AS source",
        "if(id % 20 < 5, 'de', 'en') AS selected",
    )
    targets = {
        "source": {"web": 0.4, "news": 0.4, "books": 0.2},
        "selected": {"de": 0.3, "en": 0.7},
    }
    mixture = fit_mixture(
        docs, [TargetMarginal(*target) for target in targets.items()], 0.3
    )
    sample = mixture.sample(docs)
    for column, target_shares in targets.items():
        actual_shares = sample.groupBy(column).agg(
            F.sum(count_tokens()) / (0.3 * 120_000)
        )
        assert dict(actual_shares.collect()) == pytest.approx(target_shares, abs=0.015)
    assert collect_sorted_rows(sample) == collect_sorted_rows(
        mixture.sample(docs.repartition(3))
    )
    assert collect_sorted_rows(sample) != collect_sorted_rows(
        mixture.sample(docs, seed=1)
    )


def test_small_source_is_fully_sampled_and_shortfall_is_redistributed(spark):
    sizes = {"rare": 10, "web": 800, "news": 90, "spam": 100, "blank": None}
    docs = spark.createDataFrame(
        [(0, "", source, "en", n) for source, n in sizes.items()], SCHEMA
    )
    marginal = TargetMarginal("source", {"rare": 1, "web": 1, "news": 1, "absent": 1})
    cells = fit_mixture(docs, [marginal], 0.1, tokens="size", tolerance=1e-9).cells.rows
    expected = [
        ("rare", 10.0),
        ("web", 45.0),
        ("news", 45.0),
        ("spam", 0.0),
        ("blank", 0.0),
    ]
    assert_rows(
        cells.selectExpr("margin_0", "tokens * probability"), expected, tolerance=1e-6
    )


def test_token_counts_and_keyword_topics(spark):
    assert_column_mapping(spark, count_tokens, {" a\tb\n": 2, "": 0, None: 0})
    topics = {
        "MIT License": "legal",
        "License server software": "technical",
        None: "general",
    }
    assert_column_mapping(
        spark,
        keyword_topic,
        topics | {"a theorem on copyright": "legal", "": "general"},
    )
