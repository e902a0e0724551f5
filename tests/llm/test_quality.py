import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.boosting import BoostingTrainer
from tallyhouse.llm.quality import (
    FEATURE_NAMES,
    fit_quality_model,
    extract_text_features,
)
from tests.comparison import assert_rows, collect_values
from tests.llm.corpora import corpus, generate_text

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def ring():
    rows = np.random.default_rng(0).uniform(-1, 1, (3000, 3))
    labels = (np.hypot(rows[:, 0], rows[:, 1]) < 0.7).astype(float)
    return BoostingTrainer().fit(rows[:2000], labels[:2000]), rows[2000:], labels[2000:]


def predict_probability(model, row):
    margin = model.baseline
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return 1 / (1 + np.exp(-margin))


def test_boosted_trees_learn_nonlinear_boundary(ring):
    model, rows, labels = ring
    assert np.mean((model.predict(rows) >= 0.5) == labels) > 0.96


def test_numpy_and_spark_predictions_match_reference_traversal(spark, ring):
    model, rows = ring[0], ring[1][:40]
    expected = pytest.approx([predict_probability(model, row) for row in rows])
    assert model.predict(rows).tolist() == expected
    df = spark.createDataFrame(zip(rows.tolist()), "row array<double>")
    assert collect_values(df.select(model.predict_column(F.col("row")))) == expected


def test_extracts_features_from_short_and_empty_texts():
    short_features, empty_features = extract_text_features(
        [b"Buy buy NOW!\n\n$5 only\n$5 only", b""]
    )
    assert not empty_features.any()
    expected = {"bytes": 29, "words": 7, "word_length": 22 / 7, "words_per_line": 7 / 3}
    expected |= {
        "capitals": 4 / 29,
        "digits": 2 / 29,
        "exclamations": 1 / 29,
        "symbols": 2 / 29,
    }
    expected |= {"white_space": 7 / 29, "short_words": 4 / 7, "repeated_words": 3 / 7}
    expected |= {"stuttered_words": 1 / 7, "repeated_lines": 1 / 3}
    assert dict(zip(FEATURE_NAMES, short_features)) == pytest.approx(
        dict.fromkeys(FEATURE_NAMES, 0) | expected
    )


def test_classifies_quality_of_unlabelled_documents(spark):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:40] * 12,
    ]
    texts = [
        (
            generate_text(n, 30 + n)
            if n % 4
            else corruptions[n % 3](generate_text(n, 30 + n))
        )
        for n in range(300)
    ]
    labels = spark.createDataFrame(
        [(n, min(n % 4, 1)) for n in range(300) if n % 5], LABEL_SCHEMA
    )
    docs = corpus(spark, enumerate(texts))
    model = fit_quality_model(docs, labels, max_training_rows=200)
    predictions = docs.filter("doc_id % 5 = 0").select("doc_id", model.score() >= 0.5)
    assert_rows(predictions, [(n, n % 4 > 0) for n in range(0, 300, 5)])


def test_score_defaults_to_one_half_without_labels(spark):
    docs = corpus(spark, [(1, "words"), (2, None)])
    model = fit_quality_model(
        docs, spark.createDataFrame([(1, None), (9, 1)], LABEL_SCHEMA)
    )
    assert collect_values(docs.select(model.score())) == [0.5, 0.5]
