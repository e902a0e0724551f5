import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import features
from tallyhouse.operators.classification import confusion_matrix, fit_classifier
from tallyhouse.operators.parallel_lines import (
    ParallelLines,
    fit_by_group,
    holdout_score,
)
from tallyhouse.operators.regression import fit_least_squares, regression_metrics
from tests.comparison import assert_rows, collect_values

SALES_SCHEMA = "year int, kind string, price int, is_test boolean"


def test_one_hot_infers_sorted_levels_and_drops_first(spark):
    df = spark.createDataFrame(
        list(enumerate(["T", "D", None, "F"])), "id int, kind string"
    )
    encoded_df = features.one_hot(df, {"kind": None})
    assert encoded_df.columns == ["id", "kind_F", "kind_T"]
    assert_rows(encoded_df, [(0, 0, 1), (1, 0, 0), (2, 0, 0), (3, 1, 0)])


def test_exceeding_max_levels_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="too many"):
        features.one_hot(spark.range(features.MAX_LEVELS + 1), {"id": None})
    assert len(features.find_levels(spark.range(1500), "id", max_levels=1500)) == 1500
    with pytest.raises(ValueError, match="over 2 levels"):
        features.one_hot(spark.range(3), {"id": None}, max_levels=2)


def test_least_squares_recovers_known_coefficients(spark):
    data = [
        (y, f, 100 + 10 * (y - 2000) - 30 * f)
        for y in range(2000, 2005)
        for f in (0, 1)
    ]
    df = spark.createDataFrame(
        [*data, (None, 1, 5)], "year int, `is.flat` int, price int"
    )
    model = fit_least_squares(df, ["year", "is.flat"], "price")
    expected_terms = [
        ("intercept", -19_900.0, 10),
        ("year", 10.0, 10),
        ("is.flat", -30.0, 10),
    ]
    assert_rows(model.terms(spark), expected_terms)
    scored_df = df.filter("year IS NOT NULL").withColumn("guess", model.prediction())
    assert_rows(regression_metrics(scored_df, "price", "guess"), [(10, 0.0, 0.0, 1.0)])


@pytest.mark.parametrize(
    "second", ["0.1D", "3 - 2 * id"], ids=["constant", "collinear"]
)
def test_rank_deficient_fit_has_null_coefficients(spark, second):
    df = spark.range(20).selectExpr("id", f"{second} AS second", "id * id AS label")
    model = fit_least_squares(df, ["id", "second"], "label")
    assert (model.intercept, model.coefficients) == (None, {"id": None, "second": None})
    assert set(collect_values(df.select(model.prediction()))) == {None}


def test_r2_is_negative_for_predictions_worse_than_the_mean(spark):
    df = spark.createDataFrame([(0, 2), (2, 0)], "actual int, guess int")
    assert_rows(regression_metrics(df, "actual", "guess"), [(2, 0.0, 4.0, -3.0)])


def test_parallel_lines_matches_least_squares_on_one_hot_features(spark, any_limits):
    rng = np.random.default_rng(6)
    kinds = ["D", "F", "T", "", None]
    data = [
        (
            int(rng.integers(1995, 2024)),
            kinds[i % 5],
            int(rng.integers(10**6)),
            i % 7 == 0,
        )
        for i in range(200)
    ] + [(2001, "A", 5, True)]
    design = np.array(
        [[1, year - 2000, kind == "F", kind == "T"] for year, kind, _, _ in data], float
    )
    price = np.array([row[2] for row in data], float)
    is_test = np.array([row[3] for row in data])
    predictions = (
        design[is_test] @ np.linalg.lstsq(design[~is_test], price[~is_test])[0]
    )
    mse = np.mean((price[is_test] - predictions) ** 2)

    df = spark.createDataFrame(data, SALES_SCHEMA)
    expected_score = (
        int(sum(~is_test)),
        int(sum(is_test)),
        mse,
        1 - mse / price[is_test].var(),
    )
    assert_rows(holdout_score(df, "year", "price", "kind", "is_test"), [expected_score])
    model = ParallelLines.fit(df.filter("NOT is_test"), "year", "price", "kind")
    assert_rows(
        model.predict(df.filter("is_test"), "guess").select("guess"), zip(predictions)
    )


@pytest.mark.parametrize(
    ("data", "score"),
    [
        (
            [(1, "D", 1, False), (2, "F", 2, False), (3, "D", 3, True)],
            (2, 1, None, None),
        ),
        ([(1, "D", 1, False), (2, "D", 2, False)], (2, 0, None, None)),
        (
            [(1, None, 1, False), (2, "D", 2, False), (3, "F", 5, True)],
            (2, 1, 4.0, None),
        ),
        (
            [(1, None, 1, False), (2, "", 2, False), (3, "F", 5, True)],
            (2, 1, 4.0, None),
        ),
    ],
    ids=[
        "one year per level",
        "no test rows",
        "null joins the baseline",
        "no level at all",
    ],
)
def test_holdout_score_with_minimal_training_data(spark, data, score):
    df = spark.createDataFrame(data, SALES_SCHEMA)
    assert_rows(holdout_score(df, "year", "price", "kind", "is_test"), [score])


def test_restored_model_can_predict_null_for_unseen_levels(spark):
    df = spark.createDataFrame(
        [(1, "D", 1, False), (2, "D", 3, False), (3, "F", 0, True)], SALES_SCHEMA
    )
    model_df = ParallelLines.fit(
        df.filter("NOT is_test"), "year", "price", "kind"
    ).to_table()
    model = ParallelLines.from_table(model_df, "year", "kind")
    predictions_df = model.predict(df, "guess", unseen_as_baseline=False).select(
        "year", "guess"
    )
    assert_rows(predictions_df, [(1, 1.0), (2, 3.0), (3, None)])


def test_fit_by_group_handles_undefined_slope_and_constant_label(spark):
    data = [
        ("still", 1, "D", 5),
        ("still", 2, "D", 5),
        ("once", 1, "D", 1),
        ("once", 2, "F", 2),
    ]
    df = spark.createDataFrame(data, "town string, year int, kind string, price int")
    fits_df = fit_by_group(df, "year", "price", "kind", ["town"])
    assert_rows(fits_df, [("still", 2, 0.0, None), ("once", 2, None, None)])


@pytest.mark.parametrize("label", [False, True])
def test_classifier_trained_on_single_class_predicts_that_class(spark, label):
    df = spark.range(5)
    model = fit_classifier(df, ["id"], F.lit(label))
    assert set(collect_values(df.select(model.probability()))) == {label}


def test_confusion_matrix(spark):
    df = spark.createDataFrame(
        [("B", "B")] * 3 + [("M", "B")], "actual string, guess string"
    )
    assert_rows(
        confusion_matrix(df, "actual", "guess"),
        [("B", "B", 3, 0.75), ("M", "B", 1, 0.75)],
    )
