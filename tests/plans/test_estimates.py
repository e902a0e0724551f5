"""Check sampling, approximation and model reports against error bounds and reference fits."""

import logging
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from tallyhouse.plans import biopsies
from tallyhouse.plans.points.charts import scatter_points_thinned
from tallyhouse.plans.sales import model, prices, samples, sql
from tests.comparison import assert_rows, collect_sorted_rows, run_sql


def is_plausible_sample_size(sample_size, population_size):
    return abs(sample_size - population_size / 1000) <= 5 + 5 * math.sqrt(
        population_size / 1000
    )


def load_homes_train_test(data_dir):
    """Return train and test arrays with price, intercept, year and one-hot encoded columns."""
    query = f"""
        SELECT {sql.IS_TEST}, price, 1, transaction_year, property_type = 'F',
               property_type = 'S', property_type = 'T', is_new_build = 'Y'
        FROM {sql.SALES} WHERE {sql.IS_HOME} AND is_new_build IN ('N', 'Y')
    """
    homes = np.array(run_sql(query, data_dir)[1], float).reshape(-1, 8)
    return homes[homes[:, 0] == 0, 1:], homes[homes[:, 0] == 1, 1:]


def test_sample_is_subset_of_sales_with_expected_size(spark, medium_dir):
    sample_df = samples.price_paid_sample(spark, medium_dir)
    sales = Counter(
        run_sql(f"SELECT {', '.join(sample_df.columns)} FROM price_paid", medium_dir)[1]
    )
    sampled = Counter(collect_sorted_rows(sample_df))
    assert sampled and sampled <= sales
    assert is_plausible_sample_size(sampled.total(), sales.total())


def test_sample_estimates_include_true_counts(spark, medium_dir):
    estimates = collect_sorted_rows(samples.sample_count_estimates(spark, medium_dir))
    true_counts = run_sql(
        f"SELECT transaction_year, count(*) FROM {sql.SALES} GROUP BY 1", medium_dir
    )[1]
    assert {row[:2] for row in estimates} == set(true_counts)
    assert any(sample_count for _, _, sample_count, _ in estimates)
    for _, true_count, sample_count, estimate in estimates:
        assert (
            is_plausible_sample_size(sample_count, true_count)
            and estimate == 1000 * sample_count
        )


def test_split_ratio_is_exact_overall_and_approximate_per_property_type(
    spark, data_dir
):
    type_by_id = dict(
        run_sql("SELECT transaction_id, property_type FROM price_paid", data_dir)[1]
    )
    split = collect_sorted_rows(samples.train_test_split(spark, data_dir))
    assert sorted(row[0] for row in split) == sorted(type_by_id)
    test_counts = Counter(
        type_by_id[sale_id] for sale_id, subset, *_ in split if subset == "test"
    )
    assert test_counts.total() == math.ceil(len(type_by_id) / 5)
    for property_type, size in Counter(type_by_id.values()).items():
        assert size < 100 or abs(
            test_counts[property_type] / size - 0.2
        ) <= 2.5 / math.sqrt(size)


def test_approximate_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = f"""
        SELECT transaction_year, property_type, list(price ORDER BY price) FROM {sql.SALES}
        WHERE price IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
    """
    groups = {
        (year, property_type): values
        for year, property_type, values in run_sql(query, data_dir)[1]
    }
    for year, property_type, count, *estimates in collect_sorted_rows(
        prices.price_quantiles_approx(spark, data_dir)
    ):
        values = groups.pop((year, property_type))
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.25, 0.5, 0.75, 0.99], estimates):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )
    assert not groups


def test_coefficients_match_numpy_least_squares(spark, data_dir):
    train, _ = load_homes_train_test(data_dir)
    estimates = (
        np.linalg.lstsq(train[:, 1:], train[:, 0])[0] if len(train) else [None] * 6
    )
    terms = ["intercept", *model.FEATURE_SETS["year_type_new_build"]]
    expected = [
        (term, estimate, len(train)) for term, estimate in zip(terms, estimates)
    ]
    assert_rows(
        model.price_model_coefficients(spark, data_dir), expected, tolerance=1e-8
    )


def test_model_comparison_matches_numpy_least_squares(spark, awkward_dir):
    train, test = load_homes_train_test(awkward_dir)
    expected = []
    for name, features in model.FEATURE_SETS.items():
        cols = slice(1, 2 + len(features))
        residuals = (
            test[:, 0] - test[:, cols] @ np.linalg.lstsq(train[:, cols], train[:, 0])[0]
        )
        mse = np.mean(residuals**2)
        expected.append(
            (name, len(test), residuals.mean(), mse, 1 - mse / test[:, 0].var())
        )
    assert_rows(
        model.price_model_comparison(spark, awkward_dir), expected, tolerance=1e-8
    )


def test_downsampled_points_are_representative_of_each_dataset(spark, data_dir):
    query = """
        SELECT dataset, point_id, x, y, point_name FROM paired_points
        WHERE isfinite(x) AND isfinite(y)
    """
    valid_points = defaultdict(list)
    sampled_points = defaultdict(dict)
    for dataset, *point in run_sql(query, data_dir)[1]:
        valid_points[dataset].append(point)
    for dataset, slot, size, *point in collect_sorted_rows(
        scatter_points_thinned(spark, data_dir)
    ):
        assert size == len(valid_points[dataset]) and point in valid_points[dataset]
        sampled_points[dataset][slot] = point

    for dataset, points in valid_points.items():
        sample = [
            sampled_points[dataset].pop(slot)
            for slot in range(1, min(len(points), 200) + 1)
        ]
        ids = [point[0] for point in sample]
        assert ids == sorted(set(ids)) and not sampled_points[dataset]
        for axis in range(3):
            full_values, sample_values = (
                np.sort([point[axis] for point in rows]) for rows in (points, sample)
            )
            full_cdf, sample_cdf = (
                np.searchsorted(v, full_values) / len(v)
                for v in (full_values, sample_values)
            )
            assert abs(sample_cdf - full_cdf).max() <= 0.2


def nearest_centroid_accuracy(biopsies_pdf):
    labelled = biopsies_pdf[biopsies_pdf.diagnosis.isin(["B", "M"])]
    features = labelled.iloc[:, 3:].astype(float).replace([np.inf, -np.inf], np.nan)
    is_train = labelled.cohort == "main"
    is_holdout = labelled.cohort == "holdout"
    scale = features[is_train].std().where(lambda std: std > 1e-12)
    scaled = ((features - features[is_train].mean()) / scale).fillna(0)
    centroids = scaled[is_train].groupby(labelled.diagnosis).mean()
    distances = {
        label: ((scaled - centroid) ** 2).sum(axis=1)
        for label, centroid in centroids.iterrows()
    }
    return (pd.DataFrame(distances).idxmin(axis=1) == labelled.diagnosis)[
        is_holdout
    ].mean()


def test_classifier_is_comparable_to_nearest_centroid(
    spark, medium_dir, awkward_dir, caplog
):
    caplog.set_level(logging.INFO, "tallyhouse")
    for data_dir in (medium_dir, awkward_dir):
        biopsies_pdf = pd.read_parquet(f"{data_dir}/biopsies.parquet")
        scored = biopsies.biopsy_classifier(spark, data_dir).toPandas()
        assert sorted(scored.biopsy_id) == sorted(
            biopsies_pdf.biopsy_id[biopsies_pdf.cohort == "holdout"]
        )
        assert scored.probability_m.between(0, 1).all()
        assert ((scored.probability_m >= 0.5) == (scored.predicted == "M")).all()
        labelled = scored[scored.diagnosis.isin(["B", "M"])]
        accuracy = (labelled.diagnosis == labelled.predicted).mean()
        assert accuracy >= nearest_centroid_accuracy(biopsies_pdf) - 0.05
        assert f"Holdout accuracy {accuracy:.4f}" in caplog.text

    confusion_counts = Counter(zip(labelled.diagnosis, labelled.predicted))
    expected = [
        (*labels, count, accuracy) for labels, count in confusion_counts.items()
    ]
    assert_rows(biopsies.biopsy_confusion_matrix(spark, awkward_dir), expected)


def test_holdout_rows_are_scored_independently(spark, awkward_dir):
    biopsies_df = spark.read.parquet(f"{awkward_dir}/biopsies.parquet")
    scores_df = (
        biopsies.score_holdout(biopsies_df).where("biopsy_id < 400").drop("diagnosis")
    )
    modified_df = biopsies_df.where(
        "cohort != 'holdout' OR biopsy_id < 400"
    ).selectExpr(
        "* EXCEPT (diagnosis)", "if(cohort = 'holdout', 'M', diagnosis) AS diagnosis"
    )
    assert_rows(
        biopsies.score_holdout(modified_df).drop("diagnosis"),
        collect_sorted_rows(scores_df),
    )


def test_empty_training_set_gives_equal_class_probabilities(spark, awkward_dir):
    holdout_df = spark.read.parquet(f"{awkward_dir}/biopsies.parquet").where(
        "cohort = 'holdout'"
    )
    assert_rows(
        biopsies.score_holdout(holdout_df).select("probability_m").distinct(), [(0.5,)]
    )
