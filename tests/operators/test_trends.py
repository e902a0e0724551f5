"""Test trend curves against NumPy reference fits of the same data."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.student_t import t_quantile
from tallyhouse.operators import loess
from tallyhouse.operators.loess import loess_band, loess_trend
from tallyhouse.operators.splines import spline_trend
from tallyhouse.plans.points import charts
from tests.comparison import assert_rows, run_sql

SCHEMA = "dataset string, x double, y double"


def load_datasets(data_dir):
    sql = "SELECT dataset, x, y FROM paired_points WHERE isfinite(x) AND isfinite(y)"
    points_by_dataset = defaultdict(list)
    for dataset, x, y in run_sql(sql, data_dir)[1]:
        points_by_dataset[dataset].append((x, y))
    return [(name, *np.array(points).T) for name, points in points_by_dataset.items()]


def build_grid(x):
    return [x.min() + index * (x.max() - x.min()) / 79 for index in range(80)]


def loess_weights(x, x0, span=0.75):
    """Return each observation's weight in the local fit at `x0`, or None if underdetermined."""
    distance = abs(x - x0)
    bandwidth = np.sort(distance)[int(span * len(x)) - 1]
    weight = (
        np.clip(1 - (distance / bandwidth) ** 3, 0, None) ** 3
        if bandwidth
        else np.zeros(len(x))
    )
    if len(set(x[weight > 1e-6])) < 3:
        return None
    sqrt_weight = np.sqrt(weight)
    centre = np.average(x, weights=weight)
    design = np.vander((x - centre) / bandwidth, 3) * sqrt_weight[:, None]
    return (
        np.vander([(x0 - centre) / bandwidth], 3)[0]
        @ np.linalg.pinv(design)
        * sqrt_weight
    )


def expected_loess(data_dir):
    for name, x, y in load_datasets(data_dir):
        for index, x0 in enumerate(build_grid(x) if x.min() < x.max() else []):
            weights = loess_weights(x, x0)
            yield name, index, x0, None if weights is None else weights @ y


def generate_noisy_curves(spark, curves, num_points, noise_std):
    rng = np.random.default_rng(5)
    data = [
        (name, float(x), float(curve(x) + rng.normal(0, noise_std)))
        for name, curve in curves.items()
        for x in rng.uniform(0, 10, num_points)
    ]
    return spark.createDataFrame(data, SCHEMA)


def test_linear_trend_band(spark, data_dir):
    expected = []
    for name, x, y in load_datasets(data_dir):
        if len(x) < 3 or x.min() == x.max():
            continue
        dx, dy = x - x.mean(), y - y.mean()
        slope = dx @ dy / (dx @ dx)
        variance = np.sum((dy - slope * dx) ** 2) / (len(x) - 2)
        for index, x0 in enumerate(build_grid(x)):
            fitted = y.mean() + slope * (x0 - x.mean())
            std_error = math.sqrt(
                variance * (1 / len(x) + (x0 - x.mean()) ** 2 / (dx @ dx))
            )
            margin = std_error * t_quantile(len(x) - 2, 0.95)
            expected.append(
                (name, index, x0, fitted, std_error, fitted - margin, fitted + margin)
            )
    assert_rows(charts.linear_trend_band(spark, data_dir), expected, tolerance=1e-8)


def test_smooth_trend(spark, data_dir):
    assert_rows(
        charts.smooth_trend(spark, data_dir), expected_loess(data_dir), tolerance=1e-8
    )


def test_smooth_trend_of_many_small_datasets(spark, medium_dir):
    assert_rows(
        charts.smooth_trend(spark, medium_dir),
        expected_loess(medium_dir),
        tolerance=1e-8,
    )


def test_smooth_trend_of_datasets_that_span_blocks(spark, awkward_dir, tight_limits):
    assert_rows(
        charts.smooth_trend(spark, awkward_dir),
        expected_loess(awkward_dir),
        tolerance=1e-8,
    )


def test_loess_is_accurate_between_cluster_and_extreme_outlier(spark):
    rng = np.random.default_rng(8)
    x = np.append(rng.uniform(0, 6, 15), 1000)
    y = rng.normal(5, 1, 16)
    grid_weights = [loess_weights(x, x0) for x0 in build_grid(x)]
    expected = [
        (index, None if w is None else w @ y) for index, w in enumerate(grid_weights)
    ]
    df = spark.createDataFrame(zip(x.tolist(), y.tolist()), "x double, y double")
    assert_rows(loess_trend(df, "x", "y", []).drop("grid_x"), expected, tolerance=1e-8)


@pytest.mark.parametrize("span", [0.4, 1.0])
def test_loess_recovers_exact_quadratic(spark, span):
    df = spark.createDataFrame([(x, x * x) for x in range(21)], "a int, b int")
    expected = [(index, index * 2.0, index * index * 4.0) for index in range(11)]
    assert_rows(loess_trend(df, "a", "b", [], span=span, points=11), expected)


def test_loess_band_approximates_full_smoother_matrix_band(spark):
    df = generate_noisy_curves(spark, {"wave": np.sin}, 60, 0.5)
    x, y = np.array(df.select("x", "y").collect()).T
    residual_matrix = np.eye(len(x)) - np.array([loess_weights(x, x0) for x0 in x])
    residual_dof = np.sum(residual_matrix**2)
    residual_std = math.sqrt(np.sum((residual_matrix @ y) ** 2) / residual_dof)
    for row in loess_band(df, "x", "y", ["dataset"]).collect():
        std_error = residual_std * np.linalg.norm(loess_weights(x, row.grid_x))
        margin = pytest.approx(
            std_error * t_quantile(int(residual_dof), 0.95), rel=0.005
        )
        assert (row.band_high - row.fitted, row.fitted - row.band_low) == (
            margin,
            margin,
        )


@pytest.mark.parametrize("far", [[400], [1000], [-900, 60, 2000]])
def test_extreme_outliers_do_not_widen_loess_band(spark, far):
    rng = np.random.default_rng(3)
    x = np.append(rng.uniform(0, 10, 300), far)
    y = x**2 + rng.normal(0, 0.5, len(x))
    residual_matrix = np.eye(len(x)) - np.array([loess_weights(x, x0) for x0 in x])
    residual_std = math.sqrt(
        np.sum((residual_matrix @ y) ** 2) / np.sum(residual_matrix**2)
    )
    df = spark.createDataFrame(
        [("a", *pair) for pair in zip(x.tolist(), y.tolist())], SCHEMA
    )
    for row in loess_band(df, "x", "y", ["dataset"]).collect():
        std_error = residual_std * np.linalg.norm(loess_weights(x, row.grid_x))
        assert row.std_error == pytest.approx(std_error, rel=0.01)


def test_aggregate_by_x_splits_only_large_datasets_across_partitions(spark):
    df = spark.range(30_000).selectExpr(
        "least(id DIV 30, 100) AS dataset", "id AS x", "id AS y"
    )
    aggregated_df = loess._aggregate_by_x(df, "x", "y", ["dataset"]).rows.withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = dict(
        aggregated_df.groupBy("dataset").agg(F.count_distinct("task")).collect()
    )
    assert partition_counts.pop(100) > 2
    assert set(partition_counts.values()) == {1}


def test_loess_band_achieves_nominal_coverage(spark):
    df = generate_noisy_curves(spark, {str(i): np.square for i in range(150)}, 40, 3.0)
    band_df = loess_band(df, "x", "y", ["dataset"])
    coverage = band_df.selectExpr(
        "avg(int(grid_x * grid_x BETWEEN band_low AND band_high))"
    ).first()[0]
    assert coverage == pytest.approx(0.95, abs=0.025)


def test_loess_band_contains_reference_fit(spark, data_dir):
    band_df = charts.smooth_trend_band(spark, data_dir)
    assert_rows(
        band_df.select(band_df.columns[:4]), expected_loess(data_dir), tolerance=1e-8
    )
    assert band_df.where(
        "isnan(std_error) OR NOT fitted BETWEEN band_low AND band_high"
    ).isEmpty()


def test_spline_degrees_of_freedom_adapt_to_data(spark):
    curves = {
        "line": lambda x: 2 * x + 1,
        "wave": np.sin,
        "ripple": lambda x: np.sin(3 * x),
    }
    result = spline_trend(
        generate_noisy_curves(spark, curves, 2000, 0.3), "x", "y", ["dataset"]
    ).toPandas()
    effective_dof = result.groupby("dataset").effective_df.first()
    assert (
        2
        <= effective_dof["line"]
        < 4
        < effective_dof["wave"]
        < effective_dof["ripple"]
        < 33
    )
    for name, curve in result.groupby("dataset"):
        y_true = curves[name](curve.grid_x)
        assert np.sqrt(np.mean((curve.fitted - y_true) ** 2)) < 0.06
        assert y_true.between(curve.band_low, curve.band_high).mean() > 0.85


def test_extreme_outlier_does_not_oversmooth_spline(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(0, 100, 3000)
    inliers = list(
        zip(x.tolist(), (10 * np.sin(x / 5) + rng.normal(0, 1, 3000)).tolist())
    )
    data = [(name, *pair) for name in ("plain", "outlier") for pair in inliers]
    df = spark.createDataFrame([*data, ("outlier", 1000.0, 3.0)], SCHEMA)
    curves_df = spline_trend(df, "x", "y", ["dataset"], points=800).where(
        "grid_x <= 100"
    )
    metrics_df = curves_df.groupBy("dataset").agg(
        F.expr("sqrt(avg(pow(fitted - 10 * sin(grid_x / 5), 2))) AS error"),
        F.expr(
            "avg(int(10 * sin(grid_x / 5) BETWEEN band_low AND band_high)) AS covered"
        ),
    )
    with_outlier, baseline = metrics_df.orderBy("dataset").collect()
    assert with_outlier.error < 1.5 * baseline.error < 0.25
    assert with_outlier.covered > 0.85


def test_series_with_enough_points_have_spline_within_band(spark, medium_dir):
    sql = """SELECT dataset, 80 FROM curve_points WHERE isfinite(x) AND isfinite(y)
             GROUP BY dataset HAVING count(*) >= 4 AND min(x) < max(x)"""
    curves_df = charts.series_trend_spline(spark, medium_dir)
    valid_df = curves_df.where(
        "NOT isnan(std_error) AND fitted BETWEEN band_low AND band_high"
    )
    assert_rows(valid_df.groupBy("dataset").count(), run_sql(sql, medium_dir)[1])


def test_spline_handles_degenerate_datasets(spark):
    data = [("level", float(x), 0.1) for x in range(9)]
    data += [("exact", float(x), 2.0 * x) for x in range(9)]
    data += [
        ("two places", x, x + shift) for x in (0.0, 8.0) for shift in (-1.0, 0.0, 1.0)
    ]
    data += [("too few", float(x), 1.0) for x in range(5)] + [("upright", 1.0, 1.0)] * 9
    df = spark.createDataFrame(data, SCHEMA)
    curves_df = spline_trend(df, "x", "y", ["dataset"], least_pairs=6, points=3)
    expected = [("level", 0.1)] * 3 + [("exact", y) for y in (0.0, 8.0, 16.0)]
    expected += [("two places", y) for y in (0.0, 4.0, 8.0)]
    assert_rows(curves_df.select("dataset", "fitted"), expected, tolerance=1e-5)


def test_smooth_trend_spline_fits_only_large_datasets(spark, data_dir):
    expected = [(name, 80) for name, x, _ in load_datasets(data_dir) if len(x) >= 1000]
    assert_rows(
        charts.smooth_trend_spline(spark, data_dir).groupBy("dataset").count(), expected
    )
