import random

import numpy as np
import pytest

from tallyhouse.operators import distributions
from tallyhouse.operators.summaries import paired_statistics, sum_numeric_columns
from tests.comparison import assert_rows


def test_describe_matches_numpy(spark, any_limits):
    rng = random.Random(2)
    groups = {
        "smooth": [rng.lognormvariate(0, 3) - 1 for _ in range(301)],
        "tied": [float(rng.randrange(3)) for _ in range(100)],
        None: [4.0, 9.0],
        "single": [7.0],
    }
    missing = [None, float("nan"), float("-inf")]
    data = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, *missing]
    ]
    df = spark.createDataFrame(
        [*data, ("blank", None)], "grp string, `the.value` double"
    )
    quantiles = {"lowest": 0, "p10": 0.1, "median": 0.5, "p99": 0.99, "highest": 1}

    expected = [("blank", 0, *[None] * 8)]
    for name, values in groups.items():
        stats = [
            min(values),
            max(values),
            np.mean(values),
            *np.quantile(values, [*quantiles.values()]),
        ]
        expected.append((name, len(values), *stats))
    assert_rows(distributions.describe(df, "the.value", ["grp"], quantiles), expected)


def test_describe_rejects_out_of_range_quantile(spark):
    with pytest.raises(ValueError):
        distributions.describe(spark.range(3), "id", [], {"p50": 50})


def test_box_plot_of_long_tailed_distribution(spark, any_limits):
    df = spark.createDataFrame(
        [(value,) for value in [1, 2, 3, 4, 5, 100, None]], "price int"
    )
    assert_rows(
        distributions.box_plots(df, "price", []), [(6, 2.25, 3.5, 4.75, 1, 5, 0, 1)]
    )
    assert_rows(
        distributions.box_plot_outliers(df, "price", []), [(100, -1.5, 8.5, "high")]
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = spark.createDataFrame(
        [("a", value) for value in [-2, 2, 3, 4, 7]], "grp string, price int"
    )
    assert_rows(
        distributions.box_plot_outliers(df, "price", ["grp"]),
        [("a", -2, -1.0, 7.0, "low")],
    )


def test_histogram_bins_exclude_upper_edge_except_last_bin(spark):
    data = [("wide", value) for value in [0, 1, 6, 9]] + [
        ("flat", 5),
        ("flat", 5),
        ("none", None),
    ]
    df = spark.createDataFrame(data, "grp string, price int")
    assert_rows(
        distributions.histogram(df, "price", ["grp"], bins=3),
        [
            ("wide", 1, 0.0, 3.0, 2),
            ("wide", 2, 3.0, 6.0, 0),
            ("wide", 3, 6.0, 9.0, 2),
            ("flat", 1, 5.0, 5.0, 2),
        ],
    )


def test_paired_statistics_are_shift_invariant_and_null_when_undefined(spark):
    pairs = [(1.0, 2.0), (2.0, 6.0), (3.0, 4.0)]
    data = [("plain", x, y) for x, y in [*pairs, (float("nan"), 1.0), (1.0, None)]]
    data += [("offset", x + 1e6, y) for x, y in pairs]
    data += [("upright", 0.1, y) for _, y in pairs] + [
        ("level", x, 0.1) for x, _ in pairs
    ]
    df = spark.createDataFrame(
        [*data, ("single", 1.0, 1.0)], "grp string, a double, b double"
    )
    assert_rows(
        paired_statistics(df, "a", "b", ["grp"]),
        [
            ("plain", 3, 2.0, 4.0, 1.0, 2.0, 0.5, 1.0),
            ("offset", 3, 1e6 + 2, 4.0, 1.0, 2.0, 0.5, 1.0),
            ("upright", 3, 0.1, 4.0, 0.0, 2.0, None, None),
            ("level", 3, 2.0, 0.1, 1.0, 0.0, None, 0.0),
            ("single", 1, 1.0, 1.0, None, None, None, None),
        ],
    )


def test_sum_numeric_columns_skips_strings_and_group_keys(spark):
    data = [(1, "x", 2, None), (1, "y", 3, None)]
    df = spark.createDataFrame(data, "key int, text string, `a.b` int, unknown double")
    assert_rows(sum_numeric_columns(df, ["key"]), [(1, 5, None)])
