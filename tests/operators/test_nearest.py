import math
import random

from tallyhouse.operators.nearest import nearest_neighbour
from tests.awkward import INT_MAX, INT_MIN
from tests.comparison import assert_rows


def assert_equals_brute_force(spark, origins, candidates):
    labelled = [(x, y, f"site {i}") for i, (x, y) in enumerate(candidates)]
    expected = []
    for x, y in origins:
        squared_distances = [
            ((x - a) ** 2 + (y - b) ** 2, label)
            for a, b, label in labelled
            if None not in (x, y, a, b)
        ]
        min_squared, label = min(squared_distances, default=(None, None))
        expected.append(
            (x, y, label, None if min_squared is None else math.sqrt(min_squared))
        )
    result = nearest_neighbour(
        spark.createDataFrame(origins, "x int, y int"),
        spark.createDataFrame(labelled, "x int, y int, label string"),
        "x",
        "y",
        "label",
    )
    assert_rows(result, expected)


def test_dense_clusters_and_outliers(spark, any_limits):
    rng = random.Random(4)

    def random_point():
        centre, stddev = rng.choice([(0, 15), (0, 15), (-40_000, 900), (0, 60_000)])
        return round(rng.gauss(centre, stddev)), round(rng.gauss(-centre, stddev))

    origins = [random_point() for _ in range(300)] + [
        (None, 1),
        (INT_MAX, INT_MIN),
        (3, 3),
        (3, 3),
    ]
    assert_equals_brute_force(
        spark, origins, [random_point() for _ in range(900)] + [(1, None)]
    )


def test_ties_on_grid_are_broken_by_smallest_label(spark):
    candidates = [(2 * x, 2 * y) for x in range(20) for y in range(20)]
    assert_equals_brute_force(
        spark, [(x + 1, y + 1) for x, y in candidates], candidates * 2
    )


def test_distinguishes_distances_beyond_float_precision(spark):
    candidates = [(INT_MAX, 1), (INT_MAX, 0), (INT_MAX, INT_MAX)]
    assert_equals_brute_force(spark, [(INT_MIN, 0)], candidates)


def test_no_candidates(spark):
    assert_equals_brute_force(spark, [(1, 1)], [(None, None)])
