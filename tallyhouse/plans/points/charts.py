"""Summary statistics, facets, downsampled points and trend curves for each (x, y) dataset."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import is_finite
from tallyhouse.operators.charts import with_line_residual, wrap_panels
from tallyhouse.operators.columns import rename
from tallyhouse.operators.joins import with_global_aggregates
from tallyhouse.operators.loess import loess_band, loess_trend
from tallyhouse.operators.reshape import unpivot_column_groups
from tallyhouse.operators.sampling import sample_per_group
from tallyhouse.operators.splines import spline_trend
from tallyhouse.operators.summaries import paired_statistics
from tallyhouse.operators.trends import linear_trend
from tallyhouse.sources.tables import read_table

DATASET_KEY = ["dataset"]
MAX_SCATTER_POINTS = 200
MIN_SPLINE_POINTS = 1000

# (slope, intercept) of each reference line that points are compared with.
REFERENCE_LINES = {"equality": (1.0, 0.0), "falling": (-0.5, 105.0)}


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the points of all datasets."""
    return read_table(spark, data_dir, "paired_points")


def paired_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means, standard deviations and correlation of x and y for each dataset."""
    statistics = paired_statistics(
        read_points(spark, data_dir), "x", "y", DATASET_KEY
    ).drop("slope")
    return rename(statistics, {"pair_count": "point_count", "correlation": "corr_x_y"})


def scatter_points_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take an unbiased sample of at most 200 finite points per dataset for a scatter plot."""
    finite_points = read_points(spark, data_dir).filter(is_finite("x") & is_finite("y"))
    return sample_per_group(
        finite_points, DATASET_KEY, "point_id", MAX_SCATTER_POINTS
    ).select(
        *DATASET_KEY,
        F.row_number()
        .over(Window.partitionBy(DATASET_KEY).orderBy("point_id"))
        .alias("slot"),
        F.col("group_size").alias("dataset_points"),
        "point_id",
        "x",
        "y",
        "point_name",
    )


def facet_wrap_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay out one facet panel per dataset on a grid, with shared axis ranges."""
    is_finite_point = is_finite("x") & is_finite("y")
    range_specs = {
        f"{axis}_{bound}": (axis, agg_func)
        for axis in "xy"
        for bound, agg_func in [("min", F.min), ("max", F.max)]
    }
    range_aggs = [
        agg_func(F.when(is_finite_point, F.col(axis))).alias(name)
        for name, (axis, agg_func) in range_specs.items()
    ]
    datasets = read_points(spark, data_dir).groupBy(DATASET_KEY)
    panels = wrap_panels(
        datasets.agg(F.count_if(is_finite_point).alias("point_count"), *range_aggs),
        "dataset",
    )
    return with_global_aggregates(
        panels.select(
            *DATASET_KEY, "panel_index", "panel_row", "panel_column", "point_count"
        ),
        panels,
        **{name: agg_func(name) for name, (_, agg_func) in range_specs.items()},
    )


def linear_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's linear fit and 95% confidence band, evaluated at 80 x values."""
    return linear_trend(read_points(spark, data_dir), "x", "y", DATASET_KEY)


def smooth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's LOESS curve, evaluated at 80 x values."""
    return loess_trend(read_points(spark, data_dir), "x", "y", DATASET_KEY)


def smooth_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's LOESS curve with its 95% confidence band."""
    return loess_band(read_points(spark, data_dir), "x", "y", DATASET_KEY)


def smooth_trend_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a penalised spline with a confidence band to each dataset of at least 1,000 points."""
    return spline_trend(
        read_points(spark, data_dir),
        "x",
        "y",
        DATASET_KEY,
        least_pairs=MIN_SPLINE_POINTS,
    )


def series_trend_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a penalised spline with a confidence band to each series in ``curve_points``.

    A series needs at least four finite points and two distinct x values.
    """
    series = read_table(spark, data_dir, "curve_points")
    return spline_trend(series, "x", "y", DATASET_KEY, least_pairs=4)


def reference_line_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's residual from each reference line, and which side it lies on."""
    line_coefficients = {
        name: {"slope": F.lit(slope), "intercept": F.lit(intercept)}
        for name, (slope, intercept) in REFERENCE_LINES.items()
    }
    points = read_points(spark, data_dir)
    point_line_pairs = unpivot_column_groups(
        points, ["point_id", *DATASET_KEY, "x", "y"], "line_name", line_coefficients
    )
    return with_line_residual(
        point_line_pairs, "x", "y", F.col("slope"), F.col("intercept")
    ).select("point_id", "line_name", *DATASET_KEY, "line_y", "gap", "side")
