"""Exact nearest-neighbour search on planar 32-bit integer coordinates.

A single-resolution grid join produces too many pairs in dense areas and no match for isolated
points. This search uses progressively finer grids instead. At each level, a query point keeps only
the few cells that could contain its nearest neighbour (Roussopoulos, Kelley and Vincent, 1995). It
is compared with individual candidates only once every cell is within the maximum leaf size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.names import column
from tallyhouse.operators.joins import (
    join_lookup,
    with_global_aggregates,
    can_broadcast,
)
from tallyhouse.operators.rows import repartition_for_compute
from tallyhouse.operators.snapshots import Snapshot, checkpoint, snapshot

# Each level splits a cell into 8 x 8 child cells, until no cell has more than 64 candidates.
_BITS_PER_LEVEL = 3
_MAX_LEAF_SIZE = 64

# Tolerance for floating-point bound comparisons, so the true nearest neighbour is never pruned.
_TOLERANCE_FACTOR = 1 + 1e-12

_BOUNDING_BOX_EXPRS = [
    "min(x) AS west",
    "max(x) AS east",
    "min(y) AS south",
    "max(y) AS north",
]
_DISTANCE_BOUND_FUNCTIONS = ("least", "greatest")


def nearest_neighbour(
    df: DataFrame, candidates: DataFrame, x: str, y: str, label: str
) -> DataFrame:
    """Add the ``label`` of each row's ``nearest`` candidate and the ``distance`` to it.

    The search radius is unlimited, and ties are broken by the smallest label. Both columns are null
    if the row is missing a coordinate or there are no candidates.
    """
    coords = {"_x": column(x).cast("bigint"), "_y": column(y).cast("bigint")}
    has_coords = "_x IS NOT NULL AND _y IS NOT NULL"
    query_df = df.withColumns(coords)
    sites = snapshot(
        candidates.withColumns(coords)
        .filter(has_coords)
        .groupBy(F.col("_x").alias("x"), F.col("_y").alias("y"))
        .agg(F.min(column(label)).alias("label")),
        west=F.expr("coalesce(min(x), 0)"),
        south=F.expr("coalesce(min(y), 0)"),
        width=F.expr("coalesce(greatest(max(x) - min(x), max(y) - min(y)), 0)"),
    )
    candidate_pairs = _find_nearest_sites(
        repartition_for_compute(
            query_df.select(*coords).filter(has_coords).distinct(), list(coords)
        ),
        sites,
    )

    squared_distance = " + ".join(
        f"decimal({axis} - _{axis}) * decimal({axis} - _{axis})" for axis in "xy"
    )
    nearest_df = (
        candidate_pairs.groupBy(*coords)
        .agg(F.expr(f"min(struct({squared_distance} AS squared, label)) AS best"))
        .selectExpr(*coords, "best.label AS nearest", "sqrt(best.squared) AS distance")
    )
    return join_lookup(query_df, nearest_df, list(coords)).drop(*coords)


def _find_nearest_sites(query_points: DataFrame, sites: Snapshot) -> DataFrame:
    """Pair each query point with its nearest sites, within floating-point tolerance."""

    def build_cell_exprs(shift_bits: int, prefix: str) -> list[str]:
        return [
            f"shiftright(x - ({sites.metrics['west']}), {shift_bits}) AS {prefix}_x",
            f"shiftright(y - ({sites.metrics['south']}), {shift_bits}) AS {prefix}_y",
        ]

    frontier = query_points
    cell_bits = sites.metrics["width"].bit_length()
    max_sites_per_cell = sites.row_count
    while max_sites_per_cell > _MAX_LEAF_SIZE:
        child_bits = cell_bits - _BITS_PER_LEVEL
        child_cells = snapshot(
            sites.rows.groupBy(
                *map(
                    F.expr,
                    [
                        *build_cell_exprs(cell_bits, "cell"),
                        *build_cell_exprs(child_bits, "part"),
                    ],
                )
            ).agg(F.count("*").alias("sites"), *map(F.expr, _BOUNDING_BOX_EXPRS)),
            crowd=F.max("sites"),
        )
        frontier = _expand_and_prune(frontier, child_cells).selectExpr(
            "_x", "_y", "part_x AS cell_x", "part_y AS cell_y"
        )
        cell_bits = child_bits
        max_sites_per_cell = child_cells.metrics["crowd"]

    point_boxes = sites.rows.selectExpr(
        "*",
        *build_cell_exprs(cell_bits, "cell"),
        "x AS west",
        "x AS east",
        "y AS south",
        "y AS north",
    )
    return _expand_and_prune(frontier, sites.projected(point_boxes))


def _expand_and_prune(frontier: DataFrame, boxes: Snapshot) -> DataFrame:
    """Expand each query point's cells and prune boxes that cannot contain its nearest site.

    Every edge of a bounding box touches a site, which gives an upper bound (MINMAXDIST) on the
    distance to the nearest site in that box.
    """
    near_x, far_x = (
        f"double({func}(abs(_x - west), abs(_x - east)))"
        for func in _DISTANCE_BOUND_FUNCTIONS
    )
    near_y, far_y = (
        f"double({func}(abs(_y - south), abs(_y - north)))"
        for func in _DISTANCE_BOUND_FUNCTIONS
    )
    gap_x = "greatest(west - _x, _x - east, 0D)"
    gap_y = "greatest(south - _y, _y - north, 0D)"
    bounds_df = _expand_frontier(frontier, boxes).selectExpr(
        "*",
        f"{_squared_distance_expr(gap_x, gap_y)} AS at_least",
        f"least({_squared_distance_expr(near_x, far_y)}, {_squared_distance_expr(far_x, near_y)}) AS at_most",
    )
    min_upper_bound = F.min("at_most").over(Window.partitionBy("_x", "_y"))
    return bounds_df.withColumn("best", min_upper_bound).filter(
        F.col("at_least") <= F.col("best") * _TOLERANCE_FACTOR
    )


def _expand_frontier(frontier: DataFrame, boxes: Snapshot) -> DataFrame:
    """Join query points to the boxes in their cells, or to all boxes (at most 64) at the root."""
    if "cell_x" not in frontier.columns:
        with_boxes = with_global_aggregates(
            frontier, boxes.rows, boxes=F.collect_list(F.struct("*"))
        )
        return with_boxes.select(*frontier.columns, F.inline("boxes"))
    if not can_broadcast(boxes):
        frontier = checkpoint(frontier)  # A salted join reads the frontier twice.
    return join_lookup(frontier, boxes, ["cell_x", "cell_y"], "inner")


def _squared_distance_expr(dx: str, dy: str) -> str:
    return f"{dx} * {dx} + {dy} * {dy}"
