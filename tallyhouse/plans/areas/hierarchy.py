"""Area reporting hierarchy: paths, rollups and row-level security for returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.access import filter_for_viewer, explode_by_viewer
from tallyhouse.operators.hierarchies import flatten_hierarchy, roll_up
from tallyhouse.operators.rows import filter_by_values, get_latest_records
from tallyhouse.plans.areas.boundaries import OLD_EDITION, select_edition, read_areas
from tallyhouse.plans.areas.returns import read_returns

EDGE_COLUMNS = ["area_code", "parent_code"]


def hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's root, depth and path within its edition, and flag broken parent chains."""
    area_keys = ["edition_year", "area_code"]
    areas_df = read_areas(spark, data_dir).select(
        *area_keys, "parent_code", "object_id"
    )
    edges_df = get_latest_records(areas_df, area_keys, ["object_id"])
    return flatten_hierarchy(edges_df, *EDGE_COLUMNS, by=["edition_year"]).selectExpr(
        *area_keys,
        "chain_status",
        "root AS root_code",
        "depth",
        "array_join(path, '|') AS area_path"
    )


def hierarchy_row_filter(
    spark: SparkSession, data_dir: str, viewer_code: str | None = None
) -> DataFrame:
    """List the returns visible to each area's manager, or only to ``viewer_code`` if given."""
    returns_df = read_returns(spark, data_dir).select(
        "org_code", "year_text", "topic", "item_count"
    )
    edges_df = select_edition(read_areas(spark, data_dir), OLD_EDITION, ["parent_code"])
    if viewer_code is None:
        return explode_by_viewer(
            returns_df, "org_code", edges_df, *EDGE_COLUMNS, name="viewer_code"
        )
    visible_df = filter_for_viewer(
        returns_df, "org_code", edges_df, *EDGE_COLUMNS, viewer_code
    )
    return visible_df.select(F.lit(viewer_code).alias("viewer_code"), "*")


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's own prescription item count and the total for its subtree."""
    items_df = (
        filter_by_values(read_returns(spark, data_dir), "topic", "prescriptions")
        .groupBy(F.col("org_code").alias("area_code"))
        .agg(F.sum("item_count").alias("items"))
    )
    edges_df = select_edition(read_areas(spark, data_dir), OLD_EDITION, ["parent_code"])
    totals_df = roll_up(
        edges_df.join(items_df, "area_code", "left"), *EDGE_COLUMNS, "items"
    )
    return totals_df.toDF("area_code", "covered_areas", "own_items", "covered_items")
