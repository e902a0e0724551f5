"""Read, compare and map area boundary editions."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import mercator_x, mercator_y
from tallyhouse.operators.columns import insert
from tallyhouse.operators.nearest import nearest_neighbour
from tallyhouse.operators.reconcile import compare_versions
from tallyhouse.operators.rows import append, filter_by_values, get_latest_records
from tallyhouse.operators.snapshots import checkpoint
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import read_table

OLD_EDITION, NEW_EDITION = 2018, 2020
MAP_LONGITUDES = (-3.0, 0.5)
MAP_LATITUDES = (51.0, 54.0)

BOUNDARY_SCHEMA = (
    "object_id bigint, area_code string, area_name string, longitude double, latitude double, "
    "shape_area double, shape_length double"
)


def read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the health areas for all editions."""
    return read_table(spark, data_dir, "health_areas")


def select_edition(areas_df: DataFrame, year: int, fields: Sequence[str]) -> DataFrame:
    """Select one edition's area codes and ``fields``, deduplicated by highest ``object_id``."""
    edition_df = filter_by_values(areas_df, "edition_year", year).select(
        "area_code", *fields, "object_id"
    )
    return get_latest_records(edition_df, ["area_code"], ["object_id"]).drop(
        "object_id"
    )


def read_boundary_editions(
    spark: SparkSession, source: str, *, multiline: bool = False
) -> DataFrame:
    """Read each edition's boundary files from a directory whose name ends in the year.

    Column order varies between editions and headers such as ``area18cd`` include the year, so
    each edition is read separately using its own header.
    """

    def normalise_header(header: str) -> str:
        match = re.fullmatch(r"area[0-9]{2}(cd|nm)", header)
        return {"cd": "area_code", "nm": "area_name"}[match[1]] if match else header

    edition_dfs = []
    for name in Folder(spark, source).names():
        if year_match := re.search(r"[0-9]+$", name):
            path = f"{source}/{name}"
            areas_df = read_csv(
                spark,
                path,
                BOUNDARY_SCHEMA,
                standard_name=normalise_header,
                multiline=multiline,
            )
            edition_dfs.append(
                insert(areas_df, "edition_year", F.lit(int(year_match[0])), 1)
            )
    if not edition_dfs:
        raise FileNotFoundError(f"No edition folders in {source}")
    return append(*edition_dfs)


def nearest_successors(areas_df: DataFrame) -> DataFrame:
    """Return the nearest current area for each retired code, with the distance between centres.

    In both editions, duplicate codes use the centre from the latest record, even if it is null.
    """
    centre_cols = ["easting", "northing"]
    old_df, current_df = (
        select_edition(areas_df, year, centre_cols)
        for year in (OLD_EDITION, NEW_EDITION)
    )
    retired_df = checkpoint(
        old_df.join(current_df.select("area_code"), "area_code", "left_anti")
    )
    return nearest_neighbour(
        retired_df, current_df, *centre_cols, "area_code"
    ).selectExpr("area_code", "nearest AS nearest_code", "distance AS distance_m")


def area_code_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify area codes as kept, retired or introduced, and flag renamed areas."""
    areas_df = read_areas(spark, data_dir)
    old_df, new_df = (
        select_edition(areas_df, year, ["area_name"])
        for year in (OLD_EDITION, NEW_EDITION)
    )
    changes_df = compare_versions(old_df, new_df, ["area_code"], "area_name")
    return changes_df.toDF(
        "area_code", "code_status", "old_name", "new_name", "renamed"
    )


def area_points_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the area centres inside the map's bounding box to Web Mercator metres."""
    in_bounds = F.col("longitude").between(*MAP_LONGITUDES)
    in_bounds &= F.col("latitude").between(*MAP_LATITUDES)
    return (
        read_areas(spark, data_dir)
        .filter(in_bounds)
        .select(
            "object_id",
            "edition_year",
            "area_code",
            mercator_x("longitude").alias("mercator_x"),
            mercator_y("latitude").alias("mercator_y"),
        )
    )


def retired_area_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest current area for each retired code, to plot old returns on the new map."""
    return nearest_successors(read_areas(spark, data_dir))
