"""World map layers of occurrences: all points, plus aggregated and sampled versions that render at any data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from bonebed.fossils.inputs import clean_rows
from bonebed.fossils.rules import grid_cell_columns
from bonebed.functions.geo import is_valid_coordinate
from bonebed.functions.numbers import percent
from bonebed.operators.sampling import sample_per_group

POINTS_PER_CELL = 20


def map_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct collections per dataset and one-degree grid cell."""
    points = (
        clean_rows(spark, data_dir)
        .filter(is_valid_coordinate())
        .withColumns(grid_cell_columns(degrees=1))
    )
    return points.groupBy("dataset_type", "lat_cell", "lng_cell").agg(
        count("*").alias("occurrences"),
        count_distinct("collection_no").alias("collections"),
    )


def map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with valid, missing and out-of-range coordinates by dataset, period and country."""
    row_count = count("*")
    located_count = count_if("has_valid_coords")
    mappable_count = count_if(is_valid_coordinate())
    return (
        clean_rows(spark, data_dir)
        .groupBy("dataset_type", "period_group", "cc")
        .agg(
            row_count.alias("occurrences"),
            (row_count - located_count).alias("missing_rows"),
            mappable_count.alias("mappable_rows"),
            (located_count - mappable_count).alias("out_of_range_rows"),
            percent(located_count, row_count).alias("coord_pct"),
        )
    )


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to twenty points per dataset and five-degree cell. Sparse cells keep all their points."""
    cell_columns = ["dataset_type", "lat_cell", "lng_cell"]
    point_columns = ["occurrence_no", "lat", "lng"]
    points = (
        clean_rows(spark, data_dir)
        .filter(is_valid_coordinate())
        .withColumns(grid_cell_columns())
        .select(*cell_columns, *point_columns)
    )
    sample = sample_per_group(points, cell_columns, POINTS_PER_CELL)
    return sample.select(
        *cell_columns,
        "draw_no",
        *point_columns,
        col("group_rows").alias("cell_points"),
        "weight",
    )


def build_map_layer(df: DataFrame) -> DataFrame:
    """Return one map point for each clean row with valid coordinates."""
    return df.filter(is_valid_coordinate()).select("lng", "lat", "dataset_type")


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all map points from both datasets as a single layer."""
    return build_map_layer(clean_rows(spark, data_dir))
