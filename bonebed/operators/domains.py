"""Densify reports so that every expected group appears, including empty groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

Axes = Mapping[str, Sequence[str | int]]


def build_domain(spark: SparkSession, axes: Axes) -> DataFrame:
    """Return the Cartesian product of the axis values, one row per combination."""
    combinations = spark.range(1, numPartitions=1)
    for name, values in axes.items():
        combinations = combinations.withColumn(name, explode(lit(list(values))))
    return combinations.select(*axes)


def aggregate_over_domain(df: DataFrame, axes: Axes, *aggregates: Column) -> DataFrame:
    """Aggregate by the axes, ensuring that every combination of axis values appears.

    Each group is padded with one extra row that is null in all other columns, so the aggregates must ignore
    nulls. For example, use ``count(column)`` rather than ``count(*)``.
    """
    padded = df.unionByName(
        build_domain(df.sparkSession, axes), allowMissingColumns=True
    )
    return padded.groupBy(*axes).agg(*aggregates)


def align_to_domain(report: DataFrame, axes: Axes, fill: int | None = 0) -> DataFrame:
    """Reindex a report to the domain: drop rows outside it, add missing rows and set numeric nulls to ``fill``."""
    aligned = build_domain(report.sparkSession, axes).join(report, list(axes), "left")
    return aligned if fill is None else aligned.fillna(fill)
