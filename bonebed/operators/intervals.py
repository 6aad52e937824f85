"""Sweep-line operators on closed intervals that avoid pairwise comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, stack

from bonebed.operators.comparison import ComparisonGroups
from bonebed.operators.ordering import with_preceding_aggregates


def count_overlaps(
    df: DataFrame, groups: ComparisonGroups, by: Sequence[str], low: str, high: str
) -> DataFrame:
    """Count overlapping interval pairs between the two comparison groups, for each ``by`` key present in both.

    When two intervals overlap, one starts while the other is open, so at each start the sweep adds the other
    group's open intervals. Starts are processed before ends at the same point because touching intervals overlap.
    """
    first, second = groups.labels
    endpoints = stack(lit(2), col(low), lit(1), col(high), lit(-1)).alias(
        "point", "step"
    )
    events = (
        df.select(*by, groups.column, endpoints)
        .withColumn("start", greatest("step", lit(0)))
        .groupBy(*by, "point")
        .agg(*groups.totals("start", "starts"), *groups.totals("step", "steps"))
    )
    sweep = with_preceding_aggregates(
        events,
        by,
        ["point"],
        sums=dict(zip(groups.names("open"), groups.names("steps"))),
    )
    first_starts = col(f"{first}_starts")
    second_starts = col(f"{second}_starts")
    pair_count = first_starts * (
        col(f"{second}_open") + second_starts
    ) + second_starts * col(f"{first}_open")
    group_sizes = [
        F.sum(starts).alias(name)
        for starts, name in zip(groups.names("starts"), groups.names())
    ]
    return (
        sweep.groupBy(*by)
        .agg(*group_sizes, F.sum(pair_count).alias("overlapping_pairs"))
        .filter(groups.both_present())
    )


def summarize_coverage(
    df: DataFrame, by: Sequence[str], low: str, high: str
) -> DataFrame:
    """Summarize the union of each group's intervals: bounds, disjoint segment count, covered length and longest gap."""
    intervals = df.groupBy(*by, low, high).agg(count("*").alias("rows"))
    sweep = with_preceding_aggregates(
        intervals, by, [low, high], maxima={"reached": high}
    )
    gap = col(low) - col("reached")
    newly_covered = col(high) - greatest(low, "reached")
    return sweep.groupBy(*by).agg(
        F.sum("rows").alias("rows"),
        F.min(low).alias("lowest"),
        F.max(high).alias("highest"),
        (count_if(gap > 0) + 1).alias("stretches"),
        F.sum(greatest(newly_covered, lit(0.0))).alias("covered"),
        F.max(greatest(gap, lit(0.0))).alias("longest_gap"),
    )
