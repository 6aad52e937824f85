"""Exact statistics and histograms of numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from bonebed.operators.joins import lookup_join
from bonebed.operators.ordering import with_preceding_aggregates
from bonebed.operators.sizes import materialize_unless_broadcastable
from bonebed.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quantiles per non-empty column.

    Spark's exact ``percentile`` collects all of a column's distinct values in a single task. Here they are ranked
    in parallel, so each quantile becomes an ordinary aggregate: the maximum value up to a given rank.
    """
    group_keys = [*by, "column_name"]
    numeric_columns = [col(name).cast("double").alias(name) for name in columns]
    values = df.unpivot(list(by), numeric_columns, "column_name", "value").filter(
        "value IS NOT NULL"
    )
    counts = values.groupBy(*group_keys, "value").agg(count("*").alias("copies"))
    ranked = with_preceding_aggregates(
        counts, group_keys, ["value"], sums={"below": "copies"}
    )
    value, freq, preceding_count, n = map(col, ["value", "copies", "below", "n"])
    totals = ranked.groupBy(*group_keys).agg(
        F.sum(freq).alias("n"), (F.sum(value * freq) / F.sum(freq)).alias("mean_value")
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(when(preceding_count <= rank, value))

    def interpolate_quantile(fraction: float) -> Column:
        position = (n - 1) * fraction
        lower = get_value_at_rank(floor(position))
        upper = get_value_at_rank(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    sum_squares = when(F.min(value) == F.max(value), 0.0).otherwise(
        F.sum(freq * (value - col("mean_value")) ** 2)
    )
    return (
        lookup_join(
            ranked, materialize_unless_broadcastable(totals), group_keys, null_safe=True
        )
        .groupBy(totals.columns)
        .agg(
            sqrt(try_divide(sum_squares, n - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            *[
                interpolate_quantile(fraction).alias(name)
                for name, fraction in quantiles.items()
            ],
            F.max(value).alias("max_value"),
        )
    )


def histogram(
    df: DataFrame, column: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute an equal-width histogram of a column over each group's own range, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. A single-value range is padded by 0.5 per side.
    """
    values = df.select(
        struct(lit(column), *by).alias("_group"),
        col(column).cast("double").alias("value"),
    )
    values = values.filter("value IS NOT NULL")
    margin = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = materialize(
        values.groupBy("_group").agg(
            (F.min("value") - margin).alias("low"),
            (F.max("value") + margin).alias("high"),
        )
    )

    def get_bin_edge(index: Column) -> Column:
        lower_edge = col("low") + index * ((col("high") - col("low")) / bins)
        return when(index < bins, lower_edge).otherwise(col("high"))

    # Binary search the bin edges, since dividing by the bin width is prone to rounding errors.
    binned = lookup_join(values, ranges, ["_group"]).withColumn("bin_no", lit(0))
    for bit in reversed(range((bins - 1).bit_length())):
        candidate_bin = col("bin_no") + 2**bit
        should_advance = (candidate_bin < bins) & (
            get_bin_edge(candidate_bin) <= col("value")
        )
        binned = binned.withColumn(
            "bin_no", when(should_advance, candidate_bin).otherwise(col("bin_no"))
        )

    all_bins = ranges.withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
    grouped = binned.unionByName(all_bins, allowMissingColumns=True).groupBy(
        all_bins.columns
    )
    return grouped.agg(count("value").alias("n")).select(
        *[f"_group.{name}" for name in by],
        "bin_no",
        get_bin_edge(col("bin_no")).alias("lower"),
        get_bin_edge(col("bin_no") + 1).alias("upper"),
        "n",
    )
