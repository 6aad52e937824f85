"""Approximate aggregations using fixed-size sketches, for high-cardinality columns."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
)

from bonebed.operators.measures import compute_measures
from bonebed.operators.rollups import expand_grouping_sets
from bonebed.schema import quoted

# 2**14 registers give a standard error of 0.8%, in at most 16 KB per sketch.
REGISTER_BITS = 14


def approximate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return an estimate per column and percentile_no whose rank is within ``rank_error * n`` of the exact rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    accuracy = math.ceil(1 / rank_error)
    measures = [
        (
            name,
            count(name),
            percentile_approx(col(name).cast("double"), fractions, accuracy),
        )
        for name in columns
    ]
    summaries = compute_measures(df, ["column_name", "n", "estimates"], measures, by)
    exploded = summaries.select(
        "*", posexplode(lit(list(percentiles))).alias("index", "percentile_no")
    )
    return exploded.select(
        *by,
        "column_name",
        "percentile_no",
        "n",
        get("estimates", "index").alias("estimate"),
    )


def frequent_values(
    df: DataFrame, column: str, share: float, error: float, by: Sequence[str] = ()
) -> DataFrame:
    """Find heavy hitters: all values in at least ``share`` of the non-null rows, and none below ``share - error``.

    Each estimate is within ``error * rows`` of the true count. Runs in a single pass and shuffles only sketches.
    """
    # A frequent-items sketch that tracks m values has an error of at most 3.5 / m of the row count.
    max_items_tracked = math.ceil(8 / error)
    k = math.ceil(1 / (share - error))
    top_k = F.expr(f"approx_top_k({quoted(column)}, {k}, {max_items_tracked})")
    summary = (
        df.dropna(subset=column)
        .groupBy(*by)
        .agg(count("*").alias("rows"), top_k.alias("leaders"))
    )
    estimates = summary.select(*by, inline("leaders").alias(column, "estimate"), "rows")
    return estimates.filter(col("estimate") >= col("rows") * (share - error / 2))


def build_distinct_summaries(
    df: DataFrame, by: Sequence[str], exprs: Mapping[str, Column], count_as: str
) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of each expression's non-null values per group.

    Summaries from different batches can be stored together. ``merge_summaries`` merges all rows passed to it.
    """
    sketches = [
        hll_sketch_agg(expr, REGISTER_BITS).alias(name) for name, expr in exprs.items()
    ]
    return df.groupBy(*by).agg(count("*").alias(count_as), *sketches)


def merge_summaries(
    summaries: DataFrame, by: Sequence[str], count_as: str
) -> DataFrame:
    """Merge summaries into row counts and approximate distinct counts for every grouping set of ``by``."""
    sketch_cols = [name for name in summaries.columns if name not in (*by, count_as)]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_cols
    ]
    return (
        expand_grouping_sets(summaries, by)
        .groupBy(*by)
        .agg(F.sum(count_as).alias(count_as), *estimates)
    )
