"""Diversity and temporal turnover metrics over a category column. Null categories are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    expm1,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from bonebed.functions import ColumnOrName, as_column
from bonebed.operators.domains import Axes, aggregate_over_domain


def abundance(df: DataFrame, axes: Axes, output_col: str) -> DataFrame:
    """Count the rows for every combination of axis values, including zero counts."""
    return aggregate_over_domain(
        df.select(*axes, lit(1).alias(output_col)),
        axes,
        count(output_col).alias(output_col),
    )


def richness(
    df: DataFrame, category: ColumnOrName, axes: Axes, output_col: str
) -> DataFrame:
    """Return the exact distinct category count for every combination of axis values, including zero counts."""
    categories = df.select(*axes, as_column(category).alias(output_col))
    return aggregate_over_domain(
        categories, axes, count_distinct(output_col).alias(output_col)
    )


def compute_turnover(df: DataFrame, category: str, axes: Axes, age: str) -> DataFrame:
    """Compute sampled diversity, standing diversity, and first and last appearances per time bin.

    ``age`` names the time axis, where larger values are earlier. Standing diversity is a range-through count: a
    category counts in every bin from its first to its last appearance, whether or not it was sampled there.
    Each window partition holds at most one row per bin.
    """
    other_axes = [name for name in axes if name != age]
    category_window = Window.partitionBy(*other_axes, category)
    occurrences = df.select(*axes, category).dropna(subset=category).distinct()
    occurrences = occurrences.withColumns(
        {
            "_first": col(age) == F.max(age).over(category_window),
            "_last": col(age) == F.min(age).over(category_window),
        }
    )
    bins = aggregate_over_domain(
        occurrences,
        axes,
        count(category).alias("sampled"),
        count_if("_first").alias("first_appearances"),
        count_if("_last").alias("last_appearances"),
        count_if(col("_first") & col("_last")).alias("single_bin"),
    )
    cumulative_window = Window.partitionBy(*other_axes).orderBy(desc(age))
    survivor_count = F.sum(col("first_appearances") - col("last_appearances")).over(
        cumulative_window
    )
    return bins.withColumn("standing", survivor_count + col("last_appearances"))


def compute_rarefied_diversity(
    df: DataFrame, category: str, by: Sequence[str], sample_size: int
) -> DataFrame:
    """Compute diversity per group, corrected for sample size.

    expected_kinds is the exact expected number of categories in ``sample_size`` rows drawn without replacement
    (Hurlbert 1971), or null if the group has fewer rows. effective_kinds is the exponential of the Shannon entropy.
    """
    category_counts = (
        df.dropna(subset=category).groupBy(*by, category).agg(count("*").alias("n"))
    )
    # Equally abundant categories contribute equally. Grouping them caps each window partition at sqrt(2 * rows) rows.
    spectrum = category_counts.groupBy(*by, "n").agg(count("*").alias("kinds"))
    n = col("n")
    num_categories = col("kinds")
    total_rows = col("rows")
    spectrum = spectrum.withColumn(
        "rows", F.sum(n * num_categories).over(Window.partitionBy(*by))
    )

    draw_indexes = sequence(lit(0), lit(sample_size - 1))
    log_prob_absent = aggregate(
        draw_indexes, lit(0.0), lambda acc, i: acc + log1p(-n / (total_rows - i))
    )
    prob_present = when(total_rows - n < sample_size, 1.0).otherwise(
        -expm1(log_prob_absent)
    )
    return spectrum.groupBy(*by, "rows").agg(
        F.sum(num_categories).alias("kinds"),
        when(total_rows >= sample_size, F.sum(num_categories * prob_present)).alias(
            "expected_kinds"
        ),
        exp(-F.sum(num_categories * (n / total_rows) * log(n / total_rows))).alias(
            "effective_kinds"
        ),
    )
