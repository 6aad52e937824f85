"""Frequency tables. Ties are always broken by label so that rankings are deterministic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    stack,
    struct,
    when,
)

from bonebed.functions import as_column
from bonebed.functions.aggregates import top_label_by_weight
from bonebed.operators.ordering import top_k_per_group, with_preceding_aggregates

# Either column names, or a mapping from output name to expression.
Labels = Sequence[str] | Mapping[str, Column]


def _frequency_sort_keys(label: str = "label") -> list[Column]:
    return [desc("n"), asc_nulls_last(label)]


def melt(
    df: DataFrame,
    labels: Labels,
    keep: Sequence[str],
    name: str = "column_name",
    value: str = "label",
) -> DataFrame:
    """Unpivot to one row per input row and label column, so that a single aggregation covers all label columns."""
    expressions = (
        labels
        if isinstance(labels, Mapping)
        else {column: as_column(column) for column in labels}
    )
    stack_args = [
        arg
        for column, label in expressions.items()
        for arg in (lit(column), label.cast("string"))
    ]
    return df.select(
        *keep, stack(lit(len(expressions)), *stack_args).alias(name, value)
    )


def value_counts(
    df: DataFrame, labels: Labels, by: Sequence[str] = (), keep_null: bool = False
) -> DataFrame:
    """Return the row count, n, for each column_name and label."""
    counts = (
        melt(df, labels, by)
        .groupBy(*by, "column_name", "label")
        .agg(count("*").alias("n"))
    )
    return counts if keep_null else counts.filter("label IS NOT NULL")


def top_values(
    df: DataFrame,
    labels: Labels,
    k: int,
    by: Sequence[str] = (),
    keep_null: bool = False,
) -> DataFrame:
    """Return the ``k`` most frequent labels of each column, with their rank_no."""
    return top_k_per_group(
        value_counts(df, labels, by, keep_null),
        _frequency_sort_keys(),
        k,
        [*by, "column_name"],
    )


def rank_values(df: DataFrame, labels: Labels, by: Sequence[str] = ()) -> DataFrame:
    """Return all labels of each column with their rank_no, regardless of cardinality."""
    counts = value_counts(df, labels, by)
    ranked = with_preceding_aggregates(
        counts, [*by, "column_name"], _frequency_sort_keys(), sums={"rank_no": lit(1)}
    )
    return ranked.withColumn("rank_no", col("rank_no") + 1)


def filter_top_values(
    df: DataFrame, column: str, k: int, exclude: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows whose value is among the column's ``k`` most frequent, ignoring nulls and ``exclude``."""
    eligible = df.filter(col(column).isNotNull() & ~col(column).isin(*exclude))
    top_k = (
        eligible.groupBy(column)
        .agg(count("*").alias("n"))
        .orderBy(*_frequency_sort_keys(column))
        .limit(k)
    )
    return df.join(broadcast(top_k), column, "left_semi").select(df.columns)


def compute_composition(
    df: DataFrame, label: str, k: int, dimension: str, values: Sequence[str]
) -> DataFrame:
    """Break down the counts of the overall top ``k`` labels by the given ``values`` of the ``dimension`` column.

    An empty combination has a count of zero, but a value with none of the top labels gets null for all of them.
    """
    counts = [
        struct(
            lit(value).alias(dimension), count_if(col(dimension) == value).alias("n")
        )
        for value in values
    ]
    per_label = (
        df.dropna(subset=label)
        .groupBy(label)
        .agg(count("*").alias("n"), array(*counts).alias("_shares"))
    )
    breakdown = top_k_per_group(per_label, _frequency_sort_keys(label), k).select(
        label, "rank_no", inline("_shares")
    )
    return breakdown.withColumn(
        "n", when(F.sum("n").over(Window.partitionBy(dimension)) > 0, col("n"))
    )


def find_conflicting_values(
    df: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Return keys with multiple distinct non-null values, the majority value, and majority and dissenting row counts."""
    counts = (
        df.dropna(subset=value_col).groupBy(*key, value_col).agg(count("*").alias("n"))
    )
    key_stats = counts.groupBy(*key).agg(
        count("*").alias("distinct_values"),
        top_label_by_weight(value_col, "n").alias("majority_value"),
        F.max("n").alias("majority_rows"),
        (F.sum("n") - F.max("n")).alias("dissenting_rows"),
    )
    return key_stats.filter("distinct_values > 1")
