"""Filter and rollup operators for dashboard filters and drill-downs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    lit,
    size,
    when,
)

from bonebed.functions.numbers import percent
from bonebed.functions.predicates import all_of
from bonebed.operators.joins import lookup_join
from bonebed.sources.scratch import materialize

# Display labels for a rolled-up dimension and for a null value.
ALL = "(all)"
BLANK = "(blank)"


def expand_grouping_sets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replicate each row for every grouping set in the cube of ``columns``. Pre-aggregate ``df`` first."""
    for name in columns:
        df = df.withColumn(name, explode(array(coalesce(name, lit(BLANK)), lit(ALL))))
    return df


def filter_by_selection(df: DataFrame, **filters: Sequence[str] | None) -> DataFrame:
    """Keep rows that match a selected value in every given column. Empty or None filters are ignored."""
    return df.filter(
        all_of(col(name).isin(*values) for name, values in filters.items() if values)
    )


def match_selections(
    df: DataFrame, selections: DataFrame, key: str, filter_columns: Mapping[str, str]
) -> DataFrame:
    """Apply ``filter_by_selection`` for a table of selections, returning each match with its selection's ``key``.

    ``filter_columns`` maps columns of ``df`` to the array columns that hold the selected values. Each selection
    is exploded into patterns with null as a wildcard, and rows are equi-joined to the patterns they match.
    The cost therefore scales with the number of matches rather than with rows times selections.
    """
    patterns, probes = selections, df
    pattern_cols = [f"_pattern_{name}" for name in filter_columns]
    wildcard = array(lit(None).cast("string"))
    for pattern_col, (name, array_col) in zip(pattern_cols, filter_columns.items()):
        values = when(
            size(array_col) > 0, array_distinct(array_compact(array_col))
        ).otherwise(wildcard)
        patterns = patterns.withColumn(pattern_col, explode(values))
        probes = probes.withColumn(
            pattern_col, explode(array_union(array(name), wildcard))
        )
    return lookup_join(
        probes,
        materialize(patterns.select(key, *pattern_cols)),
        pattern_cols,
        "inner",
        null_safe=True,
    ).drop(*pattern_cols)


def rollup_hierarchy(
    df: DataFrame, by: Sequence[str], levels: Sequence[str], distinct: str
) -> DataFrame:
    """Compute subtotals for every prefix of a hierarchy of non-null labels.

    Each node has its depth, row count, distinct count of the ``distinct`` column, and parent_pct, its
    percentage of the parent's row count.
    """
    grouping_sets = [[*by, *levels[:depth]] for depth in range(len(levels) + 1)]
    nodes = df.groupingSets(grouping_sets, *by, *levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        count("*").alias("rows"),
        count_distinct(distinct).alias("distinct_values"),
    )
    nodes = materialize(nodes)

    def path_prefix(length: Column) -> Column:
        return when(length >= 0, F.slice(array(*levels), 1, length)).alias("_parent")

    parents = nodes.filter(col("depth") < len(levels)).select(
        *by, path_prefix(col("depth")), col("rows").alias("_whole")
    )
    children = lookup_join(
        nodes.select("*", path_prefix(col("depth") - 1)), parents, [*by, "_parent"]
    )
    parent_pct = percent("rows", "_whole").alias("parent_pct")
    return children.select(*by, "depth", *levels, "rows", "distinct_values", parent_pct)
