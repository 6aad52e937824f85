"""Clean raw data: select columns, filter rows, fill nulls, standardize labels and deduplicate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from bonebed.functions.labels import is_placeholder, nullify_placeholder
from bonebed.functions.predicates import all_of, count_true
from bonebed.operators.joins import lookup_join
from bonebed.operators.measures import compute_measures
from bonebed.operators.sizes import fits_broadcast
from bonebed.schema import quoted
from bonebed.sources.scratch import materialize


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


@dataclass(frozen=True)
class Filter:
    """A named predicate that rows must satisfy. If ``only_for`` is set, it applies only to rows from that source."""

    name: str
    keeps: Column
    only_for: str | None = None


@dataclass(frozen=True)
class CleaningSpec:
    """Cleaning steps, in the order they are applied: columns to keep, filters, null fill values, derived columns.

    ``source_column`` identifies each row's source and is the last column in the output.
    """

    columns: Sequence[str]
    source_column: str
    filters: Sequence[Filter] = ()
    fills: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, Column] = field(default_factory=dict)

    def keeps(self) -> Column:
        """Combine all filters into one predicate. Spark constant-folds the source check if the source is a literal."""
        return all_of(
            (
                rule.keeps
                if rule.only_for is None
                else (col(self.source_column) != rule.only_for) | rule.keeps
            )
            for rule in self.filters
        )


def union_with_source(
    dfs_by_source: Mapping[str, DataFrame], source_column: str
) -> DataFrame:
    """Union the DataFrames by column name, adding each one's source label as the first column."""
    tagged_dfs = [
        df.select(lit(source).alias(source_column), "*")
        for source, df in dfs_by_source.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def require_columns(
    df: DataFrame, columns: Sequence[str], input_name: str = "the input"
) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks the columns {', '.join(missing)}"
        )


def clean(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Apply a cleaning spec row by row, without a shuffle. Supports streaming DataFrames."""
    require_columns(df, [*spec.columns, spec.source_column])
    filtered = df.filter(spec.keeps())
    filled = filtered.fillna(dict(spec.fills)) if spec.fills else filtered
    derived_columns = [expr.alias(name) for name, expr in spec.derived.items()]
    return filled.select(*spec.columns, *derived_columns, spec.source_column)


def compute_filter_funnel(df: DataFrame, spec: CleaningSpec, source: str) -> DataFrame:
    """Compute each filter's input, removed and output row counts for the rows of one source."""
    steps = []
    rows_before = count("*")
    predicate = lit(True)
    for rule in spec.filters:
        if rule.only_for in (None, source):
            predicate = predicate & rule.keeps
            rows_after = count_if(predicate)
            steps.append(
                (
                    len(steps) + 1,
                    rule.name,
                    rows_before,
                    rows_before - rows_after,
                    rows_after,
                )
            )
            rows_before = rows_after
    return compute_measures(
        df, ["step_no", "step_name", "rows_before", "rows_removed", "rows_after"], steps
    )


def placeholders_to_null(
    df: DataFrame, columns: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Replace placeholders in ``columns`` with null. ``count_as`` names a column for the per-row replacement count."""
    updates = {name: nullify_placeholder(name) for name in columns}
    if count_as:
        updates[count_as] = count_true(is_placeholder(name) for name in columns)
    return df.withColumns(updates)


def replace_labels(
    df: DataFrame, replacements: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Map spelling variants in ``columns`` to their preferred labels. Replacements are not applied transitively.

    ``replacements`` has one row per (label_column, spelling), with the preferred label.
    """
    result = df
    for name in columns:
        lookup = replacements.filter(col("label_column") == name).select(
            col("spelling").alias(name), "preferred"
        )
        result = lookup_join(result, lookup, [name], keys_like=df)
        result = result.withColumn(name, coalesce("preferred", name)).drop("preferred")
    return result


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a materialized DataFrame of the key values that occur in more than one row."""
    return materialize(
        df.groupBy(key).agg(count("*").alias("_rows")).filter("_rows > 1").select(key)
    )


def deduplicate_with_counts(
    df: DataFrame, count_as: str = "copies", near_key: str | None = None
) -> DataFrame:
    """Return the distinct rows with their occurrence counts. Nulls compare equal.

    ``near_key`` names a nearly unique column. Duplicate rows must share its value, so if its duplicated values
    are few enough to broadcast, all other rows skip the shuffle.
    """

    def count_occurrences(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*map(quoted, df.columns)).agg(count("*").alias(count_as))

    if near_key is None or not fits_broadcast(
        duplicate_keys := find_duplicate_keys(df, near_key)
    ):
        return count_occurrences(df)
    unique, candidates = (
        lookup_join(df, duplicate_keys, [near_key], how, null_safe=True)
        for how in ("anti", "semi")
    )
    return count_occurrences(candidates).union(unique.withColumn(count_as, lit(1)))
