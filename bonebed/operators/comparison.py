"""Compare two groups of rows by location and time. They share no join key, so rows are counted, never paired."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from bonebed.functions.aggregates import sum_or_zero
from bonebed.functions.predicates import all_of


@dataclass(frozen=True)
class ComparisonGroups:
    """Two groups of rows to compare. ``labels`` maps each group's output column prefix to its value in ``column``."""

    column: str
    labels: Mapping[str, str]

    def holds(self, prefix: str) -> Column:
        """Return a predicate matching the rows of the group with this prefix."""
        return col(self.column) == self.labels[prefix]

    def names(self, suffix: str = "occurrences") -> list[str]:
        return [f"{prefix}_{suffix}" for prefix in self.labels]

    def counts(self, suffix: str = "occurrences") -> list[Column]:
        """Return aggregate expressions that count the rows in each group."""
        return [
            count_if(self.holds(prefix)).alias(f"{prefix}_{suffix}")
            for prefix in self.labels
        ]

    def totals(self, weight: str, suffix: str = "occurrences") -> list[Column]:
        """Return aggregate expressions that sum the ``weight`` column for each group."""
        return [
            sum_or_zero(weight, where=self.holds(prefix)).alias(f"{prefix}_{suffix}")
            for prefix in self.labels
        ]

    def both_present(self, suffix: str = "occurrences") -> Column:
        """Return a predicate that is true when both groups have a positive count."""
        return all_of(col(name) > 0 for name in self.names(suffix))

    def presence(
        self, exclusive_labels: Sequence[str], suffix: str = "occurrences"
    ) -> Column:
        """Return 'both' if both counts are positive, otherwise the present group's entry in ``exclusive_labels``."""
        has_first = col(self.names(suffix)[0]) > 0
        return (
            when(self.both_present(suffix), "both")
            .when(has_first, exclusive_labels[0])
            .otherwise(exclusive_labels[1])
        )


def count_by_side(
    df: DataFrame, groups: ComparisonGroups, by: Sequence[str]
) -> DataFrame:
    """Count rows per ``by`` key, with one count column for each comparison group."""
    return df.groupBy(*by).agg(*groups.counts())


def count_co_occurrences(
    df: DataFrame, groups: ComparisonGroups, by: Sequence[str]
) -> DataFrame:
    """Return row counts for the ``by`` keys present in both groups, excluding keys that contain nulls."""
    return count_by_side(df.dropna(subset=list(by)), groups, by).filter(
        groups.both_present()
    )
