"""Row predicates with explicit null handling."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit, when

from bonebed.functions import ColumnOrName, as_column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return reduce(
        operator.add,
        (when(condition, 1).otherwise(0) for condition in conditions),
        lit(0),
    )


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true when all of the columns are non-null."""
    return all_of(isnotnull(as_column(column)) for column in columns)


def in_range(column: ColumnOrName, low: float, high: float) -> Column:
    """Return true for values within the inclusive range. Filtering on it drops nulls."""
    return as_column(column).between(low, high)


def is_distinct_from(column: ColumnOrName, value: Column | str | float) -> Column:
    """Test for null-safe inequality. Unlike ``!=``, filtering on it keeps nulls."""
    return ~as_column(column).eqNullSafe(value)
