"""Expressions for normalizing text labels and handling missing values: null, 'Unknown' and placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    nullif,
    substr,
    substring,
    trim,
    upper,
    when,
)

from bonebed.functions import ColumnOrName, as_column

# The fill value for missing labels, and the prefix and suffix of the source's placeholder for a missing rank.
UNKNOWN = "Unknown"
PLACEHOLDER_START = "NO_"
PLACEHOLDER_END = "_SPECIFIED"


def is_known(label: ColumnOrName) -> Column:
    """Return true for labels other than 'Unknown'. Null labels evaluate to null, so a filter drops them."""
    return as_column(label) != UNKNOWN


def nullify_unknown(label: ColumnOrName) -> Column:
    """Replace 'Unknown' with null so that it is excluded from counts."""
    return nullif(as_column(label), lit(UNKNOWN))


def is_placeholder(label: ColumnOrName, any_case: bool = False) -> Column:
    """Return true for placeholder values such as NO_ORDER_SPECIFIED."""
    label = as_column(label)
    if any_case:
        return label.contains("_") & is_placeholder(upper(label))
    has_min_length = length(label) >= len(PLACEHOLDER_START + PLACEHOLDER_END)
    return (
        label.startswith(PLACEHOLDER_START)
        & label.endswith(PLACEHOLDER_END)
        & has_min_length
    )


def nullify_placeholder(label: ColumnOrName, any_case: bool = False) -> Column:
    """Replace placeholder values with null."""
    return when(~is_placeholder(label, any_case), as_column(label))


def trim_to_null(label: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(as_column(label)), lit(""))


def capitalize_label(label: ColumnOrName) -> Column:
    """Upper-case the first character and lower-case the rest, including subsequent words."""
    label = as_column(label)
    return concat(upper(substring(label, 1, 1)), lower(substr(label, lit(2))))
