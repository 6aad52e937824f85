"""Aggregate expressions with deterministic tie-breaking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when

from bonebed.functions import ColumnOrName, as_column


def top_label_by_weight(label: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the non-null label with the highest weight, breaking ties by the smallest label."""
    label = as_column(label)
    sort_key = struct((-as_column(weight)).alias("lightness"), label.alias("label"))
    return F.min(when(label.isNotNull(), sort_key))["label"]


def sum_or_zero(column: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the column, optionally over only the rows matching ``where``, returning zero instead of null."""
    column = as_column(column)
    return coalesce(F.sum(column if where is None else when(where, column)), lit(0))
