"""Compute multiple aggregates over a table in a single pass and return them as rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, inline, lit, struct


def compute_measures(
    df: DataFrame,
    output_cols: Sequence[str],
    row_specs: Iterable[Sequence[Column | str | int]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and row spec. A spec holds a literal or an aggregate for each of ``output_cols``.

    The input is scanned once regardless of the number of specs. Without ``by``, empty input still yields every row.
    """
    row_structs = array(*[struct(*map(lit, spec)) for spec in row_specs])
    return (
        df.groupBy(*by)
        .agg(row_structs.alias("_lines"))
        .select(*by, inline("_lines").alias(*output_cols))
    )


def count_where(df: DataFrame, *conditions: Column) -> list[int]:
    """Eagerly count the rows that match each condition in a single pass."""
    return list(df.agg(*[count_if(condition) for condition in conditions]).first())
