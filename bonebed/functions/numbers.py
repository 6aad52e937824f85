"""Numeric expressions for reports: percentages, rounding, midpoints, classification and binning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import ceil, floor, lit, pmod, rint, try_divide, when

from bonebed.functions import ColumnOrName, as_column


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator * 100``, unrounded, or null if the denominator is zero."""
    return try_divide(as_column(numerator), as_column(denominator)) * 100


def round_half_even(value: ColumnOrName, digits: int) -> Column:
    """Scale, round half to even, and scale back, as numpy and pandas do."""
    scale = 10**digits
    return rint(as_column(value) * scale) / scale


def midpoint(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the mean of two bounds, or null if either is null."""
    return (as_column(left) + as_column(right)) / 2


def classify(
    value: ColumnOrName, lower_bounds: Mapping[str, float], default: str
) -> Column:
    """Return the label with the highest lower bound <= ``value``, or ``default`` for null or unmatched values."""
    value = as_column(value)
    label = lit(default)
    for name in sorted(lower_bounds, key=lower_bounds.get):
        label = when(value >= lower_bounds[name], name).otherwise(label)
    return label


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round down, towards negative infinity, to an integer multiple of ``step``."""
    floored = floor(as_column(value))
    return (floored - pmod(floored, step)).try_cast("int")


@dataclass(frozen=True)
class Bins:
    """Equal-width bins from ``start`` to ``end``, left-open and right-closed, labelled by their lower edge."""

    start: int
    end: int
    width: int

    @property
    def labels(self) -> list[int]:
        return list(range(self.start, self.end, self.width))

    def of(self, value: ColumnOrName) -> Column:
        """Return the label of the bin containing the value, or null if it is out of range."""
        value = as_column(value)
        bin_index = ceil((value - self.start) / self.width) - 1
        return when(
            (value > self.start) & (value <= self.end),
            (bin_index * self.width + self.start).cast("int"),
        )
