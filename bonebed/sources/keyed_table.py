"""Merge-on-read warehouse tables for frequent upserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from bonebed.operators.changes import latest_per_key
from bonebed.schema import Table
from bonebed.sources.warehouse import Load


@dataclass(frozen=True)
class KeyedTable:
    """A table in which the current row for each key is the one with the highest ``version``.

    An upsert appends only its own rows, so its cost scales with the batch rather than the table. Readers deduplicate
    by key, and superseded rows are dropped whenever the table's small folders are compacted.
    """

    table: Table
    key: Sequence[str]
    version: Sequence[str]

    def latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, self.version)

    def upsert(self, load: Load, updates_df: DataFrame) -> None:
        load.append(self.table.name, updates_df, condense=self.latest)

    def current(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return this table's latest row for each key, given all warehouse tables by name."""
        return self.latest(tables[self.table.name])
