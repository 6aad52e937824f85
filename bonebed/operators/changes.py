"""Apply a change data capture (CDC) feed whose records may be late, out of order or duplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from bonebed.operators.joins import lookup_join


def latest_per_key(
    changes: DataFrame, key: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_columns``. Supports streaming DataFrames."""
    value_columns = [
        name for name in changes.columns if name not in (*key, *version_columns)
    ]
    latest = changes.groupBy(*key).agg(
        F.max(struct(*version_columns, *value_columns)).alias("_latest")
    )
    return latest.select(
        [name if name in key else f"_latest.{name}" for name in changes.columns]
    )


def replace_by_key(
    df: DataFrame, keys_to_delete: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Delete rows matching ``keys_to_delete`` and append ``new_rows``. Other rows are kept, including duplicates."""
    return lookup_join(df, keys_to_delete, keys_to_delete.columns, "anti").union(
        new_rows.select(df.columns)
    )
