"""Sort and rank rows by key, dropping rows whose key is unique."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce

from bonebed.llm.frames import Batches, map_batches, stored
from bonebed.sources.scratch import release

# Number of low bits in a rank that hold the key's position within its partition. The high bits hold the partition id.
_POSITION_BITS = 36


class DuplicateKeyRanks:
    """Ranks duplicate keys. ``rows`` holds the rows with a non-unique key, with ``rank`` replacing the key columns.

    Equal keys get equal ranks. Ranks increase with the key but are not consecutive. The input is range-partitioned
    evenly, with ``spread_by`` splitting skewed keys across partitions, and each partition is ranked independently.
    Only the first and last key of each partition are collected, to reconcile keys that cross partition boundaries.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], spread_by: str):
        payload_types = {name: dtype for name, dtype in df.dtypes if name not in key}
        output_types = {
            **payload_types,
            "rank": "long",
            "shared": "boolean",
            "border_key": "string",
        }
        schema = ", ".join(f"{name} {dtype}" for name, dtype in output_types.items())
        sorted_df = df.repartitionByRange(*key, spread_by).sortWithinPartitions(*key)
        self._table = stored(
            map_batches(sorted_df, partial(_rank_partition, key=list(key)), schema)
        )
        with_corrections = self._table.join(
            broadcast(_compute_boundary_corrections(self._table)), "rank", "left"
        )
        duplicates = with_corrections.filter("shared OR first_rank IS NOT NULL")
        self.rows = duplicates.select(
            *payload_types, coalesce("first_rank", "rank").alias("rank")
        )

    def release(self) -> None:
        release(self._table)


def _rank_partition(batches: Batches, key: list[str]) -> Batches:
    """Rank the keys of a sorted partition, keeping rows with duplicate keys plus the first and last row."""

    def get_key(batch: pa.RecordBatch | None, index: int) -> str | None:
        return (
            None
            if batch is None
            else repr([batch[name][index].as_py() for name in key])
        )

    rank = TaskContext.get().partitionId() << _POSITION_BITS
    prev_key = None
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        first_key = get_key(batch, 0)
        last_key = get_key(batch, -1)
        next_key = get_key(next_batch, 0)
        matches = [
            pc.equal(batch[name][1:], batch[name][:-1]).to_numpy(zero_copy_only=False)
            for name in key
        ]
        same_as_prev = np.concatenate(
            [[first_key == prev_key], np.all(matches, axis=0), [last_key == next_key]]
        )
        ranks = rank + np.cumsum(~same_as_prev[:-1])
        is_duplicate = same_as_prev[:-1] | same_as_prev[1:]
        boundary_keys = [None] * len(batch)
        if prev_key is None:
            boundary_keys[0] = first_key
        if next_key is None:
            boundary_keys[-1] = last_key
        payload = {name: batch[name] for name in batch.column_names if name not in key}
        ranked = pa.record_batch(
            {
                **payload,
                "rank": ranks,
                "shared": is_duplicate,
                "border_key": pa.array(boundary_keys, "str"),
            }
        )
        yield ranked.filter(pc.or_(ranked["shared"], ranked["border_key"].is_valid()))
        rank, prev_key = ranks[-1], last_key


def _compute_boundary_corrections(ranked: DataFrame) -> DataFrame:
    """Map each rank of a key that spans partitions to its first rank. Returns at most two rows per partition."""
    boundaries = (
        ranked.filter("border_key IS NOT NULL").select("rank", "border_key").collect()
    )
    runs = [
        [rank for rank, _ in rows]
        for _, rows in groupby(sorted(set(boundaries)), lambda row: row.border_key)
    ]
    corrections = [
        {"rank": rank, "first_rank": run[0]}
        for run in runs
        if len(run) > 1
        for rank in run
    ]
    table = pa.Table.from_pylist(
        corrections, pa.schema({"rank": pa.int64(), "first_rank": pa.int64()})
    )
    return ranked.sparkSession.createDataFrame(table)
