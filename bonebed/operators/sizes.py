"""Broadcast and repartitioning decisions based on DataFrame size.

Spark's size statistic is measured for materialized tables and conservatively estimated for derived DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bonebed.sources.scratch import materialize

# Spark assigns at least 4 MB of files to a scan task, although text processing keeps a task busy with far less.
_MIN_BYTES_PER_CORE = 2**20
_MIN_BYTES_PER_TASK = 2**19


def estimate_size_in_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Tell whether ``df`` is within the session's limit, ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_in_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def materialize_unless_broadcastable(df: DataFrame) -> DataFrame:
    """Return ``df`` if it is known to be broadcastable; otherwise materialize it so planning uses its actual size."""
    return df if fits_broadcast(df) else materialize(df)


def repartition_if_small(df: DataFrame, *by: str) -> DataFrame:
    """Repartition a materialized table that is too small for its scan to use all cores. Larger ones are not shuffled."""
    size_bytes = estimate_size_in_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(size_bytes // _MIN_BYTES_PER_TASK, cores)
    return (
        df.repartition(num_partitions, *by)
        if num_partitions > 1 and size_bytes < cores * _MIN_BYTES_PER_CORE
        else df
    )
