"""Intermediate tables and default outputs, stored in the shared folder set by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from bonebed.session import is_single_process
from bonebed.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[files.TemporaryFolder] | None] = ContextVar(
    "temporary_tables", default=None
)
_folder_by_df: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a single-process session may leave it unconfigured."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bonebed-"))
    return spark.sparkContext.getCheckpointDir()


def new_output_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique output path for a job that was given no target."""
    return f"{get_shared_folder(spark)}/bonebed-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a temporary Parquet table that is deleted on application exit, and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table supports
    column pruning and has a known size, so later joins can decide whether to broadcast it.
    ``spark`` is the session to read it with, and defaults to the DataFrame's own.
    """
    spark = spark or df.sparkSession
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    df.write.parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _folder_by_df[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files behind ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if (folder := _folder_by_df.pop(df, None)) is not None:
            folder.remove()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables materialized within the block on exit. DataFrames that read them must not outlive it."""
    folders: list[files.TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()
