"""Streaming sources that read an inbox's Parquet files in place. The checkpoint tracks which have been processed."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.streaming import StreamingQuery

from bonebed.fossils.columns import DATASETS, RETAINED_TYPES, REVISION_TYPES
from bonebed.fossils.rules import build_cleaning_spec, dataset_type_of
from bonebed.operators.cleaning import clean, require_columns
from bonebed.schema import to_ddl
from bonebed.sources import files
from bonebed.sources.scratch import new_output_folder

Job = Callable[..., StreamingQuery]

BATCH_FILES = 10_000

# Split a backlog into about this many micro-batches, if it has enough files, to limit the work lost on failure.
_BACKLOG_BATCHES = 4


def clean_stream(
    spark: SparkSession, inbox: str, batch_files: int = BATCH_FILES
) -> DataFrame:
    """Stream the records of both downloads, applying the same cleaning rules as the batch jobs."""
    dataset_col = regexp_extract(
        "_metadata.file_path", rf".*/({'|'.join(DATASETS)})(?:\.parquet)?(?:/|$)", 1
    )
    raw_df = _read_stream(
        spark, inbox, DATASETS, RETAINED_TYPES, batch_files
    ).withColumn("dataset", dataset_col)
    return clean(
        raw_df.withColumn("dataset_type", dataset_type_of("dataset")),
        build_cleaning_spec(),
    )


def revision_stream(
    spark: SparkSession, inbox: str, batch_files: int = BATCH_FILES
) -> DataFrame:
    return _read_stream(spark, inbox, ["revisions"], REVISION_TYPES, batch_files)


def process_new_files(
    spark: SparkSession, job: Job, inbox: str, tables: Iterable[str], target: str | None
) -> str:
    """Run a streaming job over the tables' unprocessed files, and return its target path.

    Spark tracks files by path and would silently skip a rewritten one, so this raises ``FileExistsError`` instead.
    """
    target = target or new_output_folder(spark, "stream")
    files_df = files.list_data_files(spark, f"{inbox}/{_build_table_glob(tables)}")
    log_path = f"{target}/_checkpoint/files"
    if files.exists(spark, log_path):
        seen_files_df = spark.read.schema(files_df.schema).parquet(log_path)
        files_df = files_df.subtract(seen_files_df)
        if rewritten := files_df.join(seen_files_df, "path", "semi").first():
            raise FileExistsError(
                f"{rewritten.path} changed after it was streamed: deliver new rows as a new file"
            )
    batch_files = (
        min(math.ceil(files_df.count() / _BACKLOG_BATCHES), BATCH_FILES) or BATCH_FILES
    )
    files_df.write.parquet(log_path, mode="append")
    job(spark, inbox, target, batch_files=batch_files).awaitTermination()
    return target


def _read_stream(
    spark: SparkSession,
    inbox: str,
    tables: Iterable[str],
    types: dict[str, str],
    batch_files: int,
) -> DataFrame:
    for entry in files.list_matching_names(spark, inbox, _build_table_glob(tables)):
        if not files.list_data_files(spark, path := f"{inbox}/{entry}").isEmpty():
            df = spark.read.schema(to_ddl(types)).parquet(
                path, recursiveFileLookup=True
            )
            require_columns(
                df.drop(*files.find_missing_columns(df, path, recursive=True)),
                list(types),
                path,
            )
    # By default Spark ignores files that are more than a week older than the newest one.
    options = {
        "maxFileAge": "36500d",
        "maxFilesPerTrigger": batch_files,
        "recursiveFileLookup": True,
    }
    return (
        spark.readStream.schema(to_ddl(types))
        .options(**options)
        .parquet(f"{inbox}/{_build_table_glob(tables)}")
    )


def _build_table_glob(tables: Iterable[str]) -> str:
    """Build a glob pattern that matches the tables' files or folders, with or without a .parquet suffix."""
    return "{" + ",".join(f"{name},{name}.parquet" for name in tables) + "}"
