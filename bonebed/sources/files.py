"""File utilities for any file system that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from contextlib import closing
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, bool_or, col, expr, xxhash64
from pyspark.sql.types import StructType

# One sentinel per type, near the top of its range so that it does not collide with real data.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "9223372036854775783L",
    "double": "1.7976931348623E308D",
    "string": "'\U0010ffff absent'",
    "timestamp": "TIMESTAMP '9999-12-30 01:02:03.456789Z'",
}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its file system scheme and no relative segments."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the folder's entries that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise ``FileExistsError`` rather than overwrite an existing target."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, so that readers never see a partial write."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TemporaryFolder:
    """A uniquely named folder that is deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/bonebed-temporary-{uuid.uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def find_missing_columns(
    df: DataFrame, path: str, recursive: bool = False
) -> list[str]:
    """Return the columns of ``df``, read from ``path``, that are missing from at least one of its Parquet files.

    Columns of types other than bigint, double, string and timestamp are checked in the first file only.
    """
    paths = df._jdf.inputFiles()
    missing = _find_missing_in_file(df, unquote(paths[0])) if len(paths) else []
    return (
        missing + _find_missing_in_any_file(df.drop(*missing), path, recursive)
        if len(paths) > 1
        else missing
    )


def _find_missing_in_file(df: DataFrame, path: str) -> list[str]:
    spark = df.sparkSession
    input_file_class = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    input_file = input_file_class.fromPath(
        _get_filesystem_and_path(spark, path)[1], spark._jsc.hadoopConfiguration()
    )
    with closing(
        getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
    ) as reader:
        schema = reader.getFileMetaData().getSchema()
        return [name for name in df.columns if not schema.containsField(name)]


def _find_missing_in_any_file(df: DataFrame, path: str, recursive: bool) -> list[str]:
    """Detect missing columns by reading with sentinel defaults and filtering for the sentinels.

    Parquet statistics let Spark skip the data of files that have every column.
    """
    schema, predicates = StructType(), {}
    for field in df.schema:
        if sentinel := _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString()):
            schema.add(
                field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}
            )
            predicates[field.name] = col(field.name) == expr(sentinel)
    if not predicates:
        return []
    filled_df = df.sparkSession.read.schema(schema).parquet(
        path, recursiveFileLookup=recursive
    )
    missing_flags = (
        filled_df.filter(reduce(or_, predicates.values()))
        .agg(*map(bool_or, predicates.values()))
        .first()
    )
    return [name for name, is_missing in zip(predicates, missing_flags) if is_missing]


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the path, length and modificationTime of every data file under the paths."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
        .drop("content")
    )


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a metadata fingerprint that changes when a data file under the paths is added, removed or rewritten."""
    files_df = list_data_files(spark, *paths)
    count, digest = files_df.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}-files-{(digest or 0) % 2**64:016x}"
