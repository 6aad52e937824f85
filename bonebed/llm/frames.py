"""Shared DataFrame helpers for row keys, preserving input columns and materializing intermediate results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    desc,
    lit,
    sha2,
    substring,
    transform,
    unhex,
)

import bonebed
from bonebed.operators.joins import lookup_join
from bonebed.operators.ordering import top_k_per_group
from bonebed.operators.sizes import fits_broadcast
from bonebed.sources import files
from bonebed.sources.scratch import materialize, get_shared_folder

Batches = Iterator[pa.RecordBatch]

_ARCHIVE_NAME = "bonebed-library.zip"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A key is hot if it has roughly 1,000 rows or more. Only the hottest keys can cause straggler tasks.
_HOT_KEY_SAMPLE_FRACTION = 0.01
_HOT_KEY_MIN_SAMPLE_ROWS = 10
_MAX_HOT_KEYS = 1_000

_lock = Lock()
# One stack per session, so that whichever thread finishes last restores the user's original setting.
_previous_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def short_digest(value: Column) -> Column:
    """Return the first 16 bytes of the value's SHA-256 digest."""
    return substring(unhex(sha2(value, 256)), 1, 16)


def row_key() -> Column:
    """Return the key for joining results back to input rows. Only rows with the same id and text share a key."""
    return short_digest(
        concat(
            coalesce(col("doc_id").cast("string"), lit("")), lit(":"), text_or_empty()
        )
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def stashed_column_names(rows: DataFrame) -> dict[str, str]:
    """Map the temporary names assigned by ``stash_columns`` to the original column names."""
    return {f"_own_{index}": name for index, name in enumerate(rows.columns)}


def stash_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Add working columns and give the input columns temporary names to avoid name collisions."""
    return rows.select(
        "*", *[value.alias(name) for name, value in working_cols.items()]
    ).toDF(*stashed_column_names(rows), *working_cols)


def restore_columns(
    stashed_df: DataFrame, rows: DataFrame, *col_names: str, **computed_cols: Column
) -> DataFrame:
    """Undo ``stash_columns``: select the columns of ``rows``, followed or replaced by the given result columns."""
    result_cols = {name: col(name) for name in col_names} | computed_cols
    input_cols = [
        col(stashed_name).alias(name)
        for stashed_name, name in stashed_column_names(rows).items()
        if name.lower() not in result_cols
    ]
    return stashed_df.select(
        *input_cols, *[value.alias(name) for name, value in result_cols.items()]
    )


def find_hot_keys(docs: DataFrame, key: Column) -> list:
    """Sample for hot values of a key derived from id and text. These affect only the query plan, never the results.

    Rows that share a key also share an id, so the text column is not read unless some id is frequent.
    """

    def find_frequent_values(value: Column) -> list:
        counts = (
            docs.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
            .groupBy(value.alias("value"))
            .count()
        )
        hot_keys = counts.filter(col("count") >= _HOT_KEY_MIN_SAMPLE_ROWS).orderBy(
            desc("count")
        )
        return [row.value for row in hot_keys.take(_MAX_HOT_KEYS)]

    return find_frequent_values(key) if find_frequent_values(col("doc_id")) else []


def build_keyed_texts(docs: DataFrame, copies_needed: int = 1) -> DataFrame:
    """Return the (row_key, doc_id, text as bytes) rows needed to compute one result per row_key.

    Each hot key is capped at ``copies_needed`` rows, the count beyond which more duplicates cannot change the result.
    """
    texts = docs.select(
        row_key().alias("row_key"),
        col("doc_id").cast("long"),
        text_bytes().alias("text"),
    )
    if not (hot_keys := find_hot_keys(docs, row_key())):
        return texts
    is_hot_key = col("row_key").isin(hot_keys)
    representatives = top_k_per_group(
        texts.filter(is_hot_key), ["doc_id"], copies_needed, by=["row_key"]
    )
    return texts.filter(~is_hot_key).union(
        stored(representatives.select(texts.columns))
    )


def join_results(
    docs: DataFrame, results: DataFrame, how: str = "left", **working_cols: Column
) -> DataFrame:
    """Stash the columns of ``docs`` and join ``results`` on ``row_key``, spreading hot keys across all tasks."""
    stashed_df = stash_columns(docs, row_key=row_key(), **working_cols)
    if fits_broadcast(results) or find_hot_keys(docs, row_key()):
        return lookup_join(stashed_df, results, ["row_key"], how)
    return stashed_df.join(results, "row_key", how)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and delete its shuffle files immediately instead of waiting for garbage collection."""
    spark = df.sparkSession
    with _lock:
        _previous_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        with _lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _previous_settings[spark].pop())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that takes Arrow arrays and returns an array of the same length."""
    ship_library(spark)
    return arrow_udf(lambda *arrays: func(*arrays), return_type)


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per application, so it does not have to be installed on them."""
    with _lock:
        # If the library is not a directory, it was submitted as an archive and is already on the executors.
        is_directory = Path(bonebed.__file__).is_file()
        if is_directory and not any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            path = f"{files.TemporaryFolder(spark, get_shared_folder(spark)).path}/{_ARCHIVE_NAME}"
            files.write_bytes(spark, path, _zip_library())
            spark.sparkContext.addPyFile(path)


def _zip_library() -> bytes:
    package_dir = Path(bonebed.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                f"{package_dir.name}/{source.relative_to(package_dir)}",
                source.read_bytes(),
            )
    return buffer.getvalue()
