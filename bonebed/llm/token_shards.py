"""Store a corpus as a sharded stream of token ids that can be read, counted and searched without a separate index.

Each shard is a single-row, zstd-compressed Parquet file holding a wavelet matrix of the token ids of whole documents,
plus the document ids and lengths. Spark writes the files, so failed tasks leave no partial output. Each task writes
one partition of the stream. The small ``slices`` table, written last, records each partition's start position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
)

from bonebed.functions import ColumnOrName, as_column
from bonebed.llm.arrays import chunk_by_length
from bonebed.llm.frames import Batches, map_batches, text_bytes
from bonebed.llm.tokenizing import encoder, pack_token_ids
from bonebed.llm.wavelet import WaveletMatrix
from bonebed.sources import files

_ID_BYTES = 4
_BYTES_PER_CHUNK = 2**18
_SHARD_SCHEMA = (
    "slice_no long, offset long, n_tokens long, doc_ids array<long>, lengths array<long>,"
    " planes binary, directory binary"
)


class TokenShards:
    """Reader for the token shards under a path. Positions are token offsets from the start of the full stream."""

    def __init__(self, spark: SparkSession, path: str):
        slices = spark.read.parquet(f"{path}/slices")
        shards = (
            spark.read.schema(_SHARD_SCHEMA)
            .parquet(f"{path}/shards")
            .join(broadcast(slices), "slice_no")
        )
        self._shards = shards.withColumn("start", col("slice_start") + col("offset"))

    def documents(self) -> DataFrame:
        """Return each document's doc_id, start, n_tokens and token ``ids`` (packed as little-endian uint32)."""
        return map_batches(
            self._shards,
            _decode_shards,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return (position, token) rows in ``[start, end)``, read from the bit planes of the overlapping shards."""
        overlapping = self._shards.filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        return map_batches(
            overlapping,
            partial(_read_token_range, start=start, end=end),
            "position long, token long",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token`` without decoding any shards."""
        counts = map_batches(
            self._shards,
            partial(_count_tokens, tokens=sorted(set(tokens))),
            "token long, n long",
        )
        return counts.groupBy("token").agg(F.sum("n").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the stream position, doc_id and ``offset`` within the document for each occurrence of the token."""
        return map_batches(
            self._shards,
            partial(_locate_token, token=token),
            "position long, doc_id long, offset long",
        )


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    order_by: Sequence[ColumnOrName] = ("doc_id",),
    shard_tokens: int = 2**20,
) -> TokenShards:
    """Tokenize each text in full, append ``end_id``, and write the token ids in the given order to a new ``path``.

    Rows are sorted ascending with nulls last, and ties are broken by a hash of the text. A null or empty text yields
    only ``end_id``. Duplicate rows are all written. A shard is flushed once it reaches ``shard_tokens`` tokens.
    Documents are never split, so a very long one produces an oversized shard. Empty input produces no shards.
    """
    spark = docs.sparkSession
    # Rows that tie on all other keys are interchangeable. The partition id spreads them across tasks to avoid skew.
    sort_keys: list[Column] = [
        *map(as_column, order_by),
        xxhash64(text_bytes(), "doc_id"),
        spark_partition_id(),
    ]
    key_names = [f"key_{index}" for index in range(len(sort_keys))]
    keyed_docs = docs.select(col("doc_id").cast("long"), text_bytes(), *sort_keys).toDF(
        "doc_id", "text", *key_names
    )
    sort_order = [asc_nulls_last(name) for name in key_names]
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_order)
        .sortWithinPartitions(*sort_order)
        .select("doc_id", "text")
    )

    definition = spark.sparkContext.broadcast(files.read_text(spark, tokenizer_file))
    build_shards = partial(
        _build_shards, definition=definition, end_id=end_id, shard_tokens=shard_tokens
    )
    writer = map_batches(sorted_docs, build_shards, _SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    writer.option("parquet.enable.dictionary", False).parquet(
        f"{path}/shards", compression="zstd"
    )

    sizes = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("slice_no")
        .agg(F.sum("n_tokens").alias("n"))
    )
    slice_start = F.sum("n").over(Window.orderBy("slice_no")) - col("n")
    sizes.select("slice_no", slice_start.alias("slice_start")).write.parquet(
        f"{path}/slices"
    )
    return TokenShards(spark, path)


def _build_shards(
    batches: Batches, definition: Broadcast, end_id: int, shard_tokens: int
) -> Batches:
    offset = 0
    for doc_ids, encoded in _encode_in_groups(
        batches, definition.value, end_id, shard_tokens
    ):
        matrix = WaveletMatrix.of(np.frombuffer(b"".join(encoded), "<u4"))
        shard = {
            "slice_no": [TaskContext.get().partitionId()],
            "offset": [offset],
            "n_tokens": [matrix.length],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [[len(token_ids) // _ID_BYTES for token_ids in encoded]],
            "planes": [matrix.planes.tobytes()],
            "directory": [matrix.directory.tobytes()],
        }
        yield pa.record_batch(shard)
        offset += matrix.length


def _encode_in_groups(
    batches: Batches, definition: str, end_id: int, tokens: int
) -> Iterator[tuple[list, list[bytes]]]:
    # Release buffers that Arrow retained from this worker's earlier tasks, since the encoder cannot reuse them.
    pa.default_memory_pool().release_unused()
    encode = encoder(definition)
    end_marker = pack_token_ids([end_id])
    doc_ids, encoded, n_bytes = [], [], 0
    for batch in batches:
        chunks = chunk_by_length(
            (text.as_py() for text in batch["text"]), _BYTES_PER_CHUNK
        )
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), chain.from_iterable(map(encode, chunks))
        ):
            doc_ids.append(doc_id)
            encoded.append(token_ids + end_marker)
            n_bytes += len(encoded[-1])
            if n_bytes >= tokens * _ID_BYTES:
                yield doc_ids, encoded
                doc_ids, encoded, n_bytes = [], [], 0
    if encoded:
        yield doc_ids, encoded


def _deserialize_shards(
    batches: Batches,
) -> Iterator[tuple[int, WaveletMatrix, pa.Array, np.ndarray]]:
    """Yield each shard's start position, wavelet matrix, document ids and shard-relative document boundaries."""
    # Spark reuses Python workers, so drop any cached encoder and its word cache to free memory for reading.
    encoder.cache_clear()
    for batch in batches:
        for row in batch.to_struct_array():
            matrix = WaveletMatrix.from_bytes(
                *(row[name].as_py() for name in ("n_tokens", "planes", "directory"))
            )
            bounds = np.append(0, np.cumsum(row["lengths"].values.to_numpy()))
            yield row["start"].as_py(), matrix, row["doc_ids"].values, bounds


def _decode_shards(batches: Batches) -> Batches:
    for start, matrix, doc_ids, bounds in _deserialize_shards(batches):
        token_ids = [
            part.tobytes()
            for part in np.split(matrix.decode().astype("<u4"), bounds[1:-1])
        ]
        starts = start + bounds[:-1]
        lengths = np.diff(bounds)
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": starts, "n_tokens": lengths, "ids": token_ids}
        )


def _read_token_range(batches: Batches, start: int, end: int) -> Batches:
    for shard_start, matrix, _, _ in _deserialize_shards(batches):
        positions = np.arange(
            max(start - shard_start, 0), min(end - shard_start, matrix.length)
        )
        yield pa.record_batch(
            {"position": shard_start + positions, "token": matrix.access(positions)}
        )


def _count_tokens(batches: Batches, tokens: list[int]) -> Batches:
    for _, matrix, _, _ in _deserialize_shards(batches):
        counts = [matrix.count(token) for token in tokens]
        yield pa.record_batch(
            {"token": pa.array(tokens, pa.int64()), "n": pa.array(counts, pa.int64())}
        )


def _locate_token(batches: Batches, token: int) -> Batches:
    for start, matrix, doc_ids, bounds in _deserialize_shards(batches):
        positions = matrix.occurrences(token)
        doc_indices = np.searchsorted(bounds, positions, side="right") - 1
        matches = {
            "position": start + positions,
            "doc_id": doc_ids.take(doc_indices),
            "offset": positions - bounds[doc_indices],
        }
        yield pa.record_batch(matches)
