"""Benchmark contamination detection, including items whose numbers, names or units were changed.

Items and documents are converted to templates (see ``templates``), and their token windows are joined on hash.
Windows that align a document with an item at the same offset are evaluated together. They must cover enough tokens
and fill the item's slots consistently: each item value always maps to the same document value, and distinct names
stay distinct. Plain-text windows are joined as well, so that a change of case cannot hide a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    lit,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from bonebed.llm.arrays import decode_in_chunks, window_hashes
from bonebed.llm.frames import (
    Batches,
    join_results,
    build_keyed_texts,
    map_batches,
    restore_columns,
    stored,
    text_bytes,
)
from bonebed.llm.templates import NAME, WORD, Tokens, tokenize_texts
from bonebed.operators.joins import lookup_join
from bonebed.sources.scratch import release

_CHARS_PER_CHUNK = 200_000
# Bloom filter bits per item window, up to 2 ** 28 bits (32 MB) in total. The filter drops most windows before the join.
_BLOOM_BITS_PER_WINDOW = 2048
_MAX_BLOOM_ADDRESS_BITS = 28
_WINDOW_SCHEMA = "as_template boolean, hash long, position long, kinds array<tinyint>, values array<long>"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_overlap: int = 13,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Add ``contaminated``, the matching ``item_ids``, the maximum ``matched_tokens``, and the ``match`` type.

    ``benchmark`` has the columns item_id and text. A document is contaminated if aligned windows of ``window`` tokens
    cover ``min_overlap`` tokens of an item, or all of a shorter item. The match is ``verbatim`` if any item appears
    with its original values, ``reparameterised`` if only with substituted values, and null for a clean document.

    Items with fewer than ``min_item_tokens`` tokens, including null and empty ones, are ignored as too short to match
    reliably. So are template windows with fewer than three non-slot words. Null and empty documents are clean. An item
    with a null id still flags a document but is omitted from ``item_ids``. Duplicate items have no effect.
    """
    items = benchmark.select(
        col("item_id").cast("long"), text_bytes().alias("text")
    ).distinct()
    extract_item_windows = partial(
        _extract_benchmark_windows, window=window, min_tokens=min_item_tokens
    )
    item_windows = stored(
        map_batches(
            items,
            extract_item_windows,
            f"item_id long, {_WINDOW_SCHEMA}, item_tokens long",
        )
    )
    widths, window_count = item_windows.agg(
        collect_set(size("kinds")), count("*")
    ).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, window_count)
    )

    texts = build_keyed_texts(docs).drop("doc_id")
    doc_windows = map_batches(
        texts,
        partial(_extract_candidate_windows, widths=widths, sieve=bloom_filter),
        f"row_key binary, {_WINDOW_SCHEMA}",
    )
    doc_windows = stored(
        doc_windows.selectExpr(
            "row_key", "as_template", "hash", "position AS found_at", "values AS found"
        )
    )
    matches = lookup_join(
        doc_windows, item_windows, ["as_template", "hash"], "inner", row_id=["row_key"]
    )
    alignments = _compute_alignments(matches).filter(
        f"consistent AND tokens >= least(item_tokens, {min_overlap:d})"
    )
    matches_by_doc = alignments.groupBy("row_key").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("tokens").alias("tokens"),
        when(bool_or("verbatim"), "verbatim")
        .otherwise("reparameterised")
        .alias("match"),
    )
    marked_docs = join_results(docs, stored(matches_by_doc))
    release(item_windows, doc_windows)
    result_cols = {
        "contaminated": isnotnull("match"),
        "item_ids": coalesce("item_ids", array()),
        "matched_tokens": zeroifnull("tokens"),
        "match": col("match"),
    }
    return restore_columns(marked_docs, docs, **result_cols)


def _compute_alignments(matches: DataFrame) -> DataFrame:
    """Compute the ``tokens`` covered and the ``consistent`` and ``verbatim`` flags per document, item and offset."""
    alignment_keys = ["row_key", "item_id", "item_tokens", "as_template", "offset"]
    token_pairs = posexplode(arrays_zip("kinds", "values", "found")).alias(
        "index", "token"
    )
    windows = matches.withColumn("offset", expr("found_at - position")).repartition(
        *alignment_keys
    )
    tokens = windows.select(*alignment_keys, "position", token_pairs).select(
        "*", "token.*"
    )

    def count_distinct(*cols: Column | str, where: Column = lit(True)) -> Column:
        return size(collect_set(when(where, xxhash64(*cols))))

    is_name = col("kinds") == NAME
    has_consistent_mapping = count_distinct("kinds", "values") == count_distinct(
        "kinds", "values", "found"
    )
    has_distinct_names = count_distinct("values", where=is_name) == count_distinct(
        "found", where=is_name
    )
    return tokens.groupBy(*alignment_keys).agg(
        count_distinct(expr("position + index")).alias("tokens"),
        (has_consistent_mapping & has_distinct_names).alias("consistent"),
        bool_and(col("values") == col("found")).alias("verbatim"),
    )


def _build_bloom_filter(windows: DataFrame, window_count: int) -> np.ndarray:
    """Build a Bloom filter indexed by the leading bits of each window's hash. Collects at most one row per 64 bits."""
    address_bits = min(
        ((window_count + 1) * _BLOOM_BITS_PER_WINDOW).bit_length(),
        _MAX_BLOOM_ADDRESS_BITS,
    )
    addresses = windows.select(
        shiftrightunsigned("hash", 64 - address_bits).cast("int").alias("address")
    )
    words = addresses.groupBy(expr("address >> 6 AS word")).agg(
        expr("bit_or(1L << (address % 64)) AS bits")
    )
    nonzero_words = words.toArrow()
    bloom_filter = np.zeros(2**address_bits // 64, "<i8")
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter.view(np.uint8)


def _extract_benchmark_windows(
    batches: Batches, window: int, min_tokens: int
) -> Batches:
    for metadata, tokens in _tokenize_batches(batches):
        item_lengths = np.bincount(tokens.text_no)[tokens.text_no]
        word_prefix_sums = np.append(0, np.cumsum(tokens.kind == WORD))
        for width in range(min(min_tokens, window), window + 1):
            is_valid_start = (
                (np.minimum(item_lengths, window) == width)
                & (item_lengths >= min_tokens)
                & (tokens.position + width <= item_lengths)
            )
            for as_template in (False, True):
                starts = np.flatnonzero(is_valid_start)
                if as_template:
                    starts = starts[
                        word_prefix_sums[starts + width] - word_prefix_sums[starts] >= 3
                    ]
                hashes = window_hashes(
                    tokens.template() if as_template else tokens.value, width
                )
                window_batch = _build_window_batch(
                    metadata, tokens, as_template, hashes, starts, width
                )
                yield window_batch.append_column(
                    "item_tokens", pa.array(item_lengths[starts])
                )


def _extract_candidate_windows(
    batches: Batches, widths: list[int], sieve: Broadcast
) -> Batches:
    bloom_filter = sieve.value
    shift = np.uint64(64 - (8 * len(bloom_filter) - 1).bit_length())
    for metadata, tokens in _tokenize_batches(batches):
        for as_template, values in ((False, tokens.value), (True, tokens.template())):
            for width in widths:
                hashes = window_hashes(values, width)
                addresses = (hashes >> shift).view(np.int64)
                starts = np.flatnonzero(
                    bloom_filter[addresses >> 3] >> (addresses & 7) & 1
                )
                starts = starts[
                    tokens.text_no[starts] == tokens.text_no[starts + width - 1]
                ]
                yield _build_window_batch(
                    metadata, tokens, as_template, hashes, starts, width
                )


def _tokenize_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    """Yield the non-text columns and the tokens for each chunk of rows."""
    for batch in batches:
        offset = 0
        for texts in decode_in_chunks(batch["text"], _CHARS_PER_CHUNK):
            yield batch.drop_columns("text").slice(offset, len(texts)), tokenize_texts(
                texts
            )
            offset += len(texts)


def _build_window_batch(
    metadata: pa.RecordBatch,
    tokens: Tokens,
    as_template: bool,
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    token_indices = (starts[:, None] + np.arange(width)).ravel()
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * width
    columns = {
        **{
            name: metadata[name].take(tokens.text_no[starts])
            for name in metadata.column_names
        },
        "as_template": np.full(len(starts), as_template),
        "hash": hashes[starts].view(np.int64),
        "position": tokens.position[starts],
        "kinds": pa.ListArray.from_arrays(
            offsets, tokens.kind[token_indices].view(np.int8)
        ),
        "values": pa.ListArray.from_arrays(
            offsets, tokens.value[token_indices].view(np.int64)
        ),
    }
    return pa.record_batch(columns)
