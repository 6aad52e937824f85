"""Candidate segment selection for duplicate byte window detection, with no false negatives.

A window's anchor is its leftmost short substring with the minimum hash (winnowing; Schleimer, Wilkerson and Aiken
2003). Consecutive windows that share an anchor form a segment. Identical windows select identical anchors at the same
offsets, so a segment with a unique anchor contains no duplicates, and an anchor-aligned grid splits identical windows
at the same positions. Hash collisions only produce false positive candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, xxhash64

from bonebed.llm.arrays import doubling_offsets, hash_multiplier, window_hashes
from bonebed.llm.frames import Batches, map_batches

_WINDOWS_PER_CHUNK = 2**15
_SEGMENTS_PER_BATCH = 10_000


class _Segments(NamedTuple):
    """Segments stored as parallel arrays. Positions are byte offsets from the start of the segment's text."""

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor_at: np.ndarray
    anchor: np.ndarray


def find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the segments of ``texts`` (row_key, doc_id, bytes) whose anchor occurs more than once.

    Each row has the text's row_key, the segment's ``start`` offset and ``bytes``, and the ``anchor`` hash at offset
    ``anchor_at`` within the segment. Periodic text produces one segment per period, so contiguous identical segments
    are merged into one row, where ``reach`` is the distance from the start of the first to the start of the last.
    """
    texts = texts.select("row_key", "bytes", xxhash64("doc_id", "bytes").alias("route"))
    anchors = map_batches(
        texts.drop("row_key"),
        partial(_extract_anchors, window=window),
        "route long, anchor long",
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("copies"), F.min("route").alias("route")
    )
    unique_anchors = (
        anchor_counts.filter("copies = 1").drop("copies").repartition("route")
    )
    texts_with_anchors = texts.join(
        unique_anchors.groupBy("route").agg(
            collect_list("anchor").alias("lone_anchors")
        ),
        "route",
        "left",
    )
    schema = (
        "row_key binary, start int, reach int, anchor long, anchor_at int, bytes binary"
    )
    return map_batches(
        texts_with_anchors, partial(_extract_candidates, window=window), schema
    )


def _extract_anchors(batches: Batches, window: int) -> Batches:
    for batch in batches:
        segments = _compute_segments(batch["bytes"].to_pylist(), window)
        # Keep only the first two of each run of equal anchors, which is enough to detect a duplicate.
        keep_mask = np.ones(len(segments.anchor), bool)
        keep_mask[2:] = (segments.anchor[2:] != segments.anchor[1:-1]) | (
            segments.anchor[2:] != segments.anchor[:-2]
        )
        yield pa.record_batch(
            {
                "route": batch["route"].take(segments.text_no[keep_mask]),
                "anchor": segments.anchor[keep_mask],
            }
        )


def _extract_candidates(batches: Batches, window: int) -> Batches:
    for batch in batches:
        texts = batch["bytes"].to_pylist()
        segments = _compute_segments(texts, window)
        is_unique = pc.is_in(pa.array(segments.anchor), batch["lone_anchors"].flatten())
        candidate_indices = np.flatnonzero(~is_unique.to_numpy(zero_copy_only=False))
        runs = _merge_identical_segments(texts, segments, candidate_indices)
        while run_batch := list(islice(runs, _SEGMENTS_PER_BATCH)):
            first_indices, reaches, contents = map(list, zip(*run_batch))
            first_segments = _Segments(*(values[first_indices] for values in segments))
            columns = {
                "row_key": batch["row_key"].take(first_segments.text_no),
                "start": first_segments.start.astype(np.int32),
                "reach": np.array(reaches, np.int32),
                "anchor": first_segments.anchor,
                "anchor_at": (first_segments.anchor_at - first_segments.start).astype(
                    np.int32
                ),
                "bytes": contents,
            }
            yield pa.record_batch(columns)


def _merge_identical_segments(
    texts: list[bytes], segments: _Segments, indices: np.ndarray
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (first index, reach, bytes) for each contiguous run of identical segments among ``indices``."""
    first_index = None
    run_text_no = None
    run_start = 0
    reach = 0
    run_bytes = b""
    for offset in range(0, len(indices), _SEGMENTS_PER_BATCH):
        batch_indices = indices[offset : offset + _SEGMENTS_PER_BATCH]
        columns = (
            batch_indices,
            segments.text_no[batch_indices],
            segments.start[batch_indices],
            segments.end[batch_indices],
        )
        for index, text_no, start, end in zip(*(values.tolist() for values in columns)):
            content = texts[text_no][start:end]
            if (
                text_no == run_text_no
                and content == run_bytes
                and start <= run_start + reach + len(content)
            ):
                reach = start - run_start
                continue
            if first_index is not None:
                yield first_index, reach, run_bytes
            first_index = index
            run_text_no = text_no
            run_start = start
            reach = 0
            run_bytes = content
    if first_index is not None:
        yield first_index, reach, run_bytes


def _compute_segments(texts: list[bytes], window: int) -> _Segments:
    """Segment the concatenated texts, then trim each segment to the windows that lie within its anchor's text."""
    data = np.frombuffer(b"".join(texts).ljust(window), np.uint8)
    window_count = len(data) - window + 1
    changes_by_chunk = [
        _find_anchor_changes(data, chunk_start, window)
        for chunk_start in range(0, window_count, _WINDOWS_PER_CHUNK)
    ]
    first_window, anchor_at, anchor = (
        np.concatenate(parts) for parts in zip(*changes_by_chunk)
    )
    is_new = np.diff(anchor_at, prepend=-1) != 0
    first_window = first_window[is_new]
    anchor_at = anchor_at[is_new]
    anchor = anchor[is_new]

    bounds = np.cumsum([0, *map(len, texts)])
    text_no = np.searchsorted(bounds[:-1], anchor_at, side="right") - 1
    text_start = bounds[text_no]
    start = np.maximum(first_window, text_start)
    end = np.minimum(
        np.append(first_window[1:], window_count) + window - 1, bounds[text_no + 1]
    )
    columns = (
        text_no,
        start - text_start,
        end - text_start,
        anchor_at - text_start,
        anchor.view(np.int64),
    )
    return _Segments(*(values[end - start >= window] for values in columns))


def _find_anchor_changes(
    data: np.ndarray, chunk_start: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offset, anchor offset and anchor hash at each point in a chunk where the anchor changes."""
    anchor_width = max(1, window // 4)
    chunk = data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1]
    # A 16-bit hash is enough to select among a window's substrings. Only the selected anchors get a 64-bit hash.
    hashes = window_hashes(chunk, anchor_width, np.uint16)
    # Pack the position into the low bits so the minimum also gives the argmin, with ties going to the leftmost.
    dtype, position_bits = (np.uint32, 16) if len(hashes) <= 2**16 else (np.uint64, 32)
    minima = hashes.astype(dtype) << position_bits | np.arange(len(hashes), dtype=dtype)
    for offset in doubling_offsets(window - anchor_width + 1):
        minima = np.minimum(minima[:-offset], minima[offset:])
    changes = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)
    anchor_at = (minima[changes] & (2**position_bits - 1)).astype(np.int64)
    anchors = sliding_window_view(chunk, anchor_width)[anchor_at] @ _byte_weights(
        anchor_width
    )
    return chunk_start + changes, chunk_start + anchor_at, anchors


@cache
def _byte_weights(count: int) -> np.ndarray:
    return np.array([hash_multiplier(position) for position in range(count)])
