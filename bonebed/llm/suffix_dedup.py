"""Remove repeated passages using a sparse suffix array built by distributed prefix doubling.

Suffixes are initially ranked by their first two blocks. Each round then sorts and re-ranks the pairs (rank at
position, rank at position + offset), doubling the offset. A suffix is dropped as soon as its rank is unique, and a
final pass extends the rest to the exact length threshold. Ranks are based on byte comparisons, not hashes.

Sorting one suffix per byte would shuffle about 100 times the corpus size. Instead, only block-aligned suffixes around
repeated anchors are sorted (see ``anchors``), and identical segments are deduplicated. Neither step misses a repeat.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from bonebed.llm.anchors import find_candidate_segments
from bonebed.llm.arrays import doubling_offsets
from bonebed.llm.frames import (
    make_arrow_udf,
    join_results,
    build_keyed_texts,
    restore_columns,
    short_digest,
    stored,
    text_bytes,
)
from bonebed.llm.ranking import DuplicateKeyRanks
from bonebed.operators.joins import lookup_join
from bonebed.sources.scratch import release

_BLOCKS_PER_WINDOW = 8
# For a core with at most this many occurrences, a self-join produces fewer rows than enumerating its windows.
_MAX_PAIRWISE_OCCURRENCES = 8
_REMOVAL_SCHEMA = "spans array<struct<start: int, end: int>>, kept_bytes binary"
_REMOVAL_TYPE = pa.struct(
    {
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "kept_bytes": "binary",
    }
)


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Adds ``removed_spans`` (maximal removed ranges as end-exclusive UTF-8 byte offsets) and ``kept_bytes`` (the
    remaining bytes, concatenated). A span may end inside a multi-byte character. All occurrences are removed,
    including overlapping ones and those within a single document; matches never cross document boundaries. Null,
    empty and short texts have nothing removed. A duplicate row counts as another occurrence of its text.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = build_keyed_texts(docs, copies_needed=2).selectExpr(
        "row_key", "doc_id", "text AS bytes"
    )
    remove_spans_udf = make_arrow_udf(docs.sparkSession, _remove_spans, _REMOVAL_SCHEMA)
    marked = join_results(
        docs, _collect_repeated_spans(texts, min_bytes), bytes=text_bytes()
    )
    # Pass empty bytes for texts without repeats to avoid serializing them to Python and back.
    marked = marked.withColumn(
        "cut",
        remove_spans_udf(expr("if(starts IS NULL, X'', bytes)"), "starts", "ends"),
    )
    kept_bytes = expr("if(starts IS NULL, bytes, cut.kept_bytes)")
    return restore_columns(
        marked, docs, removed_spans=col("cut.spans"), kept_bytes=kept_bytes
    )


def _collect_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``starts`` and ``ends`` of repeated spans, sorted by start, for each row_key that has any."""
    occurrences = stored(
        find_candidate_segments(texts, window).withColumn(
            "digest", short_digest(col("bytes"))
        )
    )
    has_copy = expr("count(*) > 1 OR max(reach) > 0 AS has_copy")
    distinct = occurrences.groupBy("digest", "anchor", "anchor_at", "bytes").agg(
        has_copy
    )
    segments = stored(
        distinct.withColumns(
            {"segment": monotonically_increasing_id(), "size": F.length("bytes")}
        )
    )

    candidates = DuplicateKeyRanks(
        segments.select("anchor", "segment", "anchor_at", "bytes"),
        ["anchor"],
        "segment",
    )
    partial_spans = _find_repeated_spans(candidates.rows.drop("rank"), window)
    full_spans = segments.filter("has_copy").select(
        "digest", lit(0).alias("first"), col("size").alias("last")
    )
    repeated = full_spans.union(
        segments.filter("NOT has_copy")
        .join(partial_spans, "segment")
        .select(full_spans.columns)
    )

    matches = lookup_join(
        occurrences.select("row_key", "start", "reach", "digest"),
        repeated,
        ["digest"],
        "inner",
    )
    span = struct(expr("start + first AS start"), expr("start + reach + last AS end"))
    grouped = (
        matches.repartition("row_key")
        .groupBy("row_key")
        .agg(sort_array(collect_set(span)).alias("all"))
    )
    result = stored(
        grouped.select(
            "row_key", col("all.start").alias("starts"), col("all.end").alias("ends")
        )
    )
    release(occurrences, segments, partial_spans)
    candidates.release()
    return result


def _find_repeated_spans(segments: DataFrame, window: int) -> DataFrame:
    """Return the span of each segment's repeated windows. It is contiguous because they all contain the anchor."""
    block_size = max(1, window // _BLOCKS_PER_WINDOW)
    # At any alignment, a window contains a core of this many full blocks, starting less than one block into it.
    core_blocks = (window - block_size + 1) // block_size
    cores = _double_prefixes(segments, block_size, core_blocks)
    spans = _extend_to_windows(
        cores.rows.join(segments, "segment"),
        block_size,
        core_blocks * block_size,
        window,
    )
    cores.release()
    return spans


def _double_prefixes(
    segments: DataFrame, block_size: int, n_blocks: int
) -> DuplicateKeyRanks:
    """Rank the block-aligned suffixes (segment, position) whose first ``n_blocks`` blocks match another suffix."""
    prefix_size = min(2, n_blocks) * block_size
    positions = sequence(
        col("anchor_at") % block_size, F.length("bytes") - prefix_size, lit(block_size)
    )
    prefix = substring("bytes", col("position") + 1, prefix_size).alias("opening")
    suffixes = segments.withColumn("position", explode(positions)).select(
        "segment", "position", prefix
    )
    ranked = DuplicateKeyRanks(suffixes, ["opening"], "segment")

    window_spec = Window.partitionBy("segment").orderBy("position")
    for offset in list(doubling_offsets(n_blocks))[1:]:
        lead_cols = {
            f"next_{name}": lead(name, offset).over(window_spec)
            for name in ("position", "rank")
        }
        # A gap in positions means part of the longer prefix was dropped as unique, so the whole prefix is unique.
        pairs = ranked.rows.withColumns(lead_cols).filter(
            col("next_position") == col("position") + offset * block_size
        )
        reranked = DuplicateKeyRanks(
            pairs.drop("next_position"), ["rank", "next_rank"], "segment"
        )
        ranked.release()
        ranked = reranked
    return ranked


def _extend_to_windows(
    cores: DataFrame, block_size: int, core_size: int, window: int
) -> DataFrame:
    """Find repeated windows by comparing the context around shared cores. Each starts ``shift`` bytes before its core."""
    max_shift = least("position", lit(block_size - 1))
    context_cols = {
        "least_shift": greatest(col("position") + window - F.length("bytes"), lit(0)),
        "most_shift": max_shift,
        "before": substring("bytes", col("position") - max_shift + 1, max_shift),
        "after": substring(
            "bytes", col("position") + core_size + 1, window - core_size
        ),
    }
    with_context = stored(
        cores.withColumns(context_cols)
        .filter("least_shift <= most_shift")
        .drop("bytes", "anchor_at")
    )
    contexts = with_context.groupBy("rank", "before", "after").count().groupBy("rank")
    core_stats = contexts.agg(
        expr("count(*) > 1 AS forks"), expr("sum(count) AS copies")
    ).filter("copies > 1")
    with_stats = stored(
        lookup_join(with_context, core_stats, ["rank"], "inner", row_id=["segment"])
    )

    # If several occurrences of a core fit a full window and all have the same context, all their windows repeat.
    identical = with_stats.filter("NOT forks").withColumn(
        "shift", explode(array("least_shift", "most_shift"))
    )
    context = substring(
        concat("before", "after"), expr("most_shift - shift + 1"), window - core_size
    ).alias("flanks")
    divergent = with_stats.filter("forks")
    use_pairwise = col("copies") <= _MAX_PAIRWISE_OCCURRENCES
    paired = _compute_pairwise_shift_ranges(
        divergent.filter(use_pairwise), window - core_size
    )
    shifted = divergent.filter(~use_pairwise).withColumn(
        "shift", explode(sequence("least_shift", "most_shift"))
    )
    start = expr("position - shift AS start")
    key = ["rank", "shift", "flanks"]
    ranked = DuplicateKeyRanks(
        shifted.select("segment", start, "rank", "shift", context), key, "segment"
    )

    start_bounds = identical.select("segment", start).union(
        paired.select("segment", start)
    )
    starts = start_bounds.union(ranked.rows.drop("rank")).groupBy("segment")
    result = stored(
        starts.agg(
            F.min("start").alias("first"), (F.max("start") + window).alias("last")
        )
    )
    release(with_context, with_stats)
    ranked.release()
    return result


def _compute_pairwise_shift_ranges(cores: DataFrame, context_size: int) -> DataFrame:
    """For each pair of occurrences of a core, return the min and max ``shift`` at which their windows match, if any."""
    left = cores.select("rank", "segment", "position", "before", "after")
    right = left.toDF(
        "rank", "other_segment", "other_position", "other_before", "other_after"
    )
    pairs = left.join(right, "rank").filter(
        "segment <> other_segment OR position <> other_position"
    )
    pairs = pairs.withColumns({"equal_before": lit(0), "equal_after": lit(0)})
    # Binary search for the number of matching bytes on each side, counting outward from the core.
    for bit in reversed(range(context_size.bit_length())):
        updates = {}
        for side in ("before", "after"):
            length = col(f"equal_{side}") + 2**bit
            start = -length if side == "before" else lit(1)
            is_match = substring(side, start, length) == substring(
                f"other_{side}", start, length
            )
            updates[f"equal_{side}"] = when(
                (length <= F.length(side)) & is_match, length
            ).otherwise(length - 2**bit)
        pairs = pairs.withColumns(updates)
    lower = context_size - col("equal_after")
    upper = col("equal_before")
    return pairs.select(
        "segment",
        "position",
        explode(when(lower <= upper, array(lower, upper))).alias("shift"),
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    results = []
    for text, span_starts, span_ends in zip(
        texts.to_pylist(), starts.to_pylist(), ends.to_pylist()
    ):
        spans, kept_chunks, cursor = [], [], 0
        for start, end in zip(span_starts or (), span_ends or ()):
            if start > cursor or not spans:
                kept_chunks.append(text[cursor:start])
                spans.append({"start": start})
            cursor = spans[-1]["end"] = max(cursor, end)
        results.append(
            {"spans": spans, "kept_bytes": b"".join([*kept_chunks, text[cursor:]])}
        )
    return pa.array(results, _REMOVAL_TYPE)
