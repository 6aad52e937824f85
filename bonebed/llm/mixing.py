"""Mix sources to target weights using proportionate-fair scheduling (Baruah, Cohen, Plaxton and Varvel 1996).

Each source's documents are shuffled, concatenated and split into fixed-size blocks. Block j of a source with weight w
is released at slot floor(j / w) and has its deadline at slot ceil((j + 1) / w). Each slot is assigned to the released
block with the earliest deadline. After any t slots, a source's block count then differs from w * t by less than one.
With integer weights the schedule repeats every frame, so Spark can compute each block's slot arithmetically.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    length,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from bonebed.llm.frames import (
    find_hot_keys,
    restore_columns,
    stash_columns,
    stored,
    text_or_empty,
)
from bonebed.session import get_shuffle_partitions

# Maximum number of slots per frame, and therefore of sources. Bounds all data that is collected or broadcast.
MAX_FRAME_SLOTS = 100_000

_BUCKETS_PER_TASK = 4

Weights = Mapping[str | None, float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_characters: float | None = None,
    block_characters: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Add each document's position in a mix where ``weights`` sets each source's share of the characters.

    The added columns are ``target_weight``, ``block_no`` (the block of its source in which the document starts), that
    block's ``release``, ``deadline`` and ``slot``, the unique sort key ``mix_position``, and ``selected``.

    Blocks are selected if they are released before the mix reaches ``total_characters`` or, by default, before any
    source is exhausted. Later blocks are scheduled but not selected. Documents are never repeated, so an exhausted
    source leaves its slots empty. Weights are normalized to sum to 1, and rounded if their exact ratios would need a
    frame larger than MAX_FRAME_SLOTS.

    A null source uses the key ``None``. Sources without a positive weight get null positions and are not selected. A
    null or empty text counts as one character. Duplicate rows get consecutive positions. The order depends only on the
    ids, texts and ``seed``, not on partitioning.
    """
    slot_counts = quantize_weights(weights)
    frame_size = sum(slot_counts.values())
    size = greatest(length(text_or_empty()), lit(1))
    sort_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_or_empty()), 1)
    df = stash_columns(
        docs, source=col("source").cast("string"), size=size, lot=sort_key
    )
    sources, schedule = _build_schedule_tables(docs, slot_counts)
    df = df.join(broadcast(sources), expr("source <=> name"), "left").fillna(
        -1, ["source_no"]
    )

    df = _assign_range_buckets(df, find_hot_keys(docs, sort_key))
    buckets = df.groupBy("source_no", "parts", "lane").agg(F.sum("size").alias("size"))
    buckets = stored(
        buckets.withColumn("lane_start", _preceding_size(["source_no"], "lane"))
    )
    if total_characters is None:
        mix_limits = buckets.groupBy("source_no").agg(
            (F.sum("size") / F.max("parts") * frame_size).alias("characters")
        )
        total_characters = mix_limits.agg(F.min("characters")).first()[0] or 0
    offsets = df.join(
        buckets.select("source_no", "lane", "lane_start"), ["source_no", "lane"]
    )
    offsets = offsets.withColumn(
        "start", col("lane_start") + _preceding_size(["source_no", "lane"], "lot")
    )

    blocks = offsets.withColumn(
        "block_no", when(isnotnull("parts"), expr(f"start DIV {block_characters:d}"))
    )
    blocks = blocks.withColumn("turn", expr("block_no % parts"))
    blocks = blocks.join(broadcast(schedule), ["source_no", "turn"], "left")
    release_slot = expr(f"block_no * {frame_size} DIV parts")
    slot = expr(f"block_no DIV parts * {frame_size} + slot_in_frame")
    output_columns = {
        "target_weight": zeroifnull(col("parts") / max(frame_size, 1)),
        "block_no": col("block_no"),
        "release": release_slot,
        "deadline": expr(f"((block_no + 1) * {frame_size} + parts - 1) DIV parts"),
        "slot": slot,
        "mix_position": slot * block_characters + col("start") % block_characters,
        "selected": coalesce(
            release_slot < math.ceil(total_characters / block_characters), lit(False)
        ),
    }
    return restore_columns(blocks, docs, **output_columns)


def compute_temperature_weights(
    docs: DataFrame, temperature: float = 2.0
) -> dict[str | None, float]:
    """Return temperature-scaled character counts per source, for use as weights, so that no source dominates the mix.

    Sources up to the mean size are used in full. One at k times the mean is reduced to k ** (1 / temperature) times.
    """
    totals = docs.groupBy(col("source").cast("string")).agg(
        F.sum(greatest(length(text_or_empty()), lit(1)))
    )
    sizes = dict(totals.take(MAX_FRAME_SLOTS + 1))
    if len(sizes) > MAX_FRAME_SLOTS:
        raise ValueError(
            f"a mix has at most {MAX_FRAME_SLOTS} sources; group them first"
        )
    mean = sum(sizes.values()) / max(len(sizes), 1)
    return {
        source: min(size, mean * (size / mean) ** (1 / temperature))
        for source, size in sizes.items()
    }


def quantize_weights(weights: Weights) -> dict[str | None, int]:
    """Convert the positive weights to integers of at least 1 that sum to at most MAX_FRAME_SLOTS, sorted by source."""
    if len(weights) > MAX_FRAME_SLOTS or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            f"a mix needs at most {MAX_FRAME_SLOTS} finite weights, none of them negative"
        )
    names = sorted(
        (name for name in weights if weights[name] > 0),
        key=lambda name: (name is None, name),
    )
    total = math.fsum(weights.values())
    shares = {
        name: Fraction(weights[name] / total).limit_denominator(MAX_FRAME_SLOTS)
        for name in names
    }
    frame_size = math.lcm(*{share.denominator for share in shares.values()})
    if (
        frame_size <= MAX_FRAME_SLOTS
        and all(shares.values())
        and sum(shares.values()) == 1
    ):
        return {name: int(share * frame_size) for name, share in shares.items()}
    return {
        name: 1 + int(weights[name] / total * (MAX_FRAME_SLOTS - len(names)))
        for name in names
    }


def earliest_deadline_first(slot_counts: Sequence[int]) -> list[tuple[int, int]]:
    """Return the (source index, block index) scheduled in each slot of a frame. Ties are broken by source index."""
    frame_size, slots = sum(slot_counts), []
    waiting = [(0, source, 0) for source in range(len(slot_counts))]
    ready = []
    for slot in range(frame_size):
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(
                ready,
                (
                    math.ceil((block + 1) * frame_size / slot_counts[source]),
                    source,
                    block,
                ),
            )
        _, source, block = heapq.heappop(ready)
        slots.append((source, block))
        heapq.heappush(
            waiting,
            ((block + 1) * frame_size // slot_counts[source], source, block + 1),
        )
    return slots


def _build_schedule_tables(
    docs: DataFrame, slot_counts: Mapping[str | None, int]
) -> tuple[DataFrame, DataFrame]:
    """Build lookup tables for the sources (name, source_no, parts) and schedule (source_no, turn, slot_in_frame)."""
    slots = earliest_deadline_first(list(slot_counts.values()))
    sources = {
        "name": pa.array(list(slot_counts), pa.string()),
        "source_no": pa.array(range(len(slot_counts)), pa.int64()),
        "parts": pa.array(list(slot_counts.values()), pa.int64()),
    }
    schedule = {
        "source_no": pa.array([source for source, _ in slots], pa.int64()),
        "turn": pa.array([block for _, block in slots], pa.int64()),
        "slot_in_frame": pa.array(range(len(slots)), pa.int64()),
    }
    return docs.sparkSession.createDataFrame(
        pa.table(sources)
    ), docs.sparkSession.createDataFrame(pa.table(schedule))


def _assign_range_buckets(df: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Add an ordered range bucket (``lane``) over the sort key (``lot``), so even a large source is summed in parallel.

    To handle skew, a hot key splits its range in two and gets one bucket per input partition between the two parts.
    """
    low_bits = (
        63 - (_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)).bit_length()
    )
    range_start = shiftleft(shiftright("lot", low_bits), low_bits)
    if not hot_keys:
        return df.withColumn("lane", range_start)
    last_hot_key = array_max(F.filter(lit(hot_keys), lambda key: key <= col("lot")))
    is_hot_key = col("lot").isin(hot_keys)
    bucket = struct(
        greatest(range_start, last_hot_key).alias("first_lot"),
        (~is_hot_key).alias("after_crowd"),
        when(is_hot_key, spark_partition_id()).otherwise(0).alias("partition"),
    )
    # Materialize because the rows are read twice and must have the same bucket assignments both times.
    return stored(df.withColumn("lane", bucket))


def _preceding_size(partition_by: Sequence[str], order: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum("size").over(window))
