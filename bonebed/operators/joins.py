"""Skew-resistant joins for data where one join key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from bonebed.operators.sizes import fits_broadcast
from bonebed.schema import quoted
from bonebed.session import get_shuffle_partitions
from bonebed.sources.scratch import materialize

# Keys with at least this share of the sampled rows are salted. Adaptive query execution handles milder skew.
HOT_KEY_MIN_SHARE = 0.005
HOT_KEY_SAMPLE_FRACTION = 0.1
_MAX_SALT_COLUMNS = 4

# Approximate maximum number of rows per side in one block of a many-to-many join.
BLOCK_ROWS = 2_000

# Maximum Bloom filter size in 64-bit words. Bounds the broadcast size regardless of the number of keys.
_FILTER_WORDS = 2**20


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    keys_like: DataFrame | None = None,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one or a few rows per key. ``how`` is left, inner, semi or anti.

    The table is broadcast if it fits the broadcast threshold. Otherwise both sides are shuffled and hot keys are
    salted: their rows are spread across all tasks, and the matching table rows are replicated to each. Hot key
    detection takes an extra scan of the key columns; pass ``keys_like`` if it is cheaper to compute than ``rows``.

    The salt is a hash of ``row_id``, columns that are nearly unique per row, which preserves predicate and
    projection pushdown. Without ``row_id`` it is a hash of the partition ID and the first few columns, which also
    spreads duplicate rows but blocks predicate pushdown. Either way, salts are deterministic across task retries.

    With ``null_safe``, null keys match each other.
    """
    if fits_broadcast(table):
        return _join(rows, broadcast(table), on, how, null_safe)
    is_hot = _build_hot_key_predicate(rows if keys_like is None else keys_like, on)
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salt_cols = [
        quoted(name)
        for name, dtype in rows.dtypes
        if name not in on and "map<" not in dtype
    ][:_MAX_SALT_COLUMNS]
    row_hash = xxhash64(*(row_id or [spark_partition_id(), *salt_cols]))
    rows = rows.withColumn(
        "_salt", when(is_hot, pmod(row_hash, num_salts).cast("int")).otherwise(0)
    )
    table = table.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return _join(rows, table, [*on, "_salt"], how, null_safe).drop("_salt")


def reusable_lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` and materialize the result for reuse, unless recomputing it needs no shuffle."""
    joined = lookup_join(rows, table, on, how)
    return joined if fits_broadcast(table) else materialize(joined)


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large ``table`` to the keys present in ``rows`` before joining them.

    The broadcast semi join scans the table instead of shuffling it. This is a no-op if the table is small enough
    to broadcast or the keys are too large to.
    """
    keys = rows.select(*on).distinct()
    if fits_broadcast(table) or not fits_broadcast(keys):
        return table
    return _join(table, broadcast(keys), on, "semi", null_safe=True)


def split_by_key_membership(
    rows: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into definite non-matches and possible matches of the materialized ``keys``.

    Keys too large to broadcast are sent as a Bloom filter. The possible matches then include false positives, at a
    rate that grows with the number of keys, so callers must follow up with an exact check. Matching is null-safe.
    """
    if fits_broadcast(keys):
        return tuple(
            _join(rows, broadcast(keys), [on], how, null_safe=True)
            for how in ("anti", "semi")
        )
    key_hash = f"xxhash64(CAST({quoted(on)} AS {dict(rows.dtypes)[on]}))"
    word_index = expr(f"pmod(shiftright({key_hash}, 24), {_FILTER_WORDS})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    bloom_filter = materialize(
        keys.groupBy(word_index.alias("_word_no")).agg(bit_or(mask).alias("_word"))
    )
    might_contain = (word_index == col("_word_no")) & (
        col("_word").bitwiseAND(mask) == mask
    )
    return tuple(
        rows.join(broadcast(bloom_filter), might_contain, how)
        for how in ("anti", "semi")
    )


def intersect_keys(rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Materialize the keys of ``rows`` (one row per key) that also exist in ``table``. Only keys are shuffled."""
    return materialize(
        _join(
            rows.select(on), table.select(on).distinct(), [on], "semi", null_safe=True
        )
    )


def null_safe_anti_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` (one row per key) to the keys absent from ``table``. Null keys match each other."""
    return _join(
        rows,
        prefilter_by_keys(table.select(*on), rows, on).distinct(),
        on,
        "anti",
        null_safe=True,
    )


def join_in_blocks(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    condition: Column | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join, keeping the row pairs that satisfy ``condition``.

    A key with many rows is split into a grid of blocks that are joined independently. Each row pair occurs in
    exactly one block. Both DataFrames are read twice, and must share no column names other than ``on``.
    """
    tagged_keys = left.select(*on, lit(True).alias("_left")).union(
        right.select(*on, lit(False))
    )
    grids = tagged_keys.groupBy(*on).agg(
        (floor(count_if("_left") / block_rows) + 1).alias("_rows"),
        (floor(count_if(~col("_left")) / block_rows) + 1).alias("_columns"),
    )
    grids = materialize(grids.filter("_rows * _columns > 1"))
    join_keys = list(on)
    if not grids.isEmpty():
        left = _salt_and_replicate(left, grids, on, own="_rows", every="_columns")
        right = _salt_and_replicate(right, grids, on, own="_columns", every="_rows")
        join_keys += ["_rows", "_columns"]
    # Output pairs dominate the cost, so adaptive query execution must not coalesce partitions based on input size.
    left = left.repartition(get_shuffle_partitions(left.sparkSession), *join_keys)
    pairs = left.join(right, join_keys).drop("_rows", "_columns")
    return pairs if condition is None else pairs.filter(condition)


def _salt_and_replicate(
    df: DataFrame, grids: DataFrame, on: Sequence[str], own: str, every: str
) -> DataFrame:
    """Hash each row to one index on the ``own`` axis of its key's grid, and replicate it along the ``every`` axis."""
    row_hash = xxhash64(*df.columns)
    salted = (
        lookup_join(df, grids, on)
        .fillna(1, [own, every])
        .withColumn(own, pmod(row_hash, col(own)))
    )
    return salted.withColumn(every, explode(sequence(lit(0), col(every) - 1)))


def _build_hot_key_predicate(rows: DataFrame, on: Sequence[str]) -> Column:
    """Build a predicate that matches the hot keys of ``rows``, of which there are at most 1 / HOT_KEY_MIN_SHARE."""
    key_hash = xxhash64(
        *[col(name).cast(dtype) for name, dtype in rows.select(*on).dtypes]
    )
    sample = rows.select(key_hash.alias("digest")).sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    return key_hash.isin(sample.freqItems(["digest"], HOT_KEY_MIN_SHARE).first()[0])


def _join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join on same-named columns, keeping the columns of ``rows`` first and in their original order."""
    key_aliases = {name: f"_key_{index}" for index, name in enumerate(on)}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quoted(name)} {equality_op} {alias}" for name, alias in key_aliases.items()
    )
    return rows.join(table.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )
