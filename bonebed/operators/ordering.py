"""Order-dependent operators that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from bonebed.functions import ColumnOrName, as_column
from bonebed.operators.sizes import fits_broadcast
from bonebed.schema import quoted
from bonebed.sources.scratch import materialize

# monotonically_increasing_id stores the row's position in this many low bits, and the partition ID in the upper bits.
_POSITION_BITS = 33


def ascending(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort keys for the columns."""
    return [asc_nulls_last(quoted(name)) for name in columns]


def top_k_per_group(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int,
    by: Sequence[str] = (),
    rank: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark limits each input partition to its top ``k`` rows per group before the shuffle. Without ``by``,
    the limit is applied first, so the unpartitioned window processes only ``k`` rows.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by`` (ascending, nulls last).

    Implemented as an aggregate, so each partition shuffles only one candidate per key. ``count_as`` names an
    optional column for the key's row count before deduplication.
    """
    value_cols = [name for name in df.columns if name not in key]
    sort_col_names = [column for column in order_by if isinstance(column, str)]
    fields = []
    for index, column in enumerate(order_by):
        name = column if isinstance(column, str) else f"_order_{index}"
        fields += [isnull(as_column(column)), as_column(column).alias(name)]
    fields += [quoted(name) for name in value_cols if name not in sort_col_names]
    count_cols = [count_as] if count_as else []
    first_rows = df.groupBy(*key).agg(
        F.min(struct(*fields)).alias("_first"),
        *[count("*").alias(c) for c in count_cols],
    )
    return first_rows.select(
        *key, *[f"_first.{quoted(name)}" for name in value_cols], *count_cols
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers starting at ``after + 1``. The ordering must have no ties.

    Rows are range-partitioned and sorted in parallel. Only the partition sizes are collected to the driver, to
    convert each position within a partition into a global row number.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))),
        initial=after + 1,
    )
    offset_array = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return indexed.withColumn(
        output_col, offset_array[partition_id] + col(output_col) % 2**_POSITION_BITS
    )


def with_preceding_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, ColumnOrName] | None = None,
    maxima: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows in each group, excluding the current row.

    A group's first row gets zero sums and null maxima. The ordering must have no ties.

    A plain window processes each group in one task, so it is used only for input small enough to broadcast. Larger
    input is range-partitioned evenly, regardless of group boundaries. A window runs within each partition, and its
    result is combined with the group's aggregates from earlier partitions.
    """
    sums, maxima = sums or {}, maxima or {}
    measures = {name: (F.sum, value) for name, value in sums.items()}
    measures |= {name: (F.max, value) for name, value in maxima.items()}
    if fits_broadcast(df):
        rows = df
        window_keys = by
        offsets = dict.fromkeys(measures, lit(None))
    else:
        partitioned = materialize(
            df.repartitionByRange(*by, *order_by).withColumn(
                "_slice", spark_partition_id()
            )
        )
        rows = _with_partition_offsets(partitioned, by, measures)
        window_keys = ["_slice", *by]
        offsets = col("_carried")

    preceding_rows = (
        Window.partitionBy(*window_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    results = {}
    for name, (agg_func, value) in measures.items():
        local_agg = agg_func(value).over(preceding_rows)
        offset = offsets[name]
        results[name] = (
            zeroifnull(local_agg) + zeroifnull(offset)
            if name in sums
            else greatest(local_agg, offset)
        )
    return rows.withColumns(results).drop("_slice", "_carried")


def _with_partition_offsets(
    partitioned: DataFrame, by: Sequence[str], measures: Mapping[str, tuple]
) -> DataFrame:
    """Add to each row its group's aggregates over all earlier partitions.

    At most one group per partition continues from an earlier partition, which bounds the broadcast size.
    """
    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_partitions = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [
        agg_func(name).over(preceding_partitions).alias(name)
        for name, (agg_func, _) in measures.items()
    ]
    offsets = (
        partitioned.groupBy("_slice", *by)
        .agg(
            *[
                agg_func(value).alias(name)
                for name, (agg_func, value) in measures.items()
            ]
        )
        .select(
            struct("_slice", *by).alias("_group"),
            F.row_number().over(group_window).alias("_slices_so_far"),
            *offset_cols,
        )
        .filter("_slices_so_far > 1")
        .select("_group", struct(*measures).alias("_carried"))
    )
    return partitioned.join(
        broadcast(offsets), struct("_slice", *by) == col("_group"), "left"
    ).drop("_group")
