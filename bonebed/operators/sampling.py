"""Deterministic random sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit, xxhash64

from bonebed.operators.ordering import top_k_per_group


def sample_per_group(
    df: DataFrame, by: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``sample_size`` distinct rows per group, or all of them if the group has fewer.

    Rows are ranked by a content hash, so the sample is independent of input order. Adds draw_no, group_rows,
    and weight, the number of rows that each sampled row represents. Group keys must not be null.
    """
    distinct_df = df.distinct()
    sampled = top_k_per_group(
        distinct_df,
        [xxhash64(lit(seed), *df.columns), *df.columns],
        sample_size,
        by,
        rank="draw_no",
    )
    group_counts = distinct_df.groupBy(*by).agg(count("*").alias("group_rows"))
    return sampled.join(group_counts, list(by)).withColumn(
        "weight", col("group_rows") / least("group_rows", lit(sample_size))
    )
