import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from bonebed.operators.comparison import ComparisonGroups
from bonebed.operators.intervals import count_overlaps, summarize_coverage
from bonebed.operators.ordering import (
    first_per_key,
    number_rows,
    with_preceding_aggregates,
)
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("size", [0, 3, 2000])
def test_row_numbers_are_consecutive_and_ordered(spark, size):
    values = random.Random(size).sample(range(-(10**15), 10**15), size)
    numbered_df = number_rows(
        spark.createDataFrame(zip(values), "v bigint"), ["v"], "n", after=40
    )
    assert_same_rows(
        numbered_df, [(value, n) for n, value in enumerate(sorted(values), start=41)]
    )


def test_running_aggregates_carry_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id % 50 END AS g", "id", "hash(id) AS v"
    )
    preceding_window = (
        Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*",
        zeroifnull(F.sum("v").over(preceding_window)),
        F.max("v").over(preceding_window),
    )
    assert_same_rows(
        with_preceding_aggregates(
            df, ["g"], ["id"], sums={"s": "v"}, maxima={"m": "v"}
        ),
        expected_df,
    )


def test_first_per_key_keeps_entire_row_and_sorts_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, 2, None), (1, 3, "c"), (2, None, "d")],
        "k int, o int, v string",
    )
    assert_same_rows(
        first_per_key(df, ["k"], ["o"], count_as="n"),
        [(1, 2, None, 3), (2, None, "d", 1)],
    )


def test_count_overlaps_matches_brute_force(spark):
    rng = random.Random(3)
    intervals = [
        (0, rng.choice("ab"), (low := rng.randrange(60)), low + rng.randrange(4))
        for _ in range(400)
    ]
    left, right = (
        [interval[2:] for interval in intervals if interval[1] == side] for side in "ab"
    )
    overlap_count = sum(
        low <= other_high and other_low <= high
        for low, high in left
        for other_low, other_high in right
    )
    df = spark.createDataFrame(intervals, ["g", "side", "low", "high"])
    counts_df = count_overlaps(
        df, ComparisonGroups("side", {"a": "a", "b": "b"}), ["g"], "low", "high"
    )
    assert_same_rows(counts_df, [(0, len(left), len(right), overlap_count)])


def test_coverage_merges_adjacent_and_nested_intervals(spark):
    intervals = [
        (0.0, 10.0),
        (1.0, 2.0),
        (3.0, 4.0),
        (10.0, 11.0),
        (15.0, 15.0),
        (15.0, 15.0),
        (16.0, 18.0),
    ]
    df = spark.createDataFrame(intervals, ["low", "high"]).withColumn("g", lit(0))
    assert_same_rows(
        summarize_coverage(df, ["g"], "low", "high"), [(0, 7, 0.0, 18.0, 3, 13.0, 4.0)]
    )
