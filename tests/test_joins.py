import pytest
from pyspark.sql.functions import expr, spark_partition_id

from bonebed.operators.joins import join_in_blocks, lookup_join
from bonebed.operators.sizes import fits_broadcast
from tests.comparing import assert_same_rows


def largest_task_share(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, how, null_safe):
    df = spark.range(3000, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )
    lookup_df = spark.range(1000).selectExpr(
        "CAST(nullif(id, 0) AS int) AS k", "id AS v"
    )
    expected = df.join(
        lookup_df.withColumnRenamed("k", "j"),
        expr("k <=> j" if null_safe else "k = j"),
        how,
    ).drop("j")
    assert_same_rows(lookup_join(df, lookup_df, ["k"], how, null_safe), expected)


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    df = spark.range(8000, numPartitions=16).selectExpr("if(id % 2 = 0, 7, id) AS k")
    lookup_df = spark.range(8000).selectExpr("id AS k", "id AS v")
    assert largest_task_share(df.join(lookup_df, "k")) > 0.5
    assert largest_task_share(lookup_join(df, lookup_df, ["k"], "inner")) < 0.2


def test_only_small_dataframes_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_block_join_emits_each_pair_once_and_distributes_hot_key(spark, as_if_large):
    left = spark.range(200).selectExpr("if(id < 150, 0, id % 7) AS k", "id AS a")
    right = spark.range(120).selectExpr("if(id < 90, 0, id % 5) AS k", "id AS b")
    joined = join_in_blocks(left, right, ["k"], expr("a < b"), block_rows=10)
    assert_same_rows(joined, left.join(right, "k").filter("a < b"))
    assert largest_task_share(joined) < 0.3


@pytest.mark.parametrize("row_id", [(), ["id"]])
def test_lookup_join_distributes_hot_key_from_single_input_partition(
    spark, as_if_large, row_id
):
    df = (
        spark.range(8000)
        .selectExpr("id", "if(id % 2 = 0, 7, id) AS k")
        .repartition(16, "k")
    )
    lookup_df = spark.range(8000).selectExpr("id AS k", "id AS v")
    assert (
        largest_task_share(lookup_join(df, lookup_df, ["k"], "inner", row_id=row_id))
        < 0.2
    )
