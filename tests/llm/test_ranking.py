from pyspark.sql.functions import col, input_file_name

from bonebed.llm.ranking import DuplicateKeyRanks


def test_ranks_follow_key_order_across_partitions_and_batches_and_exclude_unique_keys(
    spark, as_if_large, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 500 WHEN 1 THEN id DIV 6 ELSE 1000 + id END AS k"
    )
    ranked = DuplicateKeyRanks(df.withColumn("copy", col("k")), ["k"], "id").rows
    key_ranks = sorted(set(ranked.select("copy", "rank").collect()))
    assert [key for key, _ in key_ranks] == [*range(150), 500]
    assert [rank for _, rank in key_ranks] == sorted({rank for _, rank in key_ranks})
    assert ranked.count() == 600
    assert ranked.filter("copy = 500").select(input_file_name()).distinct().count() > 2
