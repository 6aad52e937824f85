"""Tests that estimates and samples stay within their stated error bounds."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col, count, count_distinct, lit, lower

from bonebed.fossils.inputs import clean_rows, raw_rows
from bonebed.operators import sketches
from bonebed.operators.sampling import sample_per_group
from bonebed.plans import estimates, maps
from tests.comparing import assert_same_rows


@pytest.fixture(params=["odd_data", "medium_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, data):
    raw = raw_rows(spark, data).drop("site_notes").toPandas()
    actual = estimates.approx_quantiles(spark, data).collect()
    assert len(actual) == 40
    for row in actual:
        values = raw[raw.dataset_type == row.dataset_type][row.column_name].dropna()
        quantile = row.percentile_no / 100
        assert row.n == len(values) and row.estimate in set(values)
        assert (values < row.estimate).sum() <= (quantile + 0.001) * row.n + 1
        assert (values <= row.estimate).sum() >= (quantile - 0.001) * row.n - 1


def test_approx_frequent_taxa_are_within_error_bounds(spark, data):
    taxon_counts = Counter(
        map(
            tuple,
            clean_rows(spark, data)
            .select("dataset_type", "accepted_name")
            .dropna()
            .collect(),
        )
    )
    dataset_counts = Counter(dataset for dataset, _ in taxon_counts.elements())
    actual = {
        row[:2]: row for row in estimates.approx_frequent_taxa(spark, data).collect()
    }
    assert {
        key for key, n in taxon_counts.items() if n >= 0.005 * dataset_counts[key[0]]
    } <= set(actual)
    for key, row in actual.items():
        assert (
            row.dataset_rows == dataset_counts[key[0]]
            and taxon_counts[key] >= 0.004 * row.dataset_rows
        )
        assert (
            abs(row.approx_occurrences - taxon_counts[key]) <= 0.001 * row.dataset_rows
        )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 256 = 1 THEN -2 ELSE id END AS v"
    )
    (actual,) = sketches.frequent_values(df, "v", share=0.005, error=0.001).collect()
    assert actual.v == -1 and abs(actual.estimate - 2000) <= 400


def test_richness_rollup_approximates_exact_cube(spark, data):
    group_cols = ["dataset_type", "period_group", "cc"]
    df = clean_rows(spark, data).withColumn("kingdom", lower("dataset_type"))
    taxon_count = count_distinct("kingdom", "accepted_name")
    cube = df.cube(group_cols).agg(
        count("*"), taxon_count, count_distinct("collection_no")
    )
    expected = {row[:3]: row[3:] for row in cube.fillna("(all)", group_cols).collect()}
    actual = {
        row[:3]: row[3:]
        for row in estimates.approx_richness_rollup(spark, data).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (occurrences, *distinct_counts) in expected.items():
        assert actual[key][0] == occurrences and list(actual[key][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_merges_summaries_of_overlapping_batches(spark):
    left, right = (
        sketches.build_distinct_summaries(
            batch.withColumn("g", lit("a")), ["g"], {"ids": col("id")}, "n"
        )
        for batch in (spark.range(200_000), spark.range(100_000, 300_000))
    )
    merged = sketches.merge_summaries(left.union(right), ["g"], "n").first()
    assert merged.n == 400_000 and merged.ids == pytest.approx(300_000, rel=0.05)


def test_map_sample_is_capped_and_weighted_per_cell(spark, data):
    point_cols = ["dataset_type", "occurrence_no", "lat", "lng"]
    cell_cols = ["dataset_type", "lat_cell", "lng_cell"]
    points = (
        clean_rows(spark, data)
        .select(point_cols)
        .distinct()
        .where("abs(lat) <= 90 AND abs(lng) <= 180")
        .toPandas()
    )
    points = points.assign(lat_cell=points.lat // 5 * 5, lng_cell=points.lng // 5 * 5)
    sample = maps.map_point_sample(spark, data).toPandas()
    cell_sizes = points.groupby(cell_cols).size()
    assert (
        len(pd.merge(sample, points).drop_duplicates(point_cols))
        == len(sample)
        == cell_sizes.clip(upper=20).sum()
    )
    for key, cell_sample in sample.groupby(cell_cols):
        assert sorted(cell_sample.draw_no) == list(
            range(1, min(cell_sizes[key], 20) + 1)
        )
        assert set(cell_sample.cell_points) == {
            cell_sizes[key]
        } and cell_sample.weight.sum() == pytest.approx(cell_sizes[key])


def test_sampling_is_uniform_and_independent_of_input_order(spark):
    df = spark.range(20_000).selectExpr("id DIV 10 AS g", "id % 10 AS place")
    sample = sample_per_group(df, ["g"], 3)
    assert_same_rows(sample, sample_per_group(df.repartition(5, "place"), ["g"], 3))
    assert [
        row[1] for row in sample.groupBy("place").count().collect()
    ] == pytest.approx([600] * 10, abs=80)
