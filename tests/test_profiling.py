"""Test the profiling and cleaning operators on generic, non-fossil tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from bonebed.operators.cleaning import Filter, MissingColumnsError, CleaningSpec, clean
from bonebed.operators.distributions import describe, histogram
from bonebed.operators.frequencies import compute_composition
from bonebed.operators.rollups import filter_by_selection
from bonebed.plans.exploration import exploration_summary
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "values",
    [[1, 2, 3, 10], [4, 4, 4], np.arange(101) / 10, 1e6 + np.arange(500) % 7 / 3],
)
def test_describe_and_histogram_match_pandas_and_numpy(spark, values):
    df = spark.createDataFrame(zip(map(float, values)), "v double")
    assert list(describe(df, ["v"]).first()[1:]) == pytest.approx(
        list(pd.Series(values).describe())
    )
    counts, edges = np.histogram(values, bins=50)
    expected = zip(range(50), edges.tolist(), edges[1:].tolist(), counts.tolist())
    assert_same_rows(histogram(df, "v", 50), expected)


def test_composition_returns_zero_for_missing_labels_and_null_for_empty_groups(spark):
    df = spark.createDataFrame(
        [("a", "p"), ("a", "q"), ("b", "p"), ("c", "r")], ["label", "era"]
    )
    composition_df = compute_composition(df, "label", 2, "era", ["p", "q", "r"]).select(
        "era", "label", "n"
    )
    expected_counts = [("p", "a", 1), ("p", "b", 1), ("q", "a", 1), ("q", "b", 0)]
    assert_same_rows(
        composition_df, [*expected_counts, ("r", "a", None), ("r", "b", None)]
    )


def test_selection_filter_combines_values_with_or_and_columns_with_and(spark):
    df = spark.createDataFrame(
        [("a", "p"), ("b", "q"), ("c", "p"), (None, "p")], ["one", "other"]
    )
    assert_same_rows(filter_by_selection(df, one=["a", "b"], other=["p"]), [("a", "p")])
    assert filter_by_selection(df, one=None, other=[]).count() == 4


def test_clean_applies_custom_spec(spark):
    df = spark.createDataFrame(
        [("shop", -1, None), ("shop", 2, None), ("web", -3, "x")],
        ["origin", "n", "note"],
    )
    positive_filter = Filter("positive", col("n") > 0, only_for="shop")
    spec = CleaningSpec(
        ["n", "note"],
        "origin",
        [positive_filter],
        {"note": "-"},
        {"twice": col("n") * 2},
    )
    assert_same_rows(clean(df, spec), [(2, "-", 4, "shop"), (-3, "x", -6, "web")])
    with pytest.raises(MissingColumnsError, match="note"):
        clean(df.drop("note"), spec)


def test_exploration_writes_its_reports(spark, medium_data, tmp_path):
    exploration_summary(spark, medium_data, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/columns").where("shared").count() == 38
    top_values_pdf = (
        spark.read.parquet(f"{tmp_path}/most_frequent")
        .where("dataset_type = 'Plantae'")
        .toPandas()
    )
    plants_pdf = pd.read_parquet(f"{medium_data}/plants.parquet")
    reported_counts = {
        name: sorted(group.n, reverse=True)
        for name, group in top_values_pdf.groupby("column_name")
    }
    top_k = {"early_interval": 20, "cc": 15, "phylum": 10}
    assert reported_counts == {
        name: list(plants_pdf[name].value_counts().head(k)) for name, k in top_k.items()
    }
