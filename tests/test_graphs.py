from bonebed.operators.graphs import connected_components, resolve_chains
from bonebed.sources import files
from bonebed.sources.scratch import get_shared_folder
from tests.comparing import assert_same_rows, groups_from_labels


def test_connected_components_of_long_chain_star_and_separate_graphs(spark):
    chain = [("a", node, node + 1) for node in range(150)]
    star = [("a", 1000, node) for node in range(1000, 1100)]
    edges = spark.createDataFrame(
        [*chain, *star, ("b", 0, 1000), ("b", 1000, 0)], ["g", "src", "dst"]
    )
    labels = {
        (row.g, row.node): (row.g, row.component)
        for row in connected_components(edges, ["g"]).collect()
    }
    expected = [("a", range(151)), ("a", range(1000, 1100)), ("b", [0, 1000])]
    assert groups_from_labels(labels) == {
        frozenset((graph, node) for node in nodes) for graph, nodes in expected
    }


def test_resolves_long_chains_and_flags_cycles(spark):
    chain = [(node, node + 1) for node in range(100)]
    cyclic_edges = [(200, 201), (201, 202), (202, 203), (203, 201), (300, 300)]
    resolved = resolve_chains(
        spark.createDataFrame(chain + cyclic_edges, ["name", "next_name"]),
        "name",
        "next_name",
    )
    expected_chain_rows = [(node, 100, 100 - node, False) for node, _ in chain]
    assert_same_rows(
        resolved,
        expected_chain_rows + [(node, None, None, True) for node, _ in cyclic_edges],
    )


def test_only_final_iteration_output_remains_on_disk(spark):
    entries_before = files.list_matching_names(spark, get_shared_folder(spark), "*")
    labels = connected_components(
        spark.range(40).selectExpr("id * 7 % 41 AS src", "(id + 1) * 7 % 41 AS dst")
    )
    assert {row.component for row in labels.collect()} == {0}
    assert (
        len(files.list_matching_names(spark, get_shared_folder(spark), "*"))
        == len(entries_before) + 1
    )
