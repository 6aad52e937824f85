"""Graph algorithms whose iteration count is logarithmic in the longest path. Each iteration is materialized until the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from bonebed.operators.joins import lookup_join
from bonebed.sources.scratch import materialize, release


def connected_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label each node in the edge list (src, dst) with its component. Each ``by`` group is a separate graph.

    The label is the component's minimum node. Large-star and small-star steps alternate (Kiveris et al. 2014):
    each node connects first its larger neighbours, then its smaller ones, to the minimum of its neighbourhood.
    The edge count never grows, and a graph that is close to a star forest converges in one or two iterations.
    """
    edges = _canonicalize_edges(edges, by)
    while not _is_star_forest(edges, by):
        large_star = _canonicalize_edges(
            _with_min_neighbour(edges, "src", by).withColumn(
                "src", coalesce("lowest", "src")
            ),
            by,
        )
        release(edges)
        small_star_cols = {
            "src": col("lowest"),
            "dst": expr("if(src = lowest, dst, src)"),
        }
        edges = _canonicalize_edges(
            _with_min_neighbour(large_star, "dst", by).withColumns(small_star_cols), by
        )
        release(large_star)
    roots = edges.select(
        *by, col("src").alias("node"), col("src").alias("component")
    ).distinct()
    return roots.union(edges.select(*by, "dst", "src"))


def resolve_chains(
    edges: DataFrame, node: str, successor: str, by: Sequence[str] = ()
) -> DataFrame:
    """Resolve each node, which has at most one successor, to its terminal node. Returns final, hops and circular.

    Uses pointer jumping, which doubles the distance covered in each iteration. An unresolved chain that terminates
    resolves at least one node per iteration, so once an iteration resolves none, the remaining chains are cyclic.
    """
    chains = edges.select(
        *by,
        node,
        col(successor).alias("final"),
        expr("1L AS hops"),
        expr("false AS ended"),
    )
    chains, previous_count = materialize(chains), None
    while (unresolved_count := chains.filter("NOT ended").count()) not in (
        0,
        previous_count,
    ):
        next_hops = chains.select(
            *by,
            col(node).alias("final"),
            struct("final", "hops", "ended").alias("next"),
        )
        advanced = lookup_join(
            chains.filter("NOT ended"), next_hops, [*by, "final"]
        ).select(
            *by,
            node,
            coalesce("next.final", "final").alias("final"),
            (col("hops") + zeroifnull("next.hops")).alias("hops"),
            coalesce("next.ended", lit(True)).alias("ended"),
        )
        updated_chains = materialize(
            chains.filter("ended").unionByName(advanced).hint("rebalance")
        )
        release(chains)
        chains = updated_chains
        previous_count = unresolved_count
    results = {column: when(col("ended"), col(column)) for column in ("final", "hops")}
    return chains.withColumns({**results, "circular": ~col("ended")}).drop("ended")


def _canonicalize_edges(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Drop self-loops, orient the edges so that src < dst, then deduplicate and materialize them."""
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return materialize(edges.filter("src <> dst").select(*by, *endpoints).distinct())


def _with_min_neighbour(edges: DataFrame, end: str, by: Sequence[str]) -> DataFrame:
    """Add the minimum neighbour of each edge's ``end`` node, or null if that node has no smaller neighbour."""
    min_neighbours = edges.groupBy(*by, col("dst").alias(end)).agg(
        F.min("src").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, [*by, end], row_id=["src", "dst"])


def _is_star_forest(edges: DataFrame, by: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        *by, posexplode(array("src", "dst")).alias("is_higher", "node")
    )
    degrees = endpoints.groupBy(*by, "node").agg(
        count("*").alias("degree"), F.max("is_higher").alias("is_higher")
    )
    return degrees.filter("degree > 1 AND is_higher = 1").isEmpty()
