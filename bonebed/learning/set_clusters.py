"""Community detection for sets with overlapping members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from bonebed.functions.aggregates import top_label_by_weight
from bonebed.operators.joins import lookup_join
from bonebed.sources.scratch import materialize, release


def cluster_sets(
    memberships: DataFrame,
    group_col: str,
    member_col: str,
    by: Sequence[str],
    resolution: float = 0.5,
    tolerance: float = 0.002,
) -> DataFrame:
    """Assign each group a ``cluster`` by detecting communities in the bipartite graph of groups and members.

    Uses label propagation to increase bipartite modularity (Barber and Clark 2009). Each member starts with the label
    of its largest group. Groups and members then alternately adopt the label whose edge count most exceeds
    ``resolution`` times the count expected by chance. Iteration stops once the gain per edge is at most ``tolerance``.
    The number of clusters is determined by the edges alone, and groups are never compared pairwise.

    ``memberships`` must be materialized and deduplicated. Each value of ``by`` defines a separate graph. Members of
    only one group connect no groups and are ignored. A group with only such members forms a singleton cluster.
    """
    group_keys = [*by, group_col]
    member_keys = [*by, member_col]
    group_sizes = materialize(memberships.groupBy(group_keys).count())
    initial_labels = lookup_join(memberships, group_sizes, group_keys).groupBy(
        member_keys
    )
    initial_labels = initial_labels.agg(
        top_label_by_weight(group_col, "count").alias("cluster"),
        count("*").alias("links"),
    ).filter("links > 1")
    member_labels = materialize(initial_labels)
    member_degrees = member_labels.select(
        *member_keys, col("links").alias(f"{member_col}_links")
    )
    shared_memberships = lookup_join(memberships, member_degrees, member_keys, "inner")
    group_degrees = materialize(
        shared_memberships.groupBy(group_keys).agg(
            count("*").alias(f"{group_col}_links")
        )
    )
    edges = materialize(
        lookup_join(
            shared_memberships, group_degrees, group_keys, keys_like=memberships
        )
    )

    group_labels = _propagate_labels(
        edges, group_col, member_col, member_labels, by, resolution
    )
    prev_modularity = 0.0
    gain = 1.0
    while gain > tolerance:
        release(member_labels)
        member_labels = _propagate_labels(
            edges, member_col, group_col, group_labels, by, resolution
        )
        release(group_labels)
        group_labels = _propagate_labels(
            edges, group_col, member_col, member_labels, by, resolution
        )
        modularity = (
            group_labels.agg(F.sum("surplus") / F.sum("links")).first()[0] or 0.0
        )
        prev_modularity, gain = modularity, modularity - prev_modularity
    release(member_labels, group_degrees, edges)
    return group_sizes.join(group_labels, group_keys, "left").select(
        *group_keys, coalesce("cluster", group_col).alias("cluster")
    )


def _propagate_labels(
    edges: DataFrame,
    node_col: str,
    neighbour_col: str,
    labels: DataFrame,
    by: Sequence[str],
    resolution: float,
) -> DataFrame:
    """Return each node's best cluster given its neighbours' ``labels``, with its degree and ``surplus`` edge count."""
    cluster_degrees = labels.groupBy(*by, "cluster").agg(
        F.sum("links").alias("cluster_links")
    )
    edge_totals = labels.groupBy(*by).agg(F.sum("links").alias("all_links"))
    candidates = lookup_join(
        lookup_join(labels, cluster_degrees, [*by, "cluster"]),
        edge_totals,
        by,
        keys_like=labels,
    )
    candidates = materialize(
        candidates.select(
            *by, neighbour_col, "cluster", expr("cluster_links / all_links AS share")
        )
    )
    votes = lookup_join(edges, candidates, [*by, neighbour_col]).withColumnRenamed(
        f"{node_col}_links", "links"
    )
    votes = votes.groupBy(*by, node_col, "links", "cluster", "share").count()
    surplus = col("count") - resolution * col("links") * col("share")
    best_label_aggs = top_label_by_weight("cluster", surplus).alias("cluster"), F.max(
        surplus
    ).alias("surplus")
    new_labels = materialize(
        votes.groupBy(*by, node_col, "links").agg(*best_label_aggs)
    )
    release(candidates)
    return new_labels
