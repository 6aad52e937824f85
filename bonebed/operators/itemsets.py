"""Frequent itemset mining: find members that co-occur in groups, with exact support counts.

Generating all member pairs is quadratic in the group size. Four optimizations limit that cost:

* Apriori pruning: only frequent members are paired, and only frequent pairs are extended (Agrawal and Srikant 1994).
* An itemset that occurs in ``min_support`` groups must also occur outside any ``min_support - 1`` of them, so
  that many of the largest groups can skip pair generation. Each member instead has a bitmask with one bit per
  skipped group, and those groups contribute the number of bits set in all of the itemset's masks to its support.
* Groups with identical members are deduplicated by a 128-bit fingerprint and paired once, with a weight.
* The remaining large groups are joined in blocks, distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from bonebed.operators.joins import join_in_blocks, lookup_join
from bonebed.session import run_concurrently
from bonebed.sources.scratch import materialize

_MASK_BITS = 63

_PROXY_ROWS = 20_000


@dataclass(frozen=True)
class _EncodedMemberships:
    """The frequent members (id, member, support) and their rows (group, weight, id, mask, side) for pair generation."""

    members: DataFrame
    rows: DataFrame

    def decode(self, itemsets: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Replace each member ID column with ``<id_col>_member`` and ``<id_col>_support``."""
        decoded = itemsets
        for id_col in id_cols:
            lookup = self.members.selectExpr(
                f"id AS {id_col}",
                f"member AS {id_col}_member",
                f"support AS {id_col}_support",
            )
            decoded = lookup_join(decoded, lookup, [id_col], keys_like=itemsets)
        return decoded.drop(*id_cols)


def frequent_bipartite_pairs(memberships: DataFrame, min_support: int) -> DataFrame:
    """Find pairs with one member from each side that co-occur in at least ``min_support`` groups.

    ``memberships`` must be materialized, with distinct rows (group, member, side), where side is a boolean. Returns
    a_member and a_support for the true side, b_member and b_support for the false side, and the pair's support.
    """
    cost = count_if("side") * count_if(~col("side"))
    encoded = _encode_memberships(memberships, min_support, cost)
    left = encoded.rows.filter("side").selectExpr(
        "group", "weight", "id AS a", "mask AS a_mask"
    )
    right = encoded.rows.filter("NOT side").selectExpr(
        "group", "id AS b", "mask AS b_mask"
    )
    candidate_pairs = join_in_blocks(left, right, ["group"]).withColumn(
        "mask", expr("a_mask & b_mask")
    )
    return encoded.decode(
        _count_frequent_itemsets(candidate_pairs, ["a", "b"], min_support), ["a", "b"]
    )


def frequent_pairs_and_trios(memberships: DataFrame, min_support: int) -> DataFrame:
    """Find itemsets of two or three members that occur in at least ``min_support`` groups.

    ``memberships`` must be materialized, with distinct rows (group, member). Returns the itemset's support, plus
    member and support columns for its items a, b and c, in no particular order. The c columns are null for a pair.
    """
    encoded = _encode_memberships(
        memberships.withColumn("side", lit(True)), min_support, count("*") - 1
    )
    left = encoded.rows.selectExpr("group", "weight", "id AS a", "mask AS a_mask")
    right = encoded.rows.selectExpr("group", "id AS b", "mask AS b_mask")
    candidate_pairs = join_in_blocks(left, right, ["group"], expr("a < b"))
    candidate_pairs = candidate_pairs.selectExpr(
        "group", "weight", "a", "b", "a_mask & b_mask AS mask"
    )
    pairs = materialize(
        _count_frequent_itemsets(candidate_pairs, ["a", "b"], min_support)
    )

    # Approximate the key distribution from the support counts, so hot key detection does not rerun the self-join.
    support_per_row = (pairs.agg(F.sum("support")).first()[0] or 1) / _PROXY_ROWS
    proxy_keys = pairs.withColumn(
        "copy",
        explode(array_repeat(lit(0), (col("support") / support_per_row).cast("int"))),
    )
    prefixes = materialize(
        lookup_join(
            candidate_pairs,
            pairs,
            ["a", "b"],
            "semi",
            keys_like=proxy_keys,
            row_id=["group"],
        )
    )
    extensions = prefixes.selectExpr("group", "a", "b AS c", "mask AS c_mask")
    candidate_trios = join_in_blocks(
        prefixes, extensions, ["group", "a"], expr("b < c")
    )
    trios = _count_frequent_itemsets(
        candidate_trios.withColumn("mask", expr("mask & c_mask")),
        ["a", "b", "c"],
        min_support,
    )
    return encoded.decode(
        pairs.unionByName(trios, allowMissingColumns=True), ["a", "b", "c"]
    )


def _encode_memberships(
    memberships: DataFrame, min_support: int, cost: Column
) -> _EncodedMemberships:
    """Assign IDs to frequent members and select the groups to pair. ``cost`` is zero for a group with no pairs."""
    fingerprint = struct(
        *[bit_xor(xxhash64(lit(seed), "member", "side")) for seed in (1, 2)]
    )
    groups = memberships.groupBy("group").agg(
        cost.alias("cost"), fingerprint.alias("content")
    )
    groups = materialize(groups.filter("cost > 0"))

    largest_groups = [
        row.group
        for row in groups.orderBy(desc("cost"), "group").take(
            min(min_support - 1, _MASK_BITS)
        )
    ]
    bit = coalesce(
        *[
            when(col("group") == group, 1 << index)
            for index, group in enumerate(largest_groups)
        ],
        lit(0),
    )
    members = memberships.groupBy("member", "side").agg(
        count("*").alias("support"), bit_or(bit).alias("mask")
    )
    members = members.filter(col("support") >= min_support).withColumn(
        "id", monotonically_increasing_id()
    )

    by_fingerprint = groups.filter(~col("group").isin(largest_groups)).groupBy(
        "content"
    )
    unique_groups = by_fingerprint.agg(
        F.min("group").alias("group"), count("*").alias("weight")
    ).drop("content")
    members, unique_groups = run_concurrently(
        memberships.sparkSession, materialize, [members, unique_groups]
    )
    rows = lookup_join(
        lookup_join(memberships, members, ["member", "side"], "inner"),
        unique_groups,
        ["group"],
        "inner",
    )
    return _EncodedMemberships(
        members, materialize(rows.select("group", "weight", "id", "mask", "side"))
    )


def _count_frequent_itemsets(
    candidates: DataFrame, id_cols: Sequence[str], min_support: int
) -> DataFrame:
    counts = candidates.groupBy(*id_cols).agg(
        (F.sum("weight") + bit_count(F.max("mask"))).alias("support")
    )
    return counts.filter(col("support") >= min_support)
