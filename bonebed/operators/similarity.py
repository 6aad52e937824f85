"""Exact set similarity self-join that avoids an all-pairs comparison.

Identical sets are deduplicated first. With members sorted by ascending frequency, similar sets share several prefix
members (prefix and positional filtering, Xiao et al. 2008). Candidates are therefore joined on member pairs, which
yields far fewer false positives than joining on single members. To limit the number of pairs, a large set's members
are hashed into buckets (the ``class`` column) and paired within each. By the pigeonhole principle, with k buckets
and k + 1 shared members, two must fall into the same bucket.

A 256-bit parity signature, which differs in at most one bit per unshared member, then prunes most candidates
in the task that generates them, so little more than the final result is shuffled and verified.
Sets are never collected into a single row.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from bonebed.operators.joins import join_in_blocks, lookup_join
from bonebed.operators.ordering import with_preceding_aggregates
from bonebed.session import run_concurrently
from bonebed.sources.scratch import materialize

_CANDIDATE_JOIN_KEYS = ["classes", "member", "rarer_member"]
_SIGNATURE = [f"signature_{word}" for word in range(4)]


def find_similar_groups(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return (a, b, shared, jaccard) for all group pairs a < b with Jaccard similarity of at least ``threshold``.

    ``memberships`` must be a materialized table of distinct (group, member) rows.
    """
    sets, group_mapping = deduplicate_sets(memberships, min_size)
    viable_pairs = generate_candidate_pairs(
        memberships, sets, threshold, min_size
    ).filter(_is_viable_candidate(threshold))
    candidates = viable_pairs.selectExpr(
        "group", "other_group", "size + other_size AS sizes"
    )
    probes = join_in_blocks(materialize(candidates.distinct()), memberships, ["group"])
    shared_members = probes.join(
        memberships.withColumnRenamed("group", "other_group"),
        ["other_group", "member"],
        "semi",
    )
    overlaps = shared_members.groupBy("group", "other_group", "sizes").agg(
        count("*").alias("shared")
    )
    similar_pairs = overlaps.filter(
        _meets_threshold(threshold, col("shared"), col("sizes"))
    )
    identical_pairs = sets.filter("copies > 1").selectExpr(
        "group", "group AS other_group", "2 * size", "size"
    )

    pairs = materialize(
        join_in_blocks(
            materialize(similar_pairs.union(identical_pairs)), group_mapping, ["group"]
        )
    )
    is_canonical_pair = expr("group <> other_group OR copy < other_copy")
    return join_in_blocks(
        pairs,
        group_mapping.toDF("other_group", "other_copy"),
        ["other_group"],
        is_canonical_pair,
    ).selectExpr(
        "least(copy, other_copy) AS a",
        "greatest(copy, other_copy) AS b",
        "shared",
        "shared / (sizes - shared) AS jaccard",
    )


def deduplicate_sets(
    memberships: DataFrame, min_size: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate groups that have identical members.

    Returns one canonical group per distinct set, with its size, signature and number of copies, and a
    (group, copy) mapping from each canonical group to every group it represents.
    """
    bit_mask = expr("shiftleft(1L, CAST(pmod(xxhash64(member), 64) AS int))")
    word_index = pmod(shiftright(xxhash64("member"), 6), len(_SIGNATURE))
    signature = [
        bit_xor(when(word_index == i, bit_mask).otherwise(0)).alias(name)
        for i, name in enumerate(_SIGNATURE)
    ]
    content_hash = struct(*[bit_xor(xxhash64(lit(seed), "member")) for seed in (1, 2)])
    groups = memberships.groupBy(col("group").alias("copy")).agg(
        count("*").alias("size"), *signature, content_hash.alias("content")
    )
    groups = materialize(groups.filter(col("size") >= min_size))
    dedup_keys = ["content", "size", *_SIGNATURE]
    sets = materialize(
        groups.groupBy(dedup_keys).agg(
            F.min("copy").alias("group"), count("*").alias("copies")
        )
    )
    return sets.drop("content"), lookup_join(
        groups, sets, dedup_keys, row_id=["copy"]
    ).select("group", "copy")


def generate_candidate_pairs(
    memberships: DataFrame, sets: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return unpruned candidates: one row per member pair on which a set, as the smaller side, matches another."""
    frequencies = memberships.groupBy("member").agg(count("*").alias("frequency"))
    set_members = lookup_join(
        memberships, sets.select("group", "size"), ["group"], "inner"
    )
    set_members, frequencies = run_concurrently(
        memberships.sparkSession, materialize, [set_members, frequencies]
    )
    ranked = lookup_join(set_members, frequencies, ["member"])
    ranked = with_preceding_aggregates(
        ranked, ["group"], ["frequency", "member"], sums={"rarer": lit(1)}
    )

    # The smaller set of a pair determines the bucket count, so replicate each set for every level a match could use.
    min_match_size = greatest(
        ceil(col("size") * threshold.numerator / threshold.denominator), lit(min_size)
    )
    levels = sequence(
        _partition_level(threshold, min_match_size),
        _partition_level(threshold, col("size")),
    )
    exploded = ranked.withColumn("level", explode(levels)).withColumn(
        "classes", floor(F.pow(2, "level"))
    )
    # Upper bound on the overlap if the sets match at this member, given as many earlier shared members as buckets.
    exploded = exploded.withColumn("at_most", expr("size - rarer + classes"))
    prefixes = exploded.filter(
        _meets_threshold(threshold, col("at_most"), col("size") + col("at_most"))
    )
    prefixes = materialize(
        prefixes.withColumn(
            "class", expr("if(classes = 0, rarer, pmod(hash(member), classes))")
        )
    )

    bucket_keys = ["group", "classes", "class"]
    rarer_members = prefixes.selectExpr(
        *bucket_keys, "member AS rarer_member", "rarer AS its_place"
    )
    with_signatures = lookup_join(
        prefixes,
        sets.select("group", *_SIGNATURE),
        ["group"],
        "inner",
        row_id=["member"],
    )
    member_pairs = with_signatures.join(rarer_members, bucket_keys).filter(
        "its_place < rarer OR classes = 0"
    )
    # Hash collisions only add false-positive candidates.
    join_key = xxhash64(*_CANDIDATE_JOIN_KEYS).alias("place")
    member_pairs = materialize(
        member_pairs.select(join_key, "group", "size", *_SIGNATURE, "level", "at_most")
    )
    is_own_level = col("level") == _partition_level(threshold, col("size"))
    smaller = member_pairs.filter(
        is_own_level & _meets_threshold(threshold, col("at_most"), 2 * col("size"))
    )
    larger = member_pairs.withColumnsRenamed(
        {name: f"other_{name}" for name in member_pairs.columns if name != "place"}
    )
    return join_in_blocks(smaller, larger, ["place"])


def _partition_level(threshold: Fraction, size: Column) -> Column:
    """Return log2 of the bucket count for this set size, or -1 (no buckets) if one shared member may be enough."""
    min_overlap = ceil(
        2 * size * threshold.numerator / (threshold.numerator + threshold.denominator)
    )
    return when(min_overlap < 2, -1).otherwise(
        greatest(floor(log2(min_overlap / 8)), lit(0))
    )


def _meets_threshold(threshold: Fraction, overlap: Column, size_sum: Column) -> Column:
    """Check whether two sets meet the Jaccard threshold, using integer arithmetic to stay exact."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _is_viable_candidate(threshold: Fraction) -> Column:
    size_sum = expr("size + other_size")
    hamming_distance = expr(
        " + ".join(f"bit_count({name} ^ other_{name})" for name in _SIGNATURE)
    )
    return (
        _meets_threshold(threshold, size_sum - hamming_distance, 2 * size_sum)
        & _meets_threshold(threshold, least("at_most", "other_at_most"), size_sum)
        & expr("size < other_size OR (size = other_size AND group < other_group)")
    )
