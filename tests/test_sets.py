"""Test co-occurrence counts and set similarity against brute-force enumeration."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from bonebed.operators.itemsets import (
    frequent_pairs_and_trios,
    frequent_bipartite_pairs,
)
from bonebed.operators.similarity import (
    _is_viable_candidate,
    deduplicate_sets,
    generate_candidate_pairs,
    find_similar_groups,
)
from bonebed.sources.scratch import materialize
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def sets() -> list[set[int]]:
    rng = random.Random(9)
    random_sets = [
        {int(rng.expovariate(0.15)) for _ in range(rng.randrange(1, 14))}
        for _ in range(200)
    ]
    return [
        *random_sets,
        *random_sets[:5],
        set(range(40)),
        set(range(20)),
        set(range(19)),
    ]


@pytest.fixture(scope="module")
def memberships(spark, sets):
    rows = [(group, member) for group, members in enumerate(sets) for member in members]
    return materialize(spark.createDataFrame(rows, ["group", "member"]))


@pytest.mark.parametrize("min_support", [1, 5, 66])
def test_frequent_itemsets_match_brute_force(memberships, sets, min_support):
    counts = Counter(
        frozenset(itemset)
        for members in sets
        for size in (2, 3)
        for itemset in combinations(members, size)
    )
    rows = frequent_pairs_and_trios(memberships, min_support).collect()
    supports = {
        frozenset({row.a_member, row.b_member, row.c_member} - {None}): row.support
        for row in rows
    }
    assert len(supports) == len(rows) > 0
    assert supports == {
        itemset: count for itemset, count in counts.items() if count >= min_support
    }


def test_skewed_group_is_counted_without_pair_explosion(spark):
    large_group_df = spark.range(200_000).selectExpr("-1L AS group", "id AS member")
    small_groups_df = spark.range(200_000).selectExpr(
        "id DIV 2 AS group", "id AS member"
    )
    pairs_df = frequent_bipartite_pairs(
        materialize(
            large_group_df.union(small_groups_df).selectExpr(
                "*", "member % 2 = 0 AS side"
            )
        ),
        min_support=2,
    )
    assert_same_rows(
        pairs_df.groupBy(pairs_df.b_member - pairs_df.a_member, "support").count(),
        [(1, 2, 100_000)],
    )


def test_duplicate_large_groups_generate_pairs_once(spark):
    duplicates_df = spark.range(1000 * 2000).selectExpr(
        "id DIV 2000 AS group", "id % 2000 AS member", "id % 2 = 0 AS side"
    )
    pairs_df = frequent_bipartite_pairs(materialize(duplicates_df), min_support=2)
    assert_same_rows(pairs_df.groupBy("support").count(), [(1000, 1000 * 1000)])


@pytest.mark.parametrize(
    ("threshold", "min_size"),
    [(Fraction(1, 2), 3), (Fraction(4, 5), 3), (Fraction(1, 3), 1)],
)
def test_similar_groups_match_brute_force_jaccard(spark, sets, threshold, min_size):
    rng = random.Random(10)
    sets = [
        *sets,
        *[set(rng.sample(range(130), rng.randrange(20, 120))) for _ in range(60)],
    ]
    rows = [(group, member) for group, members in enumerate(sets) for member in members]
    memberships_df = materialize(spark.createDataFrame(rows, ["group", "member"]))
    eligible_groups = [
        (group, members)
        for group, members in enumerate(sets)
        if len(members) >= min_size
    ]
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(eligible_groups, 2)
        if Fraction(len(set_a & set_b), len(set_a | set_b)) >= threshold
    ]
    assert_same_rows(find_similar_groups(memberships_df, threshold, min_size), expected)


def test_candidate_pairs_exclude_duplicate_sets_and_single_member_overlaps(spark):
    # Each set is a line in the plane over the integers modulo 31 and appears three times. Distinct lines share at most one point.
    lines_df = spark.range(3 * 31 * 31 * 6).selectExpr(
        "id DIV 6 AS group", "id % 6 AS x"
    )
    memberships_df = materialize(
        lines_df.selectExpr(
            "group", "31 * x + (group DIV 31 * x + group) % 31 AS member"
        )
    )
    candidates_df = generate_candidate_pairs(
        memberships_df, deduplicate_sets(memberships_df, 5)[0], Fraction(1, 2), 5
    )
    assert (
        candidates_df.filter("group <> other_group").isEmpty()
        and candidates_df.count() < memberships_df.count()
    )


def test_candidate_filter_prunes_dissimilar_sets_with_frequent_members(spark):
    rng, threshold = random.Random(11), Fraction(1, 2)
    rows = [
        (group, member) for group in range(150) for member in rng.sample(range(200), 50)
    ]
    memberships_df = materialize(spark.createDataFrame(rows, ["group", "member"]))
    candidates_df = generate_candidate_pairs(
        memberships_df, deduplicate_sets(memberships_df, 5)[0], threshold, 5
    ).filter("group < other_group")
    candidate_count, viable_count = candidates_df.agg(
        F.count("*"), count_if(_is_viable_candidate(threshold))
    ).first()
    assert candidate_count > 10_000 and viable_count < candidate_count / 100
