"""Test grid-based spatial searches against brute force, using low limits to exercise the dense-cell code paths."""

import math
import random
from itertools import combinations

import pytest

from bonebed.functions.geo import EARTH_RADIUS_M, unit_vector
from bonebed.operators.neighbourhoods import count_nearby
from bonebed.operators.spatial import find_nearest, build_proximity_edges
from bonebed.sources.scratch import materialize
from tests.comparing import assert_same_rows, groups_from_labels


def haversine_distance_m(point_a, point_b) -> float:
    (lat_a, lng_a), (lat_b, lng_b) = map(math.radians, point_a), map(
        math.radians, point_b
    )
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_a - lng_b) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * math.asin(min(1, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lng_term)))
    )


def random_position(rng: random.Random, stddev_deg: float) -> tuple[float, float]:
    """Return a random (lat, lng) near the north pole, the antimeridian or a mid-latitude point."""
    if rng.random() < 0.3:
        return 90 - abs(rng.gauss(0, stddev_deg)), rng.uniform(-180, 180)
    lat, lng = rng.choice([(0, 180), (40, 10)])
    return rng.gauss(lat, stddev_deg), (rng.gauss(lng, stddev_deg) + 180) % 360 - 180


@pytest.fixture
def located(spark):
    return lambda rows, columns: materialize(
        spark.createDataFrame(rows, columns).withColumn("at", unit_vector())
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        src_label, dst_label = labels[src], labels[dst]
        labels = {
            node: dst_label if label == src_label else label
            for node, label in labels.items()
        }
    return groups_from_labels(labels)


@pytest.mark.parametrize("leaf_points", [1000, 5])
def test_find_nearest_matches_brute_force(located, leaf_points):
    rng = random.Random(5)
    targets = [
        (*random_position(rng, rng.choice([0.0001, 0.3])), f"t{i}") for i in range(300)
    ]
    query_points = [random_position(rng, rng.choice([0.001, 1.5])) for _ in range(120)]
    nearest = [
        (
            *point,
            *min(
                (round(haversine_distance_m(point, target[:2])), target[2])
                for target in targets
            ),
        )
        for point in query_points
    ]
    actual_df = find_nearest(
        located(query_points, ["lat", "lng"]),
        located(targets, ["lat", "lng", "t"]),
        "t",
        100_000,
        leaf_points,
    )
    assert_same_rows(
        actual_df.drop("at"), [row for row in nearest if row[2] <= 100_000]
    )


@pytest.mark.parametrize("leaf_points", [1000, 2])
def test_proximity_edges_preserve_connected_components(located, leaf_points):
    rng = random.Random(6)
    cluster_origins = [random_position(rng, 0.05) for _ in range(90)]
    positions = [
        (lat - rng.uniform(0, 0.004), lng + rng.uniform(0, 0.004))
        for lat, lng in cluster_origins
        for _ in range(5)
    ]
    points = [(i % 440, *position) for i, position in enumerate(positions)]
    close_pairs = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if haversine_distance_m(a[1:], b[1:]) <= 2000
    ]
    edges_df = build_proximity_edges(
        located(points, ["node", "lat", "lng"]), "node", 2000, leaf_points=leaf_points
    )
    assert find_connected_components(
        range(440), edges_df.collect()
    ) == find_connected_components(range(440), close_pairs)


def test_dense_cluster_produces_few_edges(located):
    rng = random.Random(7)
    dense_points = [
        (i, rng.uniform(0, 0.03), rng.uniform(0, 0.03)) for i in range(3000)
    ]
    assert (
        build_proximity_edges(
            located(dense_points, ["node", "lat", "lng"]), "node", 2000
        )
        .distinct()
        .count()
        < 3200
    )


@pytest.mark.parametrize("patch_spots", [1000, 3])
def test_count_nearby_matches_brute_force(located, patch_spots):
    rng = random.Random(8)

    def sample_position_and_interval():
        low = rng.randrange(12)
        return (
            *random_position(rng, rng.choice([0.005, 0.07])),
            float(low),
            float(low + rng.randrange(4)),
        )

    sites = [(*sample_position_and_interval(), rng.randrange(120)) for _ in range(250)]
    targets = [
        (
            *sample_position_and_interval(),
            rng.randrange(200),
            rng.choice([None, *"abcdefghijklmnop"]),
        )
        for _ in range(400)
    ]
    nearby_targets = {site[4]: [] for site in sites}
    for site in sites:
        overlapping = [
            target
            for target in targets
            if site[2] <= target[3] and target[2] <= site[3]
        ]
        nearby_targets[site[4]] += [
            target
            for target in overlapping
            if haversine_distance_m(site[:2], target[:2]) <= 10_000
        ]
    expected = [
        (key, *[len({row[i] for row in rows} - {None}) for i in (4, 5)])
        for key, rows in nearby_targets.items()
    ]

    columns = ["lat", "lng", "low", "high"]
    sites_df = located(sites, [*columns, "site"])
    targets_df = located(targets, [*columns, "one", "other"])
    assert_same_rows(
        count_nearby(
            sites_df, "site", targets_df, ["one", "other"], 10_000, patch_spots
        ),
        expected,
    )
