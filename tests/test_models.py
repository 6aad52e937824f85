"""Test the ML models against optimality conditions, held-out accuracy and synthetic ground truth."""

import random

import numpy as np
import pytest

from bonebed.fossils.inputs import clean_rows, assign_time_bins
from bonebed.plans import communities, models, resilience
from tests.comparing import assert_same_rows, groups_from_labels
from tests.samples import find


def test_extinction_risk_matches_l2_regularised_logistic_regression(spark, odd_data):
    risk_pdf = resilience.extinction_risk_model(spark, odd_data).toPandas()
    binned_pdf = (
        assign_time_bins(clean_rows(spark, odd_data))
        .where("genus <> 'Unknown'")
        .toPandas()
    )
    last_bin = binned_pdf.groupby(["dataset_type", "genus"]).bin_ma.min()
    expected = {
        (
            *key,
            group.cc.nunique(),
            len(group),
            None if key[2] == 66 else key[2] == last_bin[key[:2]],
        )
        for key, group in binned_pdf.groupby(["dataset_type", "genus", "bin_ma"])
    }
    assert (
        set(risk_pdf.drop(columns="risk").itertuples(index=False, name=None))
        == expected
    )

    x = np.c_[
        np.ones(len(risk_pdf)),
        np.log(risk_pdf.countries),
        np.log(risk_pdf.occurrences),
        risk_pdf.dataset_type == "Plantae",
    ]
    x_train = x[risk_pdf.vanished.notna()]
    y_train = risk_pdf.vanished.dropna().to_numpy(float)
    weights = np.zeros(4)
    penalty = np.diag([0, 1, 1, 1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x_train @ weights))
        hessian = (x_train.T * p * (1 - p)) @ x_train + penalty
        weights -= np.linalg.solve(
            hessian, x_train.T @ (p - y_train) + penalty @ weights
        )
    assert risk_pdf.risk.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-x @ weights)), rel=1e-7
    )


def test_extinction_risk_is_null_with_single_class_labels(spark, data_folder):
    risk_df = resilience.extinction_risk_model(
        spark, data_folder(dinos=[find(1), find(2, genus="Beta", max_ma=100.0)])
    )
    assert_same_rows(risk_df.select("vanished", "risk"), [(None, None), (True, None)])


def test_dating_beats_majority_class_baseline_and_reports_accuracy(
    spark, medium_data, tmp_path
):
    sites_pdf = models.date_collections_from_genera(
        spark, medium_data, str(tmp_path)
    ).toPandas()
    assert (
        sites_pdf.collection_no.is_unique
        and (sites_pdf.held_out == (sites_pdf.collection_no % 5 == 0)).all()
    )
    test_pdf = sites_pdf[sites_pdf.held_out].dropna()
    majority_class = sites_pdf[~sites_pdf.held_out].period_group.mode()[0]
    accuracy, baseline = (
        (test_pdf.period_group == y_pred).mean() * 100
        for y_pred in (test_pdf.predicted_period, majority_class)
    )
    assert len(test_pdf) >= 100 and accuracy >= baseline + 20
    report = spark.read.parquet(f"{tmp_path}/dating_accuracy").first()
    assert tuple(report) == pytest.approx((len(test_pdf), accuracy, baseline))


def test_held_out_and_undated_sites_are_excluded_from_training(spark, data_folder):
    training = [
        find(1, collection_no=1, genus="Old", max_ma=220.0),
        find(2, collection_no=2),
        find(3, collection_no=3),
    ]
    held_out = [
        find(site, collection_no=site, genus="Old", max_ma=150.0)
        for site in (-5, 5, 10)
    ]
    undated = [
        find(6, collection_no=6, genus="Old", max_ma=None),
        find(7, collection_no=7, genus="New", max_ma=None),
    ]
    sites_df = models.date_collections_from_genera(
        spark, data_folder(plants=training + held_out + undated)
    )
    expected = {
        **dict.fromkeys([1, -5, 5, 10, 6], "Triassic"),
        **dict.fromkeys([2, 3, 7], "Cretaceous"),
    }
    assert_same_rows(
        sites_df.select("collection_no", "predicted_period"), expected.items()
    )


def get_converged_regions(spark, data_dir: str, num_regions: int) -> dict:
    """Assert that k-means has converged and return the region number for each (lat, lng)."""
    regions_pdf = models.fossil_regions(spark, data_dir).toPandas()
    lat = np.radians(regions_pdf.lat)
    lng = np.radians(regions_pdf.lng)
    points = np.c_[np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    centroids = (
        regions_pdf[["region_no", "centre_x", "centre_y", "centre_z"]]
        .drop_duplicates()
        .sort_values("region_no")
    )
    assert list(centroids.pop("region_no")) == list(range(1, num_regions + 1))
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy()[None], axis=2)
    assert distances[
        np.arange(len(points)), regions_pdf.region_no - 1
    ] == pytest.approx(distances.min(axis=1))
    for region_no, centroid in enumerate(centroids.to_numpy(), start=1):
        assert (
            np.linalg.norm(
                points[regions_pdf.region_no == region_no].mean(axis=0) - centroid
            )
            <= 0.01
        )
    return dict(zip(zip(regions_pdf.lat, regions_pdf.lng), regions_pdf.region_no))


def test_regions_do_not_depend_on_partitioning(spark, odd_data, configure):
    expected = get_converged_regions(spark, odd_data, 12)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert get_converged_regions(spark, odd_data, 12) == expected


@pytest.mark.parametrize("degrees_apart", [14.0, 0.001])
def test_regions_recover_synthetic_clusters_at_any_scale(
    spark, data_folder, degrees_apart
):
    rng = random.Random(4)
    true_labels = {
        (
            rng.gauss(0, degrees_apart / 200),
            rng.gauss(region * degrees_apart, degrees_apart / 200),
        ): region
        for region in range(12)
        for _ in range(1 + region**2)
    }
    data_dir = data_folder(
        plants=[find(i, lat=lat, lng=lng) for i, (lat, lng) in enumerate(true_labels)]
    )
    assert groups_from_labels(
        get_converged_regions(spark, data_dir, 12)
    ) == groups_from_labels(true_labels)


def test_pole_is_a_single_point_regardless_of_longitude(spark, data_folder):
    get_converged_regions(
        spark,
        data_folder(
            plants=[find(1, lat=90.0, lng=0.0), find(2, lat=90.0, lng=77.0), find(3)]
        ),
        2,
    )


def test_provinces_separate_disjoint_floras(spark, data_folder):
    rng = random.Random(2)
    occurrences = [
        find(
            0,
            formation=f"{flora}{i}",
            genus=f"{flora}{genus}",
            cc=rng.choice(["US", "CN"]),
        )
        for flora in ("north", "south")
        for i in range(4)
        for genus in [0, *rng.sample(range(1, 12), 8)]
    ]
    edge_cases = [
        find(1, formation="alone", max_ma=210.0),
        find(2, formation=None),
        find(3, formation="bare", genus=None),
    ]
    rows = communities.biotic_provinces(
        spark, data_folder(plants=occurrences + edge_cases)
    ).collect()
    provinces = groups_from_labels(
        {row.formation: (row.period_group, row.province_no) for row in rows}
    )
    assert provinces == groups_from_labels(
        {
            row["formation"]: row["formation"][:5]
            for row in [*occurrences, edge_cases[0]]
        }
    )
    summaries = {
        (row.signature_genus, row.province_formations, row.genera, row.shared_pct > 50)
        for row in rows
    }
    assert summaries == {
        ("Plantae:north0", 4, 9, True),
        ("Plantae:south0", 4, 9, True),
        ("Plantae:Alpha", 1, 1, False),
    }


@pytest.mark.parametrize("floras", [2, 6, 30])
def test_provinces_separate_floras_sharing_a_cosmopolitan_genus(
    spark, data_folder, as_if_large, floras
):
    occurrences = [
        find(0, formation=f"{flora}/{i}", genus=genus)
        for flora in range(floras)
        for i in range(3)
        for genus in ["Everywhere", *[f"{flora}/{j}" for j in range(6) if j != i]]
    ]
    rows = communities.biotic_provinces(
        spark, data_folder(plants=occurrences)
    ).collect()
    expected = groups_from_labels(
        {row.formation: row.formation.partition("/")[0] for row in rows}
    )
    assert (
        groups_from_labels({row.formation: row.province_no for row in rows}) == expected
        and len(expected) == floras
    )
    assert all(row.affinity_pct > 80 and row.endemic_pct < 100 for row in rows)


def test_sampling_effort_does_not_affect_habitat_suitability(
    spark, data_folder, as_if_large, tmp_path
):
    cells = [
        dict(lat=float(lat), lng=float(lng))
        for lat in (-5, 0)
        for lng in range(-180, 180, 5)
    ]
    plants = [
        find(i, family="Ferns", genus=f"Fern{j}", **cell)
        for i, cell in enumerate(cells)
        for j in range(10 if i % 2 else 1)
    ]
    dinos = [find(i, **cell) for i, cell in enumerate(cells) if i % 2]
    scored_df = models.habitat_suitability(
        spark, data_folder(dinos=dinos, plants=plants), str(tmp_path)
    )
    assert scored_df.select("suitability").distinct().count() == 1
    metrics = spark.read.parquet(f"{tmp_path}/habitat_quality").first()
    assert (
        metrics.area_under_roc,
        metrics.effort_only_area,
        metrics.with_effort_area,
    ) == (0.5, 1, 1)


def test_habitat_model_learns_plant_dinosaur_associations(spark, data_folder, tmp_path):
    cells = [
        dict(lat=float(lat), lng=float(lng))
        for lat in range(-20, 20, 5)
        for lng in range(0, 150, 5)
    ]
    plants = [
        find(i, family="Ferns" if i % 2 else "Pines", **cell)
        for i, cell in enumerate(cells)
    ]
    dinos = [find(i, **cell) for i, cell in enumerate(cells) if i % 2 and i % 7]
    incomplete = [
        find(-1, lat=None),
        find(-2, min_ma=None),
        find(-3, family=None, genus=None),
    ]
    scored_pdf = models.habitat_suitability(
        spark, data_folder(dinos=dinos, plants=plants + incomplete), str(tmp_path)
    ).toPandas()
    assert (
        len(scored_pdf) == len(cells) + 1 and scored_pdf.suitability.between(0, 1).all()
    )
    no_dinos_pdf = scored_pdf[scored_pdf.dino_occurrences == 0]
    has_ferns = no_dinos_pdf.lng_cell % 10 == 5
    assert (
        no_dinos_pdf[has_ferns].suitability.min()
        > no_dinos_pdf[~has_ferns].suitability.max()
    )
    assert (
        spark.read.parquet(f"{tmp_path}/habitat_quality").first().area_under_roc > 0.85
    )
