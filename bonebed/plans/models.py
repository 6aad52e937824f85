"""Models trained on the fossil record: sampling effort, age, geography and habitat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    exp,
    expr,
    isnotnull,
    lit,
    log,
    log1p,
    max_by,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from bonebed.fossils.columns import PERIODS
from bonebed.fossils.inputs import clean_rows, assign_time_bins
from bonebed.fossils.rules import (
    DATASET_GROUPS,
    REGION_CELL_DEGREES,
    genus_label,
    grid_cell_columns,
    period_of,
)
from bonebed.functions.aggregates import sum_or_zero
from bonebed.functions.geo import AXES, is_valid_coordinate, unit_vector
from bonebed.functions.labels import is_known, nullify_unknown, nullify_placeholder
from bonebed.functions.numbers import percent
from bonebed.learning.kmeans import fit_centres, nearest_centre
from bonebed.learning.naive_bayes import classify_sets
from bonebed.learning.regression import (
    area_under_roc,
    fit_linear_by_group,
    fit_logistic,
)
from bonebed.operators.joins import lookup_join
from bonebed.operators.ordering import number_rows
from bonebed.sources.outputs import write_report
from bonebed.sources.scratch import materialize, new_output_folder

HOLDOUT_MODULUS = 5
REGIONS = 12


def richness_effort_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit genus richness as a power law of collection count, to find countries and time bins richer than expected."""
    occurrences = assign_time_bins(clean_rows(spark, data_dir)).filter(
        isnotnull("collection_no") & is_known("genus")
    )
    samples = materialize(
        occurrences.groupBy("dataset_type", "cc", "bin_ma").agg(
            count_distinct("collection_no").alias("collections"),
            count_distinct("genus").alias("genera"),
        )
    )
    effort = log("collections")
    coefficients = fit_linear_by_group(samples, effort, log("genera"), ["dataset_type"])
    expected = exp(col("intercept") + col("slope") * effort)
    fitted = samples.join(broadcast(coefficients), "dataset_type").withColumn(
        "expected_genera", expected
    )
    return fitted.withColumn(
        "richness_ratio", col("genera") / col("expected_genera")
    ).drop("intercept")


def date_collections_from_genera(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each collection's period from its genera alone, to date undated collections and flag suspect ages.

    Every fifth collection_no is held out from training. Writes a report comparing the holdout accuracy with a
    baseline that always predicts the most frequent period in the training set.
    """
    occurrences = clean_rows(spark, data_dir).filter(
        isnotnull("collection_no") & is_known("genus")
    )
    site_genera = occurrences.groupBy(
        col("collection_no").alias("group"), genus_label().alias("member")
    )
    site_genera = materialize(site_genera.agg(F.max("max_ma").alias("age")))
    sites = site_genera.groupBy("group").agg(
        (col("group") % HOLDOUT_MODULUS == 0).alias("held_out"),
        when(isnotnull(F.max("age")), period_of(F.max("age"))).alias("label"),
    )
    sites = materialize(sites)
    train_df = sites.filter("NOT held_out AND label IS NOT NULL").select(
        "group", "label"
    )
    predictions = materialize(
        sites.join(classify_sets(site_genera.drop("age"), train_df, PERIODS), "group")
    )
    write_report(
        _compute_holdout_accuracy(predictions),
        f"{target or new_output_folder(spark, 'models')}/dating_accuracy",
    )
    return predictions.toDF(
        "collection_no", "held_out", "period_group", "predicted_period"
    )


def _compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    period_counts = (
        predictions.dropna(subset="label")
        .groupBy("label")
        .agg(
            expr("count_if(NOT held_out) AS trained"),
            expr("count_if(held_out) AS tested"),
            expr("count_if(held_out AND prediction = label) AS hits"),
        )
    )
    return period_counts.agg(
        sum_or_zero("tested").alias("held_out_collections"),
        percent(sum_or_zero("hits"), sum_or_zero("tested")).alias("accuracy_pct"),
        percent(
            max_by("tested", struct("trained", "label")), sum_or_zero("tested")
        ).alias("baseline_pct"),
    )


def fossil_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster occurrence coordinates with k-means into twelve map regions, independent of country borders."""
    counts = (
        clean_rows(spark, data_dir)
        .filter(is_valid_coordinate())
        .groupBy("lat", "lng")
        .agg(*DATASET_GROUPS.counts())
    )
    positions = materialize(
        counts.withColumn("at", unit_vector()).select(*counts.columns, "at.*")
    )
    centres = fit_centres(positions, AXES, REGIONS, tolerance=0.002)
    clustered = positions.withColumn("region_no", nearest_centre(AXES, centres) + 1)
    centre = try_element_at(lit(centres).cast("array<array<double>>"), "region_no")
    coordinates = [
        centre[index].alias(f"centre_{axis}") for index, axis in enumerate(AXES)
    ]
    return clustered.select(*counts.columns, "region_no", *coordinates)


def habitat_suitability(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score dinosaur habitat suitability for each grid cell and time bin with plant occurrences.

    Returns one row per five-degree cell and time bin. A logistic regression predicts dinosaur presence from plant
    families, latitude, age and sampling effort (plant occurrence and genus counts). Suitability is the prediction
    with effort fixed at its training mean, to control for sampling bias. Rows with high suitability and no dinosaurs
    are candidate dig sites. Absence only means that no dinosaur was found, so the score is a ranking rather than a
    probability of presence. It is null if the training set contains only one class.

    Entire cells are held out to prevent leakage between time bins of the same cell. Writes a report with the holdout
    ROC AUC of three scores: suitability, plant occurrence count alone, and the prediction with the observed effort.
    """
    habitats, num_families = _build_habitat_features(clean_rows(spark, data_dir))
    train_df = habitats.filter("NOT held_out")
    has_dinosaurs = col("dino_occurrences") > 0
    effort_features = [log("plant_occurrences"), log1p("plant_genera")]
    mean_effort = [
        lit(mean) for mean in train_df.agg(*map(avg, effort_features)).first()
    ]
    # Scale latitude and age to roughly the spread of the log features, so regularization penalizes them equally.
    site_features = [
        F.abs(col("lat_cell") + REGION_CELL_DEGREES / 2) / 30,
        col("bin_ma") / 50,
    ]
    predict_presence = fit_logistic(
        train_df,
        [*effort_features, *site_features],
        has_dinosaurs,
        tolerance=1e-4,
        tags="families",
        tag_count=max(num_families, 1),
    )
    scored = habitats.withColumn(
        "suitability", predict_presence([*mean_effort, *site_features])
    )

    score_columns = {
        "area_under_roc": col("suitability"),
        "effort_only_area": effort_features[0],
        "with_effort_area": predict_presence([*effort_features, *site_features]),
    }
    test_df = scored.filter("held_out").withColumns(score_columns)
    auc_columns = [
        lit(area_under_roc(test_df, name, has_dinosaurs)).cast("double").alias(name)
        for name in score_columns
    ]
    metrics = test_df.agg(count("*").alias("held_out_rows"), *auc_columns)
    write_report(
        metrics, f"{target or new_output_folder(spark, 'models')}/habitat_quality"
    )
    return scored.drop("families")


def _build_habitat_features(occurrences: DataFrame) -> tuple[DataFrame, int]:
    """Return features for each cell and time bin with plants, and the total number of plant families.

    The features are occurrence counts, the plant genus count and the plant family indices.
    """
    group_keys = ["lat_cell", "lng_cell", "bin_ma"]
    is_plant = DATASET_GROUPS.holds("plant")
    family = nullify_placeholder(nullify_unknown("family"))
    taxa = when(is_plant, nullify_unknown("genus")).alias("genus"), when(
        is_plant, family
    ).alias("family")
    binned = (
        assign_time_bins(occurrences)
        .filter(is_valid_coordinate())
        .withColumns(grid_cell_columns())
    )
    binned = materialize(binned.groupBy(*group_keys, "dataset_type", *taxa).count())
    families = number_rows(
        binned.select("family").dropna().distinct(), ["family"], "family_no", after=-1
    )
    habitats = lookup_join(binned, families, ["family"]).groupBy(*group_keys)
    habitats = habitats.agg(
        *DATASET_GROUPS.totals("count"),
        count_distinct("genus").alias("plant_genera"),
        sort_array(collect_set(col("family_no").cast("int"))).alias("families"),
    )
    held_out = pmod(xxhash64("lat_cell", "lng_cell"), HOLDOUT_MODULUS) == 0
    return (
        materialize(
            habitats.filter("plant_occurrences > 0").withColumn("held_out", held_out)
        ),
        families.count(),
    )
