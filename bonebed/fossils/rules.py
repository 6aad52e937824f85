"""Rules for cleaning occurrence records and classifying them by age and location."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, concat, lit, when

from bonebed.fossils.columns import (
    DATASET_TYPES,
    DATASETS,
    DINOSAURS,
    RETAINED_COLUMNS,
    PERIODS,
    PLANTS,
    RANKS,
)
from bonebed.functions.labels import UNKNOWN, nullify_unknown
from bonebed.functions.numbers import Bins, classify, floor_to, midpoint
from bonebed.functions.predicates import all_not_null, is_distinct_from, in_range
from bonebed.operators.cleaning import Filter, CleaningSpec
from bonebed.operators.comparison import ComparisonGroups

# In millions of years ago: the bounds of the Mesozoic era, and the inclusive minimum age of each older period.
MESOZOIC = (66.0, 252.0)
PERIOD_ENDS = {"Triassic": 201.3, "Jurassic": 145.0}
TIME_BINS = Bins(start=66, end=251, width=5)

# Birds are dinosaurs by descent, but outside the scope of the comparison.
BIRDS = "Aves"

# Columns whose nulls are filled with 'Unknown' during cleaning.
FILLNA_COLUMNS = ["late_interval", "state", "formation", "geological_group", *RANKS]

# The rank columns in which each download uses a placeholder for missing values.
PLACEHOLDER_RANKS = {
    DINOSAURS: ["taxon_order", "family"],
    PLANTS: ["phylum", "class", "taxon_order", "family"],
}

# The two groups that the analyses compare, and the prefixes of their result columns.
DATASET_GROUPS = ComparisonGroups("dataset_type", {"dino": DINOSAURS, "plant": PLANTS})
EXCLUSIVE_GROUP_LABELS = ("dinos_only", "plants_only")

# Row keys for reports that list every period, or every time bin, for both groups.
PERIOD_AXES = {"dataset_type": DATASET_TYPES, "period_group": PERIODS}
TIME_BIN_AXES = {"dataset_type": DATASET_TYPES, "bin_ma": TIME_BINS.labels}

REGION_CELL_DEGREES = 5


def build_cleaning_spec(fill_value: str = UNKNOWN) -> CleaningSpec:
    """Build the standard cleaning spec. Plants are already downloaded by era, so only dinosaurs are filtered by age."""
    return CleaningSpec(
        columns=RETAINED_COLUMNS,
        source_column="dataset_type",
        filters=[
            Filter("age", in_range("max_ma", *MESOZOIC), only_for=DINOSAURS),
            Filter("aves", is_distinct_from("class", BIRDS), only_for=DINOSAURS),
            Filter("country", all_not_null("cc")),
        ],
        fills=dict.fromkeys(FILLNA_COLUMNS, fill_value),
        derived={
            "mid_ma": midpoint("max_ma", "min_ma"),
            "period_group": period_of("max_ma"),
            "has_valid_coords": all_not_null("lat", "lng"),
        },
    )


def period_of(age: Column | str) -> Column:
    """Map an age to its geological period. Boundary ages map to the older period, and null to the Cretaceous."""
    return classify(age, PERIOD_ENDS, default=PERIODS[-1])


def period_no() -> Column:
    """Return the 1-based chronological index of period_group, oldest first."""
    return (
        array_position(lit(list(PERIODS)), col("period_group"))
        .cast("int")
        .alias("period_no")
    )


def dataset_type_of(dataset_column: str) -> Column:
    """Map a column of download names to dataset_type values."""
    return coalesce(
        *[
            when(col(dataset_column) == name, dataset_type)
            for name, dataset_type in DATASETS.items()
        ]
    )


def genus_label() -> Column:
    """Prefix a known genus with its dataset_type, since a plant and an animal may share a name."""
    return concat("dataset_type", lit(":"), nullify_unknown("genus"))


def has_valid_age_range() -> Column:
    """Return true when both ages are non-null and min_ma does not exceed max_ma."""
    return col("min_ma") <= col("max_ma")


def grid_cell_columns(degrees: int = REGION_CELL_DEGREES) -> dict[str, Column]:
    """Return expressions for the south-west corner of the grid cell containing a record."""
    return {"lat_cell": floor_to("lat", degrees), "lng_cell": floor_to("lng", degrees)}


def place_columns() -> dict[str, Column]:
    """Return an expression for each location type that the two datasets can share. Unknown locations are null."""
    collection_id = col("collection_no").cast("string")
    return {
        "country": nullify_unknown("cc"),
        "formation": nullify_unknown("formation"),
        "collection": collection_id,
    }
