"""The star schema: one fact row per occurrence, with collection, taxon, location and time dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from bonebed.fossils.columns import (
    CLEAN_TYPES,
    DATASET_TYPES,
    PERIODS,
    RANKS,
    REVISION_ORDER,
    REVISION_ORDER_TYPES,
)
from bonebed.functions.labels import UNKNOWN
from bonebed.schema import Field, Star, Table
from bonebed.sources.keyed_table import KeyedTable

_DATASET_TYPE = Field("dataset_type", "string", allowed=DATASET_TYPES)

COLLECTION = Table(
    "dim_collection",
    (
        Field("collection_no", "bigint"),
        Field("formation", "string", default=UNKNOWN, max_length=150),
        Field("geological_group", "string", default=UNKNOWN, max_length=150),
    ),
)
TAXON = Table(
    "dim_taxon",
    (
        Field("taxon_key", "bigint"),
        Field("accepted_name", "string", max_length=255),
        Field("accepted_rank", "string", max_length=50),
        *[Field(rank, "string", default=UNKNOWN, max_length=100) for rank in RANKS],
        _DATASET_TYPE,
    ),
    numbered=True,
)
LOCATION = Table(
    "dim_location",
    (
        Field("location_key", "bigint"),
        Field("lat", "double", required=False, server_type="decimal(9,6)"),
        Field("lng", "double", required=False, server_type="decimal(9,6)"),
        Field("cc", "string", required=False, max_length=10),
        Field("state", "string", default=UNKNOWN, max_length=150),
        Field("has_valid_coords", "boolean", default=False),
    ),
    numbered=True,
)
TIME = Table(
    "dim_time",
    (
        Field("time_key", "bigint"),
        Field("early_interval", "string", max_length=100),
        Field("late_interval", "string", default=UNKNOWN, max_length=100),
        Field("period_group", "string", allowed=PERIODS),
    ),
    numbered=True,
)
DIMENSIONS = (COLLECTION, TAXON, LOCATION, TIME)

FACT = Table(
    "fact_occurrence",
    (
        Field("occurrence_no", "bigint"),
        *[
            Field(dimension.key, "bigint", references=dimension.name)
            for dimension in DIMENSIONS
        ],
        _DATASET_TYPE,
        *[
            Field(age, "double", server_type="decimal(7,2)")
            for age in ("max_ma", "min_ma", "mid_ma")
        ],
    ),
    partition_by=("dataset_type",),
    sort_by=("time_key",),
)
STAR = Star(DIMENSIONS, FACT)

# Streaming loads maintain this table instead of the fact table. A revision that produces no fact is kept as a
# tombstone, so a late-arriving older revision cannot restore the fact.
FACT_VERSIONS = KeyedTable(
    Table.of(
        "fact_versions", {**FACT.types, **REVISION_ORDER_TYPES, "gives_fact": "boolean"}
    ),
    key=[FACT.key],
    version=REVISION_ORDER,
)

# Clean rows rejected during a load, each with its rejection reason.
QUARANTINE = Table.of("quarantine", {**CLEAN_TYPES, "reason": "string"})

# Non-nullable star schema columns that cleaning does not fill, in the order in which violations are reported.
REQUIRED_COLUMNS = [
    "occurrence_no",
    "collection_no",
    "accepted_name",
    "accepted_rank",
    "early_interval",
    "max_ma",
    "min_ma",
]


def load_order_key() -> Column:
    """Return the sort key for load order: dinosaurs first, then by occurrence_no.

    The key is a single number rather than a struct, so its minimum can be computed without sorting the rows.
    """
    dataset_no = array_position(lit(list(DATASET_TYPES)), col("dataset_type")).cast(
        "tinyint"
    )
    return dataset_no * expr(f"{2**64}BD") + col("occurrence_no")


def get_current_facts(stored_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the current rows of the versioned fact table, excluding tombstones."""
    return (
        FACT_VERSIONS.current(stored_tables).filter("gives_fact").select(FACT.columns)
    )
