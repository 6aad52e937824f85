"""Column definitions and labels for occurrence records. Ages are in millions of years ago, so larger is older."""

DINOSAURS = "Dinosauria"
PLANTS = "Plantae"

# Maps each download name to the dataset_type of its rows.
DATASETS = {"dinos": DINOSAURS, "plants": PLANTS}
DATASET_TYPES = tuple(DATASETS.values())

# Oldest first.
PERIODS = ("Triassic", "Jurassic", "Cretaceous")

# Taxonomic ranks, broadest first.
RANKS = ["phylum", "class", "taxon_order", "family", "genus"]

ROCK_UNITS = ["formation", "geological_group", "member"]
MEASUREMENTS = ["max_ma", "min_ma", "lng", "lat"]

# Columns that are named differently in CSV headers. ORDER is a reserved word in SQL.
CSV_NAMES = {"taxon_order": "order"}

RAW_TYPES = {
    "occurrence_no": "bigint",
    "record_type": "string",
    "reid_no": "bigint",
    "flags": "string",
    "collection_no": "bigint",
    "identified_name": "string",
    "identified_rank": "string",
    "identified_no": "bigint",
    "difference": "string",
    "accepted_name": "string",
    "accepted_attr": "string",
    "accepted_rank": "string",
    "accepted_no": "bigint",
    "early_interval": "string",
    "late_interval": "string",
    "max_ma": "double",
    "min_ma": "double",
    "reference_no": "bigint",
    "lng": "double",
    "lat": "double",
    "cc": "string",
    "state": "string",
    "county": "string",
    "latlng_basis": "string",
    "latlng_precision": "string",
    "altitude_value": "double",
    "altitude_unit": "string",
    "site_scale": "string",
    "site_notes": "string",
    "formation": "string",
    "geological_group": "string",
    "member": "string",
    "strat_scale": "string",
    **dict.fromkeys(RANKS, "string"),
}

# Metadata columns added at ingestion: a record's source position and, if it was rejected, its raw text and the reason.
PROVENANCE = ["file_no", "record_no", "dataset", "csv_text", "reason"]

# The raw columns retained by cleaning, in the column order of the clean files.
RETAINED_COLUMNS = [
    "occurrence_no",
    "collection_no",
    "accepted_name",
    "accepted_rank",
    "early_interval",
    "late_interval",
    "max_ma",
    "min_ma",
    "lat",
    "lng",
    "cc",
    "state",
    "formation",
    "geological_group",
    *RANKS,
]
RETAINED_TYPES = {name: RAW_TYPES[name] for name in RETAINED_COLUMNS}

CLEAN_TYPES = {
    **RETAINED_TYPES,
    "mid_ma": "double",
    "period_group": "string",
    "has_valid_coords": "boolean",
    "dataset_type": "string",
}
CLEAN_COLUMNS = list(CLEAN_TYPES)

# Schema of the source's change feed. An upsert contains the full new record; a delete contains only occurrence_no.
REVISION_TYPES = {
    "revision_no": "bigint",
    "change_type": "string",
    "modified_at": "timestamp",
    "received_at": "timestamp",
    "dataset": "string",
    **RETAINED_TYPES,
}

# Sort key for the revisions of an occurrence. The highest value is the latest, regardless of arrival order.
REVISION_ORDER = ["modified_at", "revision_no"]
REVISION_ORDER_TYPES = {name: REVISION_TYPES[name] for name in REVISION_ORDER}


def with_csv_names(column_types: dict[str, str]) -> dict[str, str]:
    """Return the column types keyed by their CSV header names."""
    return {
        CSV_NAMES.get(name, name): data_type for name, data_type in column_types.items()
    }
