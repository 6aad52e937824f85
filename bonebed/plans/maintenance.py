"""Incremental updates and constraint audits for stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bonebed.fossils.columns import DATASETS, RETAINED_COLUMNS, REVISION_ORDER
from bonebed.fossils.inputs import (
    STORED_NAMES,
    clean_rows,
    read_download,
    read_table,
    read_star_tables,
    table_path,
)
from bonebed.fossils.revisions import validate_revisions
from bonebed.fossils.star import FACT, QUARANTINE, STAR, load_order_key
from bonebed.operators.changes import latest_per_key, replace_by_key
from bonebed.operators.cleaning import union_with_source
from bonebed.operators.constraints import audit
from bonebed.operators.dimensions import (
    Tables,
    flatten,
    deduplicate_dimension,
    build_star_increment,
    add_surrogate_keys,
)
from bonebed.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    null_safe_anti_join,
    intersect_keys,
    split_by_key_membership,
)
from bonebed.operators.sizes import materialize_unless_broadcastable
from bonebed.plans.loading import loadable_and_rejected, open_warehouse
from bonebed.session import run_concurrently
from bonebed.sources.outputs import write_table
from bonebed.sources.scratch import materialize, new_output_folder, temporary_tables
from bonebed.sources.warehouse import Load, Warehouse


def get_or_copy_warehouse(
    spark: SparkSession, data_dir: str, target: str | None
) -> Warehouse:
    """Open the warehouse under ``target``. A new one starts as a writable copy of the star schema in ``data_dir``."""
    warehouse = open_warehouse(
        spark, f"{target or new_output_folder(spark, 'maintenance')}/warehouse"
    )
    if warehouse.last_receipt().number:
        return warehouse
    source = open_warehouse(spark, data_dir)
    star = read_star_tables(spark, data_dir)
    if committed_folders := source.last_receipt().folders:
        paths = {
            name: list(map(source.path_of, committed_folders[name]))
            for name in warehouse.tables
            if name in committed_folders
        }
    else:
        paths = {
            name: [table_path(data_dir, stored_name)]
            for name, stored_name in STORED_NAMES.items()
        }
    # A star schema loaded by streaming stores row versions, so its fact table must be derived from them.
    warehouse.adopt(paths, {name: df for name, df in star.items() if name not in paths})
    return warehouse


def _append_dimensions_and_rejects(
    load: Load, increment: Tables, rejected: DataFrame
) -> None:
    """Append new dimension rows and any rejected rows not yet quarantined. Runs before the facts are written."""
    new_rows = {table.name: increment[table.name] for table in STAR.dimensions}
    new_rows[QUARANTINE.name] = rejected.select(QUARANTINE.columns).subtract(
        load.before(QUARANTINE.name)
    )
    run_concurrently(
        load.spark, lambda name: load.append(name, new_rows[name]), new_rows
    )


def run_append(clean: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the loadable clean rows whose IDs are not yet in the warehouse, and return the appended facts."""
    load = warehouse.start_load()
    stored = warehouse.read_all()
    with temporary_tables():
        loadable, rejected = loadable_and_rejected(clean)
        stored_ids = prefilter_by_keys(
            stored[FACT.name].select(FACT.key), clean, [FACT.key]
        )
        loaded_ids = intersect_keys(loadable, stored_ids, FACT.key)
        unmatched, possible_duplicates = split_by_key_membership(
            loadable, loaded_ids, FACT.key
        )
        new_rows = materialize(
            unmatched.union(
                null_safe_anti_join(possible_duplicates, loaded_ids, [FACT.key])
            )
        )
        increment = build_star_increment(new_rows, STAR, load_order_key(), stored)
        _append_dimensions_and_rejects(load, increment, rejected)
        load.append(FACT.name, increment[FACT.name])
        load.finish()
    return load.written()[FACT.name]


def run_merge(revisions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply each occurrence's latest revision to the warehouse, and return the IDs of the upserted facts.

    A delete, or an upsert that cleaning drops, removes the facts for that ID. An upsert missing a required value
    is quarantined and leaves the facts unchanged. Any other upsert leaves exactly one fact for the ID.
    """
    load = warehouse.start_load()
    stored = warehouse.read_all()
    validated = materialize(
        validate_revisions(latest_per_key(revisions, [FACT.key], REVISION_ORDER))
    )
    upserts = validated.filter("gives_fact")
    with temporary_tables():
        increment = build_star_increment(
            upserts, STAR, load_order_key(), stored, avoid_fact_keys=True
        )
        _append_dimensions_and_rejects(
            load, increment, validated.filter("reason IS NOT NULL")
        )
        superseded_ids = materialize_unless_broadcastable(
            validated.filter("reason IS NULL").select(FACT.key)
        )
        load.replace(
            FACT.name,
            replace_by_key(stored[FACT.name], superseded_ids, increment[FACT.name]),
        )
        load.finish()
    return upserts.select(FACT.key)


def apply_raw_revisions(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert or delete the raw rows for each revised (dataset, occurrence_no). The operation is idempotent."""
    key_columns = ["dataset", "occurrence_no"]
    latest = materialize(latest_per_key(revisions, key_columns, REVISION_ORDER))
    if "revision_no" not in raw.columns:
        raw = raw.withColumn("revision_no", lit(None).cast("bigint"))
    return replace_by_key(
        raw, latest.select(key_columns), latest.filter("change_type = 'upsert'")
    )


def lookup_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each clean row's taxon, location and time surrogate keys in the stored dimensions, if present."""
    stored = read_star_tables(spark, data_dir, STAR.numbered_dimensions)
    dimensions = {
        table.name: deduplicate_dimension(stored[table.name], table)
        for table in STAR.numbered_dimensions
    }
    with_keys = add_surrogate_keys(clean_rows(spark, data_dir), STAR, dimensions)
    return with_keys.select(
        "dataset_type", FACT.key, *[table.key for table in STAR.numbered_dimensions]
    )


def append_download_to_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the downloads to a copy of the stored star schema, preserving existing keys, and return the new facts."""
    return run_append(
        clean_rows(spark, data_dir), get_or_copy_warehouse(spark, data_dir, target)
    )


def merge_revisions_into_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the change feed into a copy of the stored star schema, and return all facts with a ``revised`` flag."""
    warehouse = get_or_copy_warehouse(spark, data_dir, target)
    revised = run_merge(read_table(spark, data_dir, "revisions"), warehouse).withColumn(
        "revised", lit(True)
    )
    output_columns = [
        FACT.key,
        "collection_no",
        "dataset_type",
        "accepted_name",
        "cc",
        "period_group",
    ]
    facts = flatten(
        warehouse.read_all(),
        STAR,
        [*output_columns, "max_ma", "min_ma", "mid_ma"],
        how="left",
    )
    return lookup_join(
        facts, revised, [FACT.key], keys_like=warehouse.read(FACT.name)
    ).fillna(False, ["revised"])


def upsert_raw_revisions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the change feed to both raw downloads and write the result as a single new table."""
    raw = union_with_source(
        {
            name: read_download(spark, data_dir, name).select(RETAINED_COLUMNS)
            for name in DATASETS
        },
        "dataset",
    )
    current = apply_raw_revisions(raw, read_table(spark, data_dir, "revisions"))
    return write_table(
        current, f"{target or new_output_folder(spark, 'maintenance')}/current_raw"
    )


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each key, foreign key, not-null and domain constraint in the stored star schema."""
    return audit(read_star_tables(spark, data_dir), STAR.tables).replace(
        STORED_NAMES, subset="table_name"
    )
