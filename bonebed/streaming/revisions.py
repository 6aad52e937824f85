"""Streaming jobs over the change feed, which delivers revisions late, out of order and more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, floor, unix_micros
from pyspark.sql.streaming import StreamingQuery

from bonebed.fossils.columns import (
    RETAINED_COLUMNS,
    REVISION_ORDER,
    REVISION_ORDER_TYPES,
    REVISION_TYPES,
)
from bonebed.fossils.revisions import validate_revisions
from bonebed.fossils.star import (
    FACT,
    FACT_VERSIONS,
    QUARANTINE,
    STAR,
    get_current_facts,
    load_order_key,
)
from bonebed.operators.dimensions import flatten, build_star_increment
from bonebed.schema import Table
from bonebed.session import run_concurrently
from bonebed.sources.keyed_table import KeyedTable
from bonebed.sources.warehouse import Load, Warehouse
from bonebed.streaming.inbox import BATCH_FILES, process_new_files, revision_stream
from bonebed.streaming.sinks import (
    Trigger,
    add_to_totals,
    deduplicate_stream,
    load_each_batch,
)

_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000

LATEST_REVISIONS = KeyedTable(
    Table.of("latest_revisions", REVISION_TYPES),
    ["dataset", "occurrence_no"],
    REVISION_ORDER,
)
DAILY_REVISIONS = Table.of(
    "daily_revisions",
    {
        "change_day": "date",
        "dataset": "string",
        "upserts": "bigint",
        "deletes": "bigint",
        "late_revisions": "bigint",
    },
)
QUARANTINED_REVISIONS = KeyedTable(
    Table.of(QUARANTINE.name, {**QUARANTINE.types, **REVISION_ORDER_TYPES}),
    ["revision_no"],
    ["modified_at"],
)


def start_latest_revisions(
    spark: SparkSession,
    inbox: str,
    target: str,
    trigger: Trigger = None,
    batch_files: int = BATCH_FILES,
) -> StreamingQuery:
    """Maintain a table of the latest revision of each occurrence, including deletes."""

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        LATEST_REVISIONS.upsert(load, LATEST_REVISIONS.latest(batch_df))

    revisions_df = revision_stream(spark, inbox, batch_files)
    return load_each_batch(
        revisions_df,
        Warehouse(spark, target, [LATEST_REVISIONS.table]),
        write_batch,
        trigger,
    )


def read_latest_revisions(spark: SparkSession, target: str) -> DataFrame:
    latest_df = LATEST_REVISIONS.current(
        Warehouse(spark, target, [LATEST_REVISIONS.table]).read_all()
    )
    value_cols = [name for name in RETAINED_COLUMNS if name not in LATEST_REVISIONS.key]
    return latest_df.selectExpr(
        *LATEST_REVISIONS.key,
        "revision_no",
        "modified_at",
        "change_type = 'delete' AS deleted",
        *value_cols,
    )


def start_daily_counts(
    spark: SparkSession,
    inbox: str,
    target: str,
    trigger: Trigger = None,
    batch_files: int = BATCH_FILES,
) -> StreamingQuery:
    """Maintain revision counts per UTC modification date. A late revision updates the counts for its event date."""
    modified_micros = unix_micros("modified_at")
    received_micros = unix_micros("received_at")
    increments_df = revision_stream(spark, inbox, batch_files).select(
        "revision_no",
        date_from_unix_date(floor(modified_micros / _MICROS_PER_DAY).cast("int")).alias(
            "change_day"
        ),
        "dataset",
        (col("change_type") == "upsert").cast("int").alias("upserts"),
        (col("change_type") == "delete").cast("int").alias("deletes"),
        (received_micros - modified_micros > _MICROS_PER_DAY)
        .cast("int")
        .alias("late_revisions"),
    )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        add_to_totals(
            load,
            DAILY_REVISIONS,
            ["change_day", "dataset"],
            batch_df.drop("revision_no"),
        )

    return load_each_batch(
        deduplicate_stream(increments_df),
        Warehouse(spark, target, [DAILY_REVISIONS]),
        write_batch,
        trigger,
    )


def read_daily_counts(spark: SparkSession, target: str) -> DataFrame:
    return Warehouse(spark, target, [DAILY_REVISIONS]).read(DAILY_REVISIONS.name)


def _get_star_warehouse(spark: SparkSession, target: str) -> Warehouse:
    return Warehouse(
        spark,
        target,
        [*STAR.dimensions, FACT_VERSIONS.table, QUARANTINED_REVISIONS.table],
    )


def read_streamed_star(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Read the five star schema tables and the quarantine table as of the latest ``start_star_load`` micro-batch."""
    tables = _get_star_warehouse(spark, target).read_all()
    return {
        **tables,
        FACT.name: get_current_facts(tables),
        QUARANTINE.name: QUARANTINED_REVISIONS.current(tables),
    }


def start_star_load(
    spark: SparkSession,
    inbox: str,
    target: str,
    trigger: Trigger = None,
    batch_files: int = BATCH_FILES,
) -> StreamingQuery:
    """Maintain a star schema with one current fact per occurrence. Dimensions are append-only, with stable keys."""

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        dimensions = {table.name: load.before(table.name) for table in STAR.dimensions}
        increment = build_star_increment(
            batch_df.filter("gives_fact"), STAR, load_order_key(), dimensions
        )
        run_concurrently(
            spark, lambda name: load.append(name, increment[name]), dimensions
        )
        versions_df = increment[FACT.name].unionByName(
            batch_df.filter("NOT gives_fact"), allowMissingColumns=True
        )
        FACT_VERSIONS.upsert(load, versions_df)
        QUARANTINED_REVISIONS.upsert(load, batch_df.filter("reason IS NOT NULL"))

    validated_df = validate_revisions(revision_stream(spark, inbox, batch_files))
    return load_each_batch(
        validated_df, _get_star_warehouse(spark, target), write_batch, trigger
    )


def stream_latest_revisions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the change feed, and return the latest state of every occurrence in it."""
    return read_latest_revisions(
        spark,
        process_new_files(
            spark, start_latest_revisions, data_dir, ["revisions"], target
        ),
    )


def stream_daily_revisions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the change feed, and count upserts, deletes and revisions over a day late, per modification date."""
    return read_daily_counts(
        spark,
        process_new_files(spark, start_daily_counts, data_dir, ["revisions"], target),
    )


def stream_star_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load an empty star schema from the change feed, and return its facts joined to taxon, location and time."""
    star = read_streamed_star(
        spark,
        process_new_files(spark, start_star_load, data_dir, ["revisions"], target),
    )
    attributes = [
        name
        for table in STAR.numbered_dimensions
        for name in table.attributes
        if name not in FACT.columns
    ]
    return flatten(star, STAR, [*FACT.columns, *attributes], how="left")
