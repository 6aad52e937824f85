"""Streaming jobs over incoming dinosaur and plant records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from bonebed.fossils.columns import CLEAN_TYPES, DATASETS
from bonebed.fossils.inputs import assign_time_bins
from bonebed.fossils.rules import DATASET_GROUPS
from bonebed.functions.labels import nullify_unknown
from bonebed.operators.comparison import count_co_occurrences
from bonebed.operators.frequencies import melt
from bonebed.operators.joins import null_safe_anti_join
from bonebed.schema import Table, to_ddl
from bonebed.sources.keyed_table import KeyedTable
from bonebed.sources.warehouse import Load, Warehouse
from bonebed.streaming.inbox import BATCH_FILES, process_new_files, clean_stream
from bonebed.streaming.sinks import (
    Trigger,
    add_to_totals,
    build_checkpointed_writer,
    deduplicate_stream,
    load_each_batch,
)

TIMELINE = Table.of(
    "timeline",
    {
        "dataset_type": "string",
        "bin_ma": "int",
        "occurrences": "bigint",
        "genera": "bigint",
    },
)

_SITE_KEY_TYPES = {"collection_no": "bigint", "period_group": "string"}
ANNOUNCEMENTS = Table.of("announcements", {**_SITE_KEY_TYPES, "load_no": "bigint"})
# The counts increase monotonically, so they also serve as the version columns.
SHARED_SITES = KeyedTable(
    Table.of(
        "shared_sites",
        {**_SITE_KEY_TYPES, **dict.fromkeys(DATASET_GROUPS.names(), "bigint")},
    ),
    list(_SITE_KEY_TYPES),
    DATASET_GROUPS.names(),
)


def start_cleaning(
    spark: SparkSession,
    inbox: str,
    target: str,
    trigger: Trigger = None,
    batch_files: int = BATCH_FILES,
) -> StreamingQuery:
    """Append each incoming record that passes cleaning to the Parquet table ``<target>/clean``, exactly once."""
    clean_df = clean_stream(spark, inbox, batch_files)
    return (
        build_checkpointed_writer(clean_df, target, trigger)
        .format("parquet")
        .start(f"{target}/clean")
    )


def read_clean_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(to_ddl(CLEAN_TYPES)).parquet(f"{target}/clean")


def start_timeline(
    spark: SparkSession,
    inbox: str,
    target: str,
    trigger: Trigger = None,
    batch_files: int = BATCH_FILES,
) -> StreamingQuery:
    """Maintain distinct occurrence and genus counts per time bin. State is kept per id and genus, not per bin."""
    bin_key = ["dataset_type", "bin_ma"]
    metrics = {"occurrences": col("occurrence_no"), "genera": nullify_unknown("genus")}
    binned_df = assign_time_bins(clean_stream(spark, inbox, batch_files))
    melted_df = melt(binned_df, metrics, bin_key, "counted").dropna(subset="label")

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        increments = [
            (col("counted") == name).cast("bigint").alias(name) for name in metrics
        ]
        add_to_totals(load, TIMELINE, bin_key, batch_df.select(*bin_key, *increments))

    return load_each_batch(
        deduplicate_stream(melted_df),
        Warehouse(spark, target, [TIMELINE]),
        write_batch,
        trigger,
    )


def read_timeline(spark: SparkSession, target: str) -> DataFrame:
    return Warehouse(spark, target, [TIMELINE]).read(TIMELINE.name)


def _get_co_presence_warehouse(spark: SparkSession, target: str) -> Warehouse:
    return Warehouse(spark, target, [ANNOUNCEMENTS, SHARED_SITES.table])


def start_co_presence(
    spark: SparkSession,
    inbox: str,
    target: str,
    trigger: Trigger = None,
    batch_files: int = BATCH_FILES,
) -> StreamingQuery:
    """Append one announcement per dig site and period when both groups first co-occur there, and upsert its counts.

    The state is two counters per site, whereas a stream-stream join would have to retain every record.
    """

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        new_sites_df = null_safe_anti_join(
            batch_df, load.before(ANNOUNCEMENTS.name), list(_SITE_KEY_TYPES)
        )
        load.append(
            ANNOUNCEMENTS.name, new_sites_df.withColumn("load_no", lit(load.number))
        )
        SHARED_SITES.upsert(load, batch_df)

    shared_sites_df = count_co_occurrences(
        clean_stream(spark, inbox, batch_files), DATASET_GROUPS, list(_SITE_KEY_TYPES)
    )
    return load_each_batch(
        shared_sites_df, _get_co_presence_warehouse(spark, target), write_batch, trigger
    )


def read_shared_sites(spark: SparkSession, target: str) -> DataFrame:
    return SHARED_SITES.current(_get_co_presence_warehouse(spark, target).read_all())


def read_announcements(spark: SparkSession, target: str) -> DataFrame:
    return _get_co_presence_warehouse(spark, target).read(ANNOUNCEMENTS.name)


def stream_clean_occurrences(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean the downloads as a stream, and return the clean table."""
    return read_clean_table(
        spark, process_new_files(spark, start_cleaning, data_dir, DATASETS, target)
    )


def stream_timeline_richness(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the downloads, and return the distinct occurrence and genus counts per time bin."""
    return read_timeline(
        spark, process_new_files(spark, start_timeline, data_dir, DATASETS, target)
    )


def stream_co_presence(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the downloads, and return the final counts for dig sites where both groups occur in the same period."""
    return read_shared_sites(
        spark, process_new_files(spark, start_co_presence, data_dir, DATASETS, target)
    )
