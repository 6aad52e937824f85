"""Ingest CSV downloads, whose headers vary between files, into typed raw tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, count, explode, isnotnull, when

from bonebed.fossils.columns import (
    CSV_NAMES,
    DATASETS,
    RETAINED_COLUMNS,
    PROVENANCE,
    RAW_TYPES,
)
from bonebed.fossils.inputs import export_records, table_path
from bonebed.fossils.rules import EXCLUSIVE_GROUP_LABELS
from bonebed.fossils.star import STAR
from bonebed.operators import records
from bonebed.operators.cleaning import union_with_source
from bonebed.operators.comparison import ComparisonGroups
from bonebed.operators.profiling import row_counts
from bonebed.operators.sizes import materialize_unless_broadcastable
from bonebed.sources.outputs import report_figures, write_tables
from bonebed.sources.scratch import new_output_folder, temporary_tables


@dataclass(frozen=True)
class IngestionResult:
    """Ingestion output: raw tables keyed by download name, the quarantine table and row counts per table."""

    raw: dict[str, DataFrame]
    quarantine: DataFrame
    counts: dict[str, int]


def run_ingestion(csv_records: DataFrame, target: str) -> IngestionResult:
    """Parse and write each record once: to its download's raw table, or to quarantine with its CSV text and a reason.

    All raw columns are stored, but only those retained by cleaning must be present and parseable. ``target`` can
    then be used as the data directory for the cleaning job and the reports.
    """
    is_rejected = isnotnull("reason")
    with temporary_tables():
        parsed = records.read_typed(
            csv_records, RAW_TYPES, CSV_NAMES, required=RETAINED_COLUMNS
        )
        parsed = parsed.withColumn("csv_text", when(is_rejected, col("csv_text")))
        destination = when(is_rejected, "quarantine").otherwise(col("dataset"))
        tables = write_tables(
            parsed,
            destination,
            {name: table_path(target, name) for name in (*DATASETS, "quarantine")},
        )
    raw = {
        name: tables[name].drop("dataset", "csv_text", "reason") for name in DATASETS
    }
    result = IngestionResult(
        raw, tables["quarantine"].select(PROVENANCE), row_counts(tables)
    )
    report_figures(parsed.sparkSession, target, "row counts", result.counts)
    return result


def ingest_csv_exports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse the CSV downloads by header name, quarantine malformed records, and return the raw tables' rows."""
    ingestion = run_ingestion(
        export_records(spark, data_dir), target or new_output_folder(spark, "raw")
    )
    return union_with_source(ingestion.raw, "dataset").select(
        "file_no", "record_no", "dataset", *RETAINED_COLUMNS
    )


def compare_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dinosaur and plant files that contain each column, to check whether they can be unioned."""
    groups = ComparisonGroups("dataset", {"dino": "dinos", "plant": "plants"})
    headers = materialize_unless_broadcastable(
        records.parse_headers(export_records(spark, data_dir))
    )
    file_count = headers.count()
    columns = headers.select(
        "dataset", explode(array_distinct("names")).alias("column_name")
    )
    in_every_file = (count("*") == file_count).alias("in_every_file")
    counts = columns.groupBy("column_name").agg(*groups.counts("files"), in_every_file)
    presence = groups.presence(EXCLUSIVE_GROUP_LABELS, "files").alias("presence")
    return counts.select(
        "column_name", *groups.names("files"), presence, "in_every_file"
    )


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile downloads with unknown schemas: infer the type and count the nulls of each column in each file."""
    return records.infer_types(export_records(spark, data_dir))


def apply_column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the warehouse's column defaults with SQL semantics: fill omitted columns but preserve explicit nulls."""
    schema_defaults = {field.name: field.default for field in STAR.input_fields}
    defaults = {
        name: schema_defaults[name]
        for name in RETAINED_COLUMNS
        if schema_defaults[name] is not None
    }
    return records.read_with_defaults(
        export_records(spark, data_dir), defaults, CSV_NAMES
    )
