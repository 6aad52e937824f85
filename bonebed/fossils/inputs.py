"""Readers for the input tables of a data directory. Each table is ``<name>.parquet``, with these alternatives:

* A raw download may be ``dinos.csv`` or ``plants.csv``.
* The export records may be CSV files in ``exports/dinos`` and ``exports/plants``.
* For the star schema tables, the data directory may be a warehouse written by a batch load or a streaming job.
* For clean rows, it may also be such a warehouse, or the output of the batch or streaming cleaning job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, split

from bonebed.fossils.columns import (
    CLEAN_COLUMNS,
    CLEAN_TYPES,
    CSV_NAMES,
    DATASETS,
    DINOSAURS,
    RETAINED_COLUMNS,
    PROVENANCE,
    RAW_TYPES,
    REVISION_TYPES,
    with_csv_names,
)
from bonebed.fossils.rules import TIME_BINS, build_cleaning_spec
from bonebed.fossils.star import (
    COLLECTION,
    FACT,
    FACT_VERSIONS,
    LOCATION,
    STAR,
    TAXON,
    TIME,
    get_current_facts,
)
from bonebed.operators.cleaning import clean, require_columns, union_with_source
from bonebed.operators.dimensions import flatten
from bonebed.schema import Table, to_ddl
from bonebed.sources import files
from bonebed.sources.csv_files import read_csv, read_written_csv
from bonebed.sources.csv_records import read_records
from bonebed.sources.scratch import materialize
from bonebed.sources.warehouse import Warehouse

# Input table names for the star schema tables that previous loads wrote to the data directory.
STORED_NAMES = {
    COLLECTION.name: "stored_collection",
    TAXON.name: "stored_taxon",
    LOCATION.name: "stored_location",
    TIME.name: "stored_time",
    FACT.name: "stored_fact",
}

INPUT_TYPES = {
    **dict.fromkeys(DATASETS, RAW_TYPES),
    **{STORED_NAMES[table.name]: table.types for table in STAR.tables},
    "revisions": REVISION_TYPES,
    "export_records": {
        "file_no": "bigint",
        "record_no": "bigint",
        "dataset": "string",
        "csv_text": "string",
    },
    "label_aliases": {
        "alias_no": "bigint",
        "label_column": "string",
        "spelling": "string",
        "preferred": "string",
    },
    "slicers": {
        "slicer_no": "bigint",
        **dict.fromkeys(("periods", "datasets", "countries"), "array<string>"),
    },
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, needs: Sequence[str] | None = None
) -> DataFrame:
    """Read an input table with its declared schema, requiring the columns in ``needs`` (all of them by default).

    An optional column that is missing from any file is dropped, so it cannot be mistaken for a column of nulls.
    """
    path = table_path(data_dir, name)
    declared_types = INPUT_TYPES[name]
    df = spark.read.schema(to_ddl(declared_types)).parquet(path)
    if missing_columns := files.find_missing_columns(df, path):
        df = spark.read.schema(df.drop(*missing_columns).schema).parquet(path)
    require_columns(df, list(declared_types) if needs is None else needs, path)
    return df


def read_download(
    spark: SparkSession,
    data_dir: str,
    name: str,
    own_columns: bool = False,
    needs: Sequence[str] = (),
) -> DataFrame:
    """Read one raw download. With ``own_columns``, use the schema of its files instead of the declared schema."""
    path = table_path(data_dir, name)
    csv_path = f"{data_dir}/{name}.csv"
    if not files.exists(spark, path) and files.exists(spark, csv_path):
        header_to_column = {header: column for column, header in CSV_NAMES.items()}
        df = read_csv(spark, csv_path, with_csv_names(RAW_TYPES)).withColumnsRenamed(
            header_to_column
        )
    elif own_columns:
        df = spark.read.parquet(path)
        df = df.drop(*PROVENANCE) if set(PROVENANCE) <= set(df.columns) else df
    else:
        df = read_table(spark, data_dir, name, needs=())
    require_columns(df, needs, f"the {DATASETS[name]} download")
    return df


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed CSV downloads, with one row per record."""
    if files.exists(spark, table_path(data_dir, "export_records")):
        return read_table(spark, data_dir, "export_records")
    records_df = read_records(
        spark, [f"{data_dir}/exports/{{{','.join(DATASETS)}}}/*.csv"]
    )
    parent_dir = element_at(split("path", "/"), -2)
    return materialize(
        records_df.withColumn("dataset", parent_dir).select(
            *INPUT_TYPES["export_records"]
        )
    )


def read_downloads(
    spark: SparkSession, data_dir: str, own_columns: bool = False
) -> dict[str, DataFrame]:
    """Read both raw downloads, keyed by dataset_type."""
    return {
        dataset_type: read_download(spark, data_dir, name, own_columns)
        for name, dataset_type in DATASETS.items()
    }


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both downloads on their common columns, tagging each row with its dataset_type."""
    raw_dfs = read_downloads(spark, data_dir)
    common_columns = [
        name for name in RAW_TYPES if all(name in df.columns for df in raw_dfs.values())
    ]
    return union_with_source(
        {
            dataset_type: df.select(common_columns)
            for dataset_type, df in raw_dfs.items()
        },
        "dataset_type",
    )


def clean_file_paths(clean_dir: str) -> dict[str, str]:
    """Return the path of the clean CSV output for each dataset_type."""
    return {
        dataset_type: f"{clean_dir}/{name}_clean.csv"
        for name, dataset_type in DATASETS.items()
    }


def read_clean_files(spark: SparkSession, clean_dir: str) -> DataFrame:
    """Read both clean CSV outputs with their declared schema."""
    return read_written_csv(
        spark, list(clean_file_paths(clean_dir).values()), with_csv_names(CLEAN_TYPES)
    ).toDF(*CLEAN_COLUMNS)


def clean_rows(
    spark: SparkSession, data_dir: str, only: str | None = None
) -> DataFrame:
    """Return clean occurrences from the earliest available pipeline stage: downloads, clean files or warehouse.

    Downloads are cleaned on the fly. Nothing is materialized, so predicate pushdown and column pruning still apply.
    ``only`` restricts the result to the named download.
    """
    datasets = {
        name: dataset_type
        for name, dataset_type in DATASETS.items()
        if only in (None, name)
    }
    if not any(
        files.exists(spark, f"{data_dir}/{name}.{extension}")
        for name in datasets
        for extension in ("parquet", "csv")
    ):
        dataset_filter = col("dataset_type").isin(*datasets.values())
        if files.exists(spark, clean_file_paths(data_dir)[DINOSAURS]):
            return read_clean_files(spark, data_dir).filter(dataset_filter)
        for sink_dir in (data_dir, f"{data_dir}/clean"):
            if files.exists(spark, f"{sink_dir}/_spark_metadata"):
                return (
                    spark.read.parquet(sink_dir)
                    .select(CLEAN_COLUMNS)
                    .filter(dataset_filter)
                )
        if Warehouse(spark, data_dir, STAR.tables).last_receipt().number:
            return flatten(
                read_star_tables(spark, data_dir), STAR, CLEAN_COLUMNS
            ).filter(dataset_filter)
    raw_dfs = {
        dataset_type: read_download(spark, data_dir, name, needs=RETAINED_COLUMNS)
        for name, dataset_type in datasets.items()
    }
    return clean(union_with_source(raw_dfs, "dataset_type"), build_cleaning_spec())


def assign_time_bins(df: DataFrame) -> DataFrame:
    """Add bin_ma to clean rows, dropping those whose midpoint age is outside the time bins."""
    return df.withColumn("bin_ma", TIME_BINS.of("mid_ma")).filter("bin_ma IS NOT NULL")


def read_star_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = STAR.tables
) -> dict[str, DataFrame]:
    """Read the star schema tables from the data directory, keyed by warehouse table name."""
    warehouse = Warehouse(spark, data_dir, [*STAR.tables, FACT_VERSIONS.table])
    committed_dirs = warehouse.last_receipt().folders
    if not committed_dirs:
        return {
            table.name: read_table(spark, data_dir, STORED_NAMES[table.name])
            for table in tables
        }
    stored_tables = warehouse.read_all()
    if FACT_VERSIONS.table.name in committed_dirs:
        stored_tables[FACT.name] = get_current_facts(stored_tables)
    return {table.name: stored_tables[table.name] for table in tables}
