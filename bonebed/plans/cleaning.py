"""The cleaning job and optional stricter cleaning steps."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import bitwise_not, col, count, min_by, struct, upper

from bonebed.fossils.columns import (
    CLEAN_COLUMNS,
    CSV_NAMES,
    RETAINED_COLUMNS,
    RETAINED_TYPES,
    RANKS,
    RAW_TYPES,
)
from bonebed.fossils.inputs import (
    clean_file_paths,
    clean_rows,
    read_downloads,
    raw_rows,
    read_clean_files,
    read_table,
)
from bonebed.fossils.rules import PLACEHOLDER_RANKS, build_cleaning_spec
from bonebed.functions.labels import capitalize_label, trim_to_null, nullify_placeholder
from bonebed.functions.predicates import is_distinct_from, count_true
from bonebed.operators.cleaning import (
    clean,
    deduplicate_with_counts,
    compute_filter_funnel,
    placeholders_to_null,
    replace_labels,
    require_columns,
    union_with_source,
)
from bonebed.operators.ordering import first_per_key
from bonebed.operators.profiling import null_profile
from bonebed.operators.sizes import repartition_if_small
from bonebed.schema import cast_exprs
from bonebed.session import run_concurrently
from bonebed.sources.csv_files import write_csv
from bonebed.sources.outputs import report_figures
from bonebed.sources.scratch import new_output_folder

NORMALIZED = ["cc", *RANKS]


@dataclass(frozen=True)
class CleaningReport:
    """A dataset's row counts before and after cleaning, and null counts for columns that still contain nulls."""

    raw_rows: int
    clean_rows: int
    remaining_nulls: dict[str, int]


def run_cleaning(
    raw_dfs: Mapping[str, DataFrame], clean_dir: str, compressed: bool = False
) -> dict[str, CleaningReport]:
    """Clean each dataset_type's raw rows and write them as CSV, overwriting existing output.

    Report metrics are observed during the write, so each download is scanned once and they need no shuffle.
    Uncompressed, the output is larger than everything else a load writes, so downstream jobs set ``compressed``.
    """
    for dataset_type, df in raw_dfs.items():
        require_columns(df, RETAINED_COLUMNS, f"the {dataset_type} download")
    spec = build_cleaning_spec()
    paths = clean_file_paths(clean_dir)
    row_count = count("*").alias("rows")
    non_null_counts = [count(name).alias(name) for name in CLEAN_COLUMNS]

    def clean_and_write(dataset_type: str) -> CleaningReport:
        input_metrics = Observation()
        output_metrics = Observation()
        typed_df = repartition_if_small(
            raw_dfs[dataset_type], "occurrence_no"
        ).selectExpr(*cast_exprs(RETAINED_TYPES))
        cleaned_df = clean(
            union_with_source(
                {dataset_type: typed_df.observe(input_metrics, row_count)},
                "dataset_type",
            ),
            spec,
        )
        write_csv(
            cleaned_df.observe(
                output_metrics, row_count, *non_null_counts
            ).withColumnsRenamed(CSV_NAMES),
            paths[dataset_type],
            compressed,
        )
        counts = output_metrics.get
        null_counts = {
            name: counts["rows"] - counts[name]
            for name in CLEAN_COLUMNS
            if counts[name] < counts["rows"]
        }
        return CleaningReport(input_metrics.get["rows"], counts["rows"], null_counts)

    spark = next(iter(raw_dfs.values())).sparkSession
    reports = dict(zip(raw_dfs, run_concurrently(spark, clean_and_write, raw_dfs)))
    report_figures(
        spark,
        clean_dir,
        "row counts",
        {dataset_type: asdict(report) for dataset_type, report in reports.items()},
    )
    return reports


def prepare_clean_downloads(
    spark: SparkSession, data_dir: str, target: str, compressed: bool = False
) -> str:
    """Run the cleaning job as the first step of another job, and return the directory of the clean files."""
    run_cleaning(
        read_downloads(spark, data_dir, own_columns=True), f"{target}/clean", compressed
    )
    return f"{target}/clean"


def clean_occurrences(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean both raw downloads, write each as CSV, and return the rows read back from the output."""
    return read_clean_files(
        spark,
        prepare_clean_downloads(
            spark, data_dir, target or new_output_folder(spark, "cleaning")
        ),
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input, dropped and output row counts of each cleaning filter."""
    spec = build_cleaning_spec()
    funnels = {
        dataset_type: compute_filter_funnel(raw_df, spec, dataset_type)
        for dataset_type, raw_df in read_downloads(spark, data_dir).items()
    }
    return union_with_source(funnels, "dataset_type")


def nulls_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns with nulls after cleaning, most nulls first. The load rejects these nulls or leaves them unmapped."""
    profile = null_profile(clean_rows(spark, data_dir), ["dataset_type"]).dropna(
        subset="null_rank"
    )
    return profile.select(
        "dataset_type", "null_rank", "column_name", "null_rows", "null_pct"
    )


def null_taxon_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace placeholders such as NO_ORDER_SPECIFIED with null so that missing taxonomy is explicit."""
    nullified_dfs = {
        dataset_type: placeholders_to_null(
            raw_df.select("occurrence_no", *RANKS),
            PLACEHOLDER_RANKS[dataset_type],
            "replaced_values",
        )
        for dataset_type, raw_df in read_downloads(spark, data_dir).items()
    }
    return union_with_source(nullified_dfs, "dataset_type")


def drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical rows within each download and record the number of copies."""
    raw_df = raw_rows(spark, data_dir)
    require_columns(raw_df, list(RAW_TYPES), "a download")
    return deduplicate_with_counts(raw_df, near_key="occurrence_no")


def one_row_per_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one whole row per occurrence_no, preferring dinosaurs over plants, then the latest re-identification."""
    value_cols = [name for name in RETAINED_COLUMNS if name != "occurrence_no"]
    candidates = raw_rows(spark, data_dir).select(
        "occurrence_no", "dataset_type", "reid_no", *value_cols
    )
    order_by = ["dataset_type", bitwise_not("reid_no"), *value_cols]
    return first_per_key(candidates, ["occurrence_no"], order_by, count_as="candidates")


def with_normalized_labels(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Trim cc and the taxonomic ranks, nullify rank placeholders, normalize case, and apply the oldest matching alias."""
    df = df.withColumns({name: trim_to_null(name) for name in NORMALIZED})
    df = df.withColumns(
        {rank: nullify_placeholder(rank, any_case=True) for rank in RANKS}
    )
    df = df.withColumns(
        {"cc": upper("cc"), **{rank: capitalize_label(rank) for rank in RANKS}}
    )
    oldest_aliases = aliases.groupBy("label_column", "spelling").agg(
        min_by("preferred", "alias_no").alias("preferred")
    )
    return replace_labels(df, oldest_aliases, NORMALIZED)


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw row's country code and taxonomy, and count the labels that changed."""
    original_labels = struct(*NORMALIZED).alias("was")
    raw_df = raw_rows(spark, data_dir).select(
        "dataset_type", "occurrence_no", *NORMALIZED, original_labels
    )
    normalized_df = with_normalized_labels(
        raw_df, read_table(spark, data_dir, "label_aliases")
    )
    changed_count = count_true(
        is_distinct_from(name, col("was")[name]) for name in NORMALIZED
    )
    return normalized_df.withColumn("changed_columns", changed_count).drop("was")


def clean_normalized_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply strict cleaning: normalize labels first so the filters see normalized values, and deduplicate last."""
    raw_df = raw_rows(spark, data_dir).select("dataset_type", *RETAINED_COLUMNS)
    return clean(
        with_normalized_labels(raw_df, read_table(spark, data_dir, "label_aliases")),
        build_cleaning_spec(),
    ).distinct()
