"""Cleaning and validation of change feed revisions for the star schema."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from bonebed.fossils.columns import REVISION_ORDER
from bonebed.fossils.rules import build_cleaning_spec, dataset_type_of
from bonebed.fossils.star import REQUIRED_COLUMNS
from bonebed.operators.cleaning import clean
from bonebed.operators.constraints import first_broken, not_null


def validate_revisions(revisions_df: DataFrame) -> DataFrame:
    """Clean every revision, keeping its modified_at and revision_no and adding the validation result.

    ``gives_fact`` is true for an upsert that passes the cleaning filters and has all required values. One that passes
    but lacks a required value gets a rejection ``reason`` instead. Deletes and filtered-out upserts get neither.
    """
    spec = build_cleaning_spec()
    in_scope = coalesce((col("change_type") == "upsert") & spec.keeps(), lit(False))
    flagged_df = revisions_df.withColumn(
        "dataset_type", dataset_type_of("dataset")
    ).withColumn("in_scope", in_scope)
    cleaned_df = clean(
        flagged_df,
        replace(spec, columns=[*spec.columns, *REVISION_ORDER, "in_scope"], filters=()),
    )
    reason = when(
        col("in_scope"), first_broken([not_null(name) for name in REQUIRED_COLUMNS])
    )
    return cleaned_df.withColumns(
        {"reason": reason, "gives_fact": col("in_scope") & isnull(reason)}
    ).drop("in_scope")
