"""Parse CSV records from multiple files with different headers.

The input has one row per record: file_no, record_no (0 for the header) and csv_text. Spark's CSV reader applies
one column order to all files; here each record is joined to its own file's header instead. Records are never
collected per file, so heavily skewed file sizes are safe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    col,
    concat,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from bonebed.functions.csv_text import (
    VALUE_KINDS,
    has_stray_quote,
    infer_kind_index,
    parse_as_type,
    split_record,
    unquote_field,
    nullify_null_tokens,
)
from bonebed.functions.predicates import count_true
from bonebed.operators.joins import lookup_join
from bonebed.operators.sizes import repartition_if_small
from bonebed.schema import quoted
from bonebed.sources.scratch import materialize


def parse_headers(records: DataFrame) -> DataFrame:
    """Return one row per file with an array of its column names."""
    names = transform(split_record("csv_text"), lambda field: unquote_field(field))
    return (
        records.filter("record_no = 0")
        .withColumn("names", names)
        .drop("record_no", "csv_text")
    )


def read_typed(
    records: DataFrame,
    types: Mapping[str, str],
    header_aliases: Mapping[str, str],
    required: Sequence[str],
) -> DataFrame:
    """Parse every data record into typed columns, with a rejection reason that is null for valid records.

    ``header_aliases`` maps columns to their alternative header names. A column that is not ``required``
    is null when it is missing or cannot be parsed.
    """
    bound = _bind_columns(records, list(types), header_aliases)
    typed_cols = {
        name: parse_as_type(name, dtype)
        for name, dtype in types.items()
        if dtype != "string"
    }
    missing_col = get(array_intersect(lit(list(required)), "_omitted"), 0)
    reason = when(isnull("_width"), "missing_header")
    reason = reason.when(
        (size("_omitted") > 0) & isnotnull(missing_col),
        concat(lit("missing_column_"), missing_col),
    )
    reason = reason.when(has_stray_quote("csv_text"), "stray_quote").when(
        ~_has_all_fields(), "field_count"
    )
    for name in required:
        if name in typed_cols:
            reason = reason.when(
                isnotnull(name) & isnull(typed_cols[name]), f"unreadable_{name}"
            )
    return bound.withColumns({"reason": reason, **typed_cols}).select(
        *records.columns, *types, "reason"
    )


def read_with_defaults(
    records: DataFrame, defaults: Mapping[str, str], header_aliases: Mapping[str, str]
) -> DataFrame:
    """Read well-formed records as strings, using defaults for columns missing from the header and preserving nulls.

    defaulted_columns and null_columns count the defaulted and null values in each record.
    """
    bound = _bind_columns(records, list(defaults), header_aliases).filter(
        _has_all_fields()
    )
    values = [
        when(array_contains("_omitted", name), default).otherwise(col(name)).alias(name)
        for name, default in defaults.items()
    ]
    filled = bound.select(
        "file_no", "record_no", *values, size("_omitted").alias("defaulted_columns")
    )
    return filled.withColumn(
        "null_columns", count_true(isnull(name) for name in defaults)
    )


def infer_types(records: DataFrame) -> DataFrame:
    """For each column of each file, count nulls and infer the narrowest type that fits all well-formed records."""
    headers = materialize(parse_headers(records))
    column_counts = headers.select("file_no", size("names").alias("_width"))
    well_formed = _with_fields(records, column_counts).filter(_has_all_fields())
    fields = well_formed.select(
        "file_no", posexplode("_fields").alias("index", "field")
    )
    field_types = (
        fields.withColumn("field", unquote_field("field"))
        .withColumn("field", nullify_null_tokens("field"))
        .select("file_no", "index", infer_kind_index("field").alias("kind"))
    )
    empty_kind = VALUE_KINDS.index("empty")
    profile = field_types.groupBy("file_no", "index").agg(
        count_if(col("kind") != empty_kind).alias("non_null_rows"),
        count_if(col("kind") == empty_kind).alias("null_rows"),
        F.max("kind").alias("kind"),
    )
    columns = headers.select(
        "file_no", posexplode("names").alias("index", "column_name")
    )
    profile = columns.join(profile, ["file_no", "index"], "left")
    return profile.fillna(
        {"non_null_rows": 0, "null_rows": 0, "kind": empty_kind}
    ).select(
        "file_no",
        "column_name",
        (col("index") + 1).alias("column_position"),
        "non_null_rows",
        "null_rows",
        get(lit(list(VALUE_KINDS)), "kind").alias("inferred_type"),
    )


def _has_all_fields() -> Column:
    return size("_fields") == col("_width")


def _with_fields(records: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Join each data record to its file's metadata and split it into an array of fields."""
    joined = lookup_join(
        repartition_if_small(records, "file_no", "record_no").filter("record_no <> 0"),
        file_metadata,
        ["file_no"],
    )
    return joined.withColumn("_fields", _prevent_inlining(split_record("csv_text")))


def _bind_columns(
    records: DataFrame, columns: Sequence[str], header_aliases: Mapping[str, str]
) -> DataFrame:
    """Extract the requested columns from each data record as strings. Null tokens and missing columns become null."""

    def find_header_index(name: Column, alias: Column) -> Column:
        return (
            greatest(array_position("names", name), array_position("names", alias)) - 1
        ).cast("int")

    requested = lit(list(columns))
    aliases = lit([header_aliases.get(name, name) for name in columns])
    layouts = parse_headers(records).select(
        "file_no",
        size("names").alias("_width"),
        zip_with(requested, aliases, find_header_index).alias("_indexes"),
    )
    missing_cols = F.filter(
        requested, lambda _, position: col("_indexes")[position] < 0
    )
    bound = _with_fields(
        records, materialize(layouts.withColumn("_omitted", missing_cols))
    )
    raw_values = transform(
        "_indexes", lambda index: unquote_field(get("_fields", index))
    )
    bound = bound.withColumn(
        "_texts",
        _prevent_inlining(
            transform(raw_values, lambda text: nullify_null_tokens(text))
        ),
    )
    return bound.selectExpr(
        "*",
        *[
            f"_texts[{position}] AS {quoted(name)}"
            for position, name in enumerate(columns)
        ],
    )


def _prevent_inlining(expression: Column) -> Column:
    """Wrap the expression in a generator so that Spark does not inline it into every downstream filter."""
    return explode(array(expression))
