"""I/O for CSV files with headers: external files with null tokens, and our own output, which round-trips exactly."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    get,
    lit,
    raise_error,
    size,
    transform,
    when,
)

from bonebed.functions import as_column
from bonebed.functions.csv_text import (
    NULL_TOKENS,
    VALUE_KINDS,
    infer_kind_index,
    parse_as_type,
    split_record,
    unquote_field,
    nullify_null_tokens,
)
from bonebed.schema import to_ddl
from bonebed.sources.csv_records import read_records
from bonebed.sources.outputs import replace_output
from bonebed.sources.scratch import materialize

# RFC 4180: quotes are escaped by doubling and may enclose line breaks. Every file's header is validated.
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads each multiline CSV file in a single task, so limit the file size.
_RECORDS_PER_FILE = 1_000_000

# Higher compression levels take up to twice as long and save only another 10%.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

_TYPE_OF_KIND = {
    "empty": "string",
    "integer": "bigint",
    "decimal": "double",
    "text": "string",
}


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    null_words: Mapping[str, Sequence[str]] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read downloaded CSV files that share a header, applying types by column name.

    Columns not listed in ``types`` remain strings. If ``types`` is omitted, the narrowest type that fits each
    column is inferred, which costs an extra pass. A value that cannot be parsed as its type raises an error.

    ``null_words`` overrides the default null tokens per column: ``{"cc": [""]}`` preserves
    Namibia's country code NA.

    Large files are split across tasks. With ``multiline``, which allows line breaks in fields, this takes two passes,
    so the parsed rows are materialized for downstream reuse.
    """
    raw_df = (
        _read_text_fields(spark, path)
        if multiline
        else spark.read.options(**_READ_OPTIONS).csv(path, multiLine=False)
    )
    text_df = raw_df.select(
        [
            nullify_null_tokens(name, (null_words or {}).get(name, NULL_TOKENS)).alias(
                name
            )
            for name in raw_df.columns
        ]
    )
    if types is None:
        kinds = text_df.agg(
            *[F.max(infer_kind_index(name)) for name in text_df.columns]
        ).first()
        types = {
            name: _TYPE_OF_KIND[VALUE_KINDS[kind or 0]]
            for name, kind in zip(text_df.columns, kinds)
        }

    def cast_column(name: str) -> Column:
        column = as_column(name)
        data_type = types.get(name, "string")
        if data_type == "string":
            return column
        cast_error = raise_error(
            concat(lit(f"column {name} holds a value that is no {data_type}: "), column)
        )
        return when(
            column.isNotNull(), coalesce(parse_as_type(column, data_type), cast_error)
        ).alias(name)

    return text_df.select([cast_column(name) for name in text_df.columns])


def _read_text_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read all fields as strings. Fail if any header or field count does not match the first header."""
    first_line = spark.read.text(path).filter("value <> ''").limit(1)
    header = first_line.select(
        transform(split_record("value"), lambda field: unquote_field(field))
    ).first()
    if header is None:
        raise ValueError(f"{path} has no header")
    names = header[0]
    fields = transform(split_record("csv_text"), lambda field: unquote_field(field))
    records = read_records(spark, [path]).select(
        "path", "record_no", explode(array(fields)).alias("fields")
    )
    is_header = col("record_no") == 0
    is_valid = when(is_header, col("fields") == lit(names)).otherwise(
        size("fields") == len(names)
    )
    schema_error = raise_error(
        format_string("record %d of %s does not fit the header", "record_no", "path")
    )
    data = records.filter(when(is_valid, ~is_header).otherwise(schema_error))
    return materialize(
        data.select(
            [get("fields", index).alias(name) for index, name in enumerate(names)]
        )
    )


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write CSV files with headers to a folder, overwriting previous output. Nulls are written as empty fields.

    ``compressed`` enables gzip. This does not reduce parallelism, since each file is read by one task either way.
    """
    options = _WRITE_OPTIONS | _GZIP_OPTIONS if compressed else _WRITE_OPTIONS
    writer = df.write.options(maxRecordsPerFile=_RECORDS_PER_FILE, **options)
    replace_output(df.sparkSession, path, writer.csv)


def read_written_csv(
    spark: SparkSession, paths: Sequence[str], types: dict[str, str]
) -> DataFrame:
    """Read the output of ``write_csv``. Only unquoted empty fields are null, and the columns must match ``types``."""
    # Spark reads a quoted empty field as null unless nullValue is set. A random UUID will not collide with the data.
    reader = spark.read.schema(to_ddl(types)).options(
        nullValue=uuid.uuid4().hex, **_READ_OPTIONS
    )
    return reader.csv(list(paths))
