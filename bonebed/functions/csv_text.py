"""Expressions for parsing CSV records whose schema is not known when the query plan is built."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from bonebed.functions import ColumnOrName, as_column

# Strings that represent a missing value in CSV downloads.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
)

# Inferred types, from narrowest to widest. A column takes the widest type among its values.
VALUE_KINDS = ("empty", "integer", "decimal", "text")

_INTEGER = r"[+-]?[0-9]+"
_EXPONENT = r"(?:[eE][+-]?[0-9]+)?"
_PLAIN_DECIMAL = _INTEGER + r"(?:\.[0-9]+)?" + _EXPONENT
_ANY_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)" + _EXPONENT

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_AND_COMMA = r'((?:"[^"]*+")*+[^,]*+),'
_UNCLOSED_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_VALID_FIELD = rf'(?:{_UNCLOSED_QUOTED_FIELD}"|[^",]*+)'


def ends_within_quotes(text: ColumnOrName) -> Column:
    """Return true if a partial record ends inside a quoted field. Only a field's leading quote starts quoting."""
    text = as_column(text)
    return text.contains('"') & _is_full_match(
        text,
        rf'(?:(?:{_UNCLOSED_QUOTED_FIELD}"|(?!"))[^,]*+,)*+{_UNCLOSED_QUOTED_FIELD}',
    )


def has_stray_quote(record: ColumnOrName) -> Column:
    """Return true if the record has a quote that neither encloses a whole field nor is escaped within a quoted one."""
    record = as_column(record)
    return record.contains('"') & ~_is_full_match(
        record, f"(?:{_VALID_FIELD},)*+{_VALID_FIELD}"
    )


def split_record(record: ColumnOrName) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    record = as_column(record)
    quote_aware_split = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def unquote_field(field: ColumnOrName) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    field = as_column(field)
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def nullify_null_tokens(
    text: ColumnOrName, null_tokens: Sequence[str] = NULL_TOKENS
) -> Column:
    """Replace any value in ``null_tokens`` with null."""
    text = as_column(text)
    return when(~text.isin(*null_tokens), text)


def parse_as_type(text: ColumnOrName, data_type: str) -> Column:
    """Parse the text as ``data_type``, returning null if it is invalid.

    Numeric parsing is stricter than a cast, which also accepts padded text, 'Infinity' and '1d'.
    """
    text = as_column(text)
    value = text.try_cast(data_type)
    if data_type == "bigint":
        return when(_is_full_match(text, _INTEGER), value)
    if data_type == "double":
        return when(
            _is_full_match(text, _ANY_DECIMAL) & (F.abs(value) < float("inf")), value
        )
    return value


def infer_kind_index(text: ColumnOrName) -> Column:
    """Return the index in ``VALUE_KINDS`` of the narrowest type that matches the text."""
    text = as_column(text)
    return (
        when(text.isNull(), VALUE_KINDS.index("empty"))
        .when(_is_full_match(text, _INTEGER), VALUE_KINDS.index("integer"))
        .when(_is_full_match(text, _PLAIN_DECIMAL), VALUE_KINDS.index("decimal"))
        .otherwise(VALUE_KINDS.index("text"))
    )


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")
