"""Read CSV files with any header as complete, unparsed records, splitting large files across tasks.

Files are read line by line, in blocks. A block may start inside a quoted field, which cannot be detected from the
block alone. A first pass therefore computes each block's final quote state for both possible initial states, then
chains the results to resolve each block's actual initial state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    isnull,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from bonebed.functions.csv_text import ends_within_quotes
from bonebed.operators.ordering import number_rows
from bonebed.sources.scratch import materialize

_BLOCK_KEY = ["path", "block"]


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row per record: path, file_no (ordered by path), record_no (0 for the header) and csv_text.

    Records end with LF or CRLF. Line endings inside quotes are preserved, and blank lines between records are
    skipped. From an unterminated quote onwards, each line becomes a separate record, and record_no may have
    a gap.
    """
    lines = _lines(spark, paths)
    annotated = lines.join(_summarize_blocks(lines), _BLOCK_KEY)
    block_window = Window.partitionBy(_BLOCK_KEY).orderBy("line_no")
    annotated = _with_quote_state(
        annotated, block_window, inside=col("starts_inside")
    ).filter("inside OR NOT blank")
    prior_records = col("records_before") + _sum_before(
        (~col("inside")).cast("int"), block_window
    )
    unclosed_offset = when(
        prior_records == col("records"),
        col("lines_before") + row_number().over(block_window) - 1,
    )
    text = when(col("inside") & isnull(unclosed_offset), col("line")).otherwise(
        regexp_replace("line", r"\r\z", "")
    )
    numbered = annotated.withColumns(
        {"record_no": prior_records + zeroifnull(unclosed_offset), "line": text}
    )
    sorted_lines = sort_array(collect_list(struct("block", "line_no", "line")))
    return numbered.groupBy("path", "file_no", "record_no").agg(
        array_join(sorted_lines["line"], "\n").alias("csv_text")
    )


def _lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines and flag whether each ends inside quotes, for both initial states (outside and inside quotes)."""
    line = col("value")
    return spark.read.text(list(paths), lineSep="\n").select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_no"),
        line.alias("line"),
        line.isin("", "\r").alias("blank"),
        ends_within_quotes(line).alias("from_outside"),
        (~line.contains('"') | ends_within_quotes(concat(lit('"'), line))).alias(
            "from_inside"
        ),
    )


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return each block's file_no, file record count, initial quote state, and record and line offsets."""
    initial_states = {"if_outside": lit(False), "if_inside": lit(True)}
    blocks = _with_quote_state(
        lines, Window.partitionBy(_BLOCK_KEY).orderBy("line_no"), **initial_states
    ).groupBy(_BLOCK_KEY)
    blocks = blocks.agg(
        max_by("if_outside", "line_no").alias("from_outside"),
        max_by("if_inside", "line_no").alias("from_inside"),
        *[
            count_if(~col(state) & ~col("blank")).alias(f"records_{state}")
            for state in initial_states
        ],
        count("*").alias("lines"),
    )
    file_window = Window.partitionBy("path").orderBy("block")
    blocks = _with_quote_state(blocks, file_window, ends_inside=lit(False))
    blocks = blocks.withColumn(
        "starts_inside", lag("ends_inside", default=False).over(file_window)
    )
    record_count = expr("if(starts_inside, records_if_inside, records_if_outside)")
    totals = {
        "records": F.sum(record_count).over(Window.partitionBy("path")),
        "records_before": _sum_before(record_count, file_window),
        "lines_before": _sum_before(col("lines"), file_window),
    }
    blocks = materialize(
        blocks.withColumns(totals).select(*_BLOCK_KEY, "starts_inside", *totals)
    )
    return blocks.join(
        number_rows(blocks.select("path").distinct(), ["path"], "file_no"), "path"
    )


def _with_quote_state(
    transitions: DataFrame, window: WindowSpec, **initial_states: Column
) -> DataFrame:
    """Add one column per initial state, indicating whether the text is inside quotes after each row.

    Each row is a state transition that sets the state to a fixed value, leaves it unchanged, or toggles it.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    transitions = transitions.withColumn(
        "turned",
        count_if(expr("from_outside AND NOT from_inside")).over(running_window) % 2
        == 1,
    )
    base_state = last(
        expr("if(from_outside = from_inside, from_outside <> turned, NULL)"), True
    ).over(running_window)
    return transitions.withColumns(
        {
            name: coalesce(base_state, initial) != col("turned")
            for name, initial in initial_states.items()
        }
    )


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
