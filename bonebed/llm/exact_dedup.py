"""Exact deduplication by chunk manifest, using only built-in DataFrame functions.

Texts are split with content-defined chunking. Each distinct chunk gets an identifier that is verified against its
bytes, in the only shuffle that carries text. A text's manifest (the ``recipe`` column) is the ordered list of its
chunk identifiers, about 1% of the text's size. Two texts are equal if and only if their manifests are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count_if,
    expr,
    get,
    is_valid_utf8,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from bonebed.llm.frames import (
    join_results,
    bind,
    restore_columns,
    row_key,
    stored,
    text_or_empty,
)
from bonebed.operators.joins import lookup_join

# Matches a sentence or line, or 256 characters of a longer one. Together the matches cover the entire text.
_SENTENCE_PATTERN = r"[^.!?\n]{1,256}[.!?\n]?|[.!?\n]{1,256}"


def mark_exact_duplicates(
    docs: DataFrame, sentences_per_chunk: int = 16, fingerprint_bits: int = 64
) -> DataFrame:
    """Add ``keep_id`` (the largest id among rows with the same text), ``group_size`` (their count), and ``kept``.

    Texts are compared byte for byte, with null treated as empty. Null ids sort lowest. Duplicate rows all count towards
    ``group_size`` and get the same result. The tuning parameters affect performance only, never the result.
    """
    manifests = stored(
        build_chunk_manifests(docs, sentences_per_chunk, fingerprint_bits)
    )
    groups = manifests.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    results = lookup_join(manifests, groups, ["recipe"], row_id=["row_key"]).select(
        "row_key", "keep_id", "group_size"
    )
    marked_docs = join_results(docs, results, doc_id=col("doc_id"))
    return restore_columns(
        marked_docs, docs, "keep_id", "group_size", kept=expr("doc_id <=> keep_id")
    )


def build_chunk_manifests(
    docs: DataFrame, sentences_per_chunk: int = 16, fingerprint_bits: int = 64
) -> DataFrame:
    """Return row_key, doc_id, the row count (``copies``) and the manifest (``recipe``) per distinct id and text.

    A chunk identifier is the chunk's fingerprint plus a ``variant`` number that resolves fingerprint collisions.
    """
    chunks = posexplode_outer(
        content_defined_chunks(text_or_empty(), sentences_per_chunk)
    ).alias("position", "chunk")
    occurrences = (
        docs.select(row_key().alias("row_key"), "doc_id", "text")
        .select("row_key", "doc_id", chunks)
        .fillna({"position": 0, "chunk": ""})
        .withColumn(
            "fingerprint", shiftrightunsigned(xxhash64("chunk"), 64 - fingerprint_bits)
        )
    )
    variants = _resolve_fingerprint_collisions(
        occurrences.select("fingerprint", "chunk")
    )
    if variants.isEmpty():
        chunks_with_ids = occurrences.withColumn("variant", lit(0))
    else:
        chunks_with_ids = lookup_join(
            occurrences, variants, ["fingerprint", "chunk"], row_id=["row_key"]
        ).fillna(0, ["variant"])
    entries = collect_set(
        struct("position", struct("fingerprint", "variant").alias("identifier"))
    )
    return chunks_with_ids.groupBy("row_key", "doc_id").agg(
        count_if(col("position") == 0).alias("copies"),
        sort_array(entries)["identifier"].alias("recipe"),
    )


def content_defined_chunks(text: Column, sentences_per_chunk: int = 16) -> Column:
    """Split a text after each sentence whose hash is divisible by ``sentences_per_chunk``.

    Concatenating the chunks reproduces the text, and an edit affects only nearby chunks. Invalid UTF-8 text is returned
    as a single chunk, since regex matching would alter it.
    """

    def chunk_sentences(sentences: Column) -> Column:
        def is_boundary(position: Column) -> Column:
            is_hash_boundary = (
                xxhash64(get(sentences, position - 1)) % sentences_per_chunk == 0
            )
            return (position == 0) | (position == size(sentences)) | is_hash_boundary

        def split_at_bounds(bounds: Column) -> Column:
            ends = F.slice(bounds, 2, size(bounds))
            return transform(
                ends,
                lambda end, i: concat_ws(
                    "", F.slice(sentences, bounds[i] + 1, end - bounds[i])
                ),
            )

        return bind(
            F.filter(sequence(lit(0), size(sentences)), is_boundary), split_at_bounds
        )

    chunks = bind(regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0), chunk_sentences)
    return when(is_valid_utf8(text), chunks).otherwise(array(text))


def _resolve_fingerprint_collisions(chunks: DataFrame) -> DataFrame:
    """Assign a 1-based ``variant`` number to each distinct chunk that shares its fingerprint with another."""
    collisions = stored(
        chunks.distinct()
        .groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    colliding_chunks = (
        chunks.limit(0)
        if collisions.isEmpty()
        else lookup_join(chunks, collisions, ["fingerprint"], "semi").distinct()
    )
    variant = row_number().over(Window.partitionBy("fingerprint").orderBy("chunk"))
    return stored(colliding_chunks.withColumn("variant", variant))
