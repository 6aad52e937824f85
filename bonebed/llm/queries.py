"""Queries that run each operator with production settings on a full table. Each returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from bonebed.llm.decontamination import mark_contamination
from bonebed.llm.exact_dedup import mark_exact_duplicates
from bonebed.llm.frames import text_or_empty
from bonebed.llm.language_id import fit_language_models, identify_languages
from bonebed.llm.minhash import MinHashConfig
from bonebed.llm.mixing import mix_sources, compute_temperature_weights
from bonebed.llm.near_dedup import mark_near_duplicates
from bonebed.llm.pii import BASE_DETECTORS, detect_pii
from bonebed.llm.quality import fit_quality_rules, score_quality
from bonebed.llm.suffix_dedup import remove_repeated_passages
from bonebed.llm.token_shards import write_token_shards
from bonebed.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from bonebed.sources.scratch import new_output_folder

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
QUALITY_THRESHOLD = 0.3

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages),
parsed AS (
    SELECT page_id, translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, part.path
    FROM parts)
SELECT p.*, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict FROM rules r
    WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    ORDER BY length(rule) DESC LIMIT 1) best ON true
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(directory: str | None = None) -> str:
    """Return the URI of the production tokenizer. ``directory`` defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER}")
    return (
        f"{directory}/{TOKENIZER}"
        if "://" in directory
        else f"file://{os.path.abspath(directory)}/{TOKENIZER}"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id in each group as kept."""
    # Hash first so that the text does not have to be shuffled when the results are joined back.
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", sha2(text_or_empty(), 256)
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 200 bytes and return removal statistics for each document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=200
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that downweights larger sources, and whether it is selected."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    weights = compute_temperature_weights(docs)
    return mix_sources(docs, weights, sum(weights.values())).drop("text")


def token_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token shards in id order, then read them back and summarize each document."""
    docs = read_table(spark, data_dir, "documents")
    target = target or new_output_folder(spark, "tokens")
    written_docs = write_token_shards(
        docs, target, tokenizer_file(tokenizer_dir), END_OF_DOCUMENT
    ).documents()
    return written_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a ``benchmark`` item, either verbatim or with different numbers, names or units."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_contamination(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document. One third of the documents are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(3, 1), "text", "lang"
    )
    return identify_languages(
        docs, fit_language_models(docs.filter("NOT held_out"))
    ).drop("text", "lang")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document. One fifth of the labels are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    rules = fit_quality_rules(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out(5, 0))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, rules).select(
        "doc_id", _is_held_out(5, 0), "score", predicted
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the email, IP address, card and phone spans."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each row of ``pages`` as allowed or blocked by URL_RULES. URLs that match no rule are allowed."""
    rules = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 85% five-word shingle similarity, marking the smallest id as kept."""
    marked = mark_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashConfig(threshold=0.85)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the held-out fold. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
