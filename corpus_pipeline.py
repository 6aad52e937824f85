"""Build training token shards: language filtering, near-deduplication, decontamination, mixing and tokenization.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
their input columns, including extra columns of any name. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, monotonically_increasing_id

from bonebed.llm.decontamination import mark_contamination
from bonebed.llm.frames import restore_columns, stash_columns, stored
from bonebed.llm.language_id import fit_language_models, identify_languages
from bonebed.llm.minhash import MinHashConfig
from bonebed.llm.mixing import mix_sources, compute_temperature_weights
from bonebed.llm.near_dedup import drop_near_duplicates
from bonebed.llm.queries import END_OF_DOCUMENT, read_table, tokenizer_file
from bonebed.llm.token_shards import write_token_shards
from bonebed.sources.scratch import new_output_folder, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the rows labeled with a ``lang``, and drop the documents that match none of them.

    Texts that are null or have no letters are dropped. Unlabeled rows are classified by their text like any other;
    if no row is labeled, no language is known and the result is empty. Duplicate rows are kept or dropped together.
    """
    identified_df = identify_languages(
        _expose_columns(docs, "text"), fit_language_models(docs)
    )
    return restore_columns(identified_df.filter("NOT rejected"), docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, linked by 80% five-word shingle overlap.

    Exact copies and duplicate rows also form clusters. A null id is kept only if its cluster has no other id.
    """
    return drop_near_duplicates(docs, MinHashConfig(threshold=0.8, shingle_words=5))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    flagged_df = mark_contamination(
        _expose_columns(docs, "doc_id", "text"), read_table(spark, sf_dir, "benchmark")
    )
    return restore_columns(flagged_df.filter("NOT contaminated"), docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample the larger sources to their temperature-scaled weights, and sort the result by mix position.

    Rows with a null source are treated as their own source, and duplicate rows count as separate documents.
    """
    weights = compute_temperature_weights(docs)
    mixed_df = mix_sources(
        _expose_columns(docs, "doc_id", "text", "source"),
        weights,
        sum(weights.values()),
    )
    return restore_columns(mixed_df.filter("selected").orderBy("mix_position"), docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, write the token ids to shards in mix order, and return an index of the documents.

    Each output row has doc_id, start, n_tokens, ids_crc32 and the ``shards`` folder. A null or empty text is encoded
    as just the end-of-document token.
    """
    target = new_output_folder(spark, "tokens")
    index_df = write_token_shards(
        docs, target, tokenizer_file(), END_OF_DOCUMENT, _input_order_keys(docs)
    ).documents()
    return index_df.withColumns(
        {"ids_crc32": crc32("ids"), "shards": lit(target)}
    ).drop("ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_df = stored(stage(spark, docs, sf_dir))
        release(docs)
        docs = result_df
    return docs


def _expose_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Expose only the given columns to an operator, stashing the rest so that its output cannot overwrite them."""
    return stash_columns(docs, **{name: col(name) for name in columns})


def _input_order_keys(docs: DataFrame) -> list[Column]:
    """Return sort keys that restore the written row order. They use file names because Spark reads files by size."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return [monotonically_increasing_id()]
    return [length(metadata["file_name"]), metadata["file_name"], metadata["row_index"]]
