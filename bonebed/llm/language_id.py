"""Language identification using the cross-entropy of a text under per-language character n-gram models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    shiftrightunsigned,
    xxhash64,
)

from bonebed.llm import arrays
from bonebed.llm.frames import (
    Batches,
    make_arrow_udf,
    map_batches,
    restore_columns,
    stash_columns,
    stored,
    text_bytes,
)
from bonebed.llm.kneser_ney import KneserNey
from bonebed.operators.ordering import top_k_per_group
from bonebed.sources.scratch import release

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_SPACE = ord(" ")
_CHARS_PER_CHUNK = 2**21
_NUM_STRATA = 50
_CALIBRATION_MODULUS = 5
# Below roughly this many characters, a text's deviation from its language's mean is mostly sampling noise, not style.
_STABLE_TEXT_LENGTH = 500
_NGRAM_COUNTS_SCHEMA = "lang string, unseen boolean, gram binary, n long"
_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, characters long, rejected boolean"


@dataclass(frozen=True)
class LanguageModels:
    """Per-language n-gram models and their calibration: mean cross-entropy and rejection tolerance, in bits."""

    order: int
    models: Mapping[str, KneserNey]
    calibration: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    def guess(self, texts: list[str]) -> pa.StructArray:
        ngrams, indices, spans = _distinct_ngrams(texts, self.order)
        lengths = spans[:, 1] - spans[:, 0]
        is_scorable = (lengths > 0) & bool(self.models)
        char_counts = np.maximum(lengths, 1)
        bits = [
            np.add.reduceat(model.bits(ngrams).take(indices), spans.ravel())[::2]
            for model in self.models.values()
        ]
        entropies = np.array(bits or [lengths]) / char_counts
        best_langs = np.array(list(self.models) or [UNDETERMINED])[
            entropies.argmin(axis=0)
        ]
        min_entropy = entropies.min(axis=0)

        mean, tolerance = np.array(
            [self.calibration.get(lang, (np.inf, 0.0)) for lang in best_langs]
        ).T
        threshold = mean + tolerance * np.sqrt(1 + _STABLE_TEXT_LENGTH / char_counts)
        # Treat "unknown language" as an extra class whose cross-entropy equals the rejection threshold. Characters
        # are not independent, so scale the log odds by the square root of the text length.
        log_odds = (min_entropy - np.vstack([entropies, threshold])) * np.sqrt(
            char_counts
        )
        score = np.exp2(-np.logaddexp2.reduce(log_odds, axis=0))
        columns = {
            "lang_pred": pa.array(
                np.where(is_scorable, best_langs, UNDETERMINED).tolist(), pa.string()
            ),
            "score": pa.array(np.where(is_scorable, score, 0.0)),
            "cross_entropy": pa.array(min_entropy, mask=~is_scorable),
            "characters": pa.array(lengths),
            "rejected": pa.array(~is_scorable | (min_entropy > threshold)),
        }
        return pa.record_batch(columns).to_struct_array()


def fit_language_models(
    labelled_docs: DataFrame,
    order: int = 4,
    max_docs_per_language: int = 2_000,
    max_ngrams: int = 1_000_000,
    false_rejection_rate: float = 0.01,
) -> LanguageModels:
    """Fit one model per language on the rows that have both ``text`` and ``lang``. Duplicate texts count once.

    Each language is fitted on at most ``max_docs_per_language`` whole texts, sampled by hash. Its model keeps the most
    frequent n-grams up to an equal share of ``max_ngrams``, which bounds the data collected and broadcast.

    The rejection threshold is calibrated on a 20% holdout, scored by models trained without it. It is derived from
    Cantelli's inequality, so at most ``false_rejection_rate`` of such texts exceed it, regardless of their
    distribution. A language with few texts gets a looser threshold.
    """
    docs = labelled_docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), text_bytes().alias("text")
    )
    doc_counts = stored(docs.groupBy("lang").count())
    if (num_langs := doc_counts.count()) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {num_langs} values; at most {MAX_LANGUAGES} can be learnt"
        )
    sample = stored(_sample_per_language(docs, doc_counts, max_docs_per_language))
    batch_counts = map_batches(
        sample, partial(_count_ngrams, order=order), _NGRAM_COUNTS_SCHEMA
    )
    totals = batch_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), expr("sum(if(unseen, 0, n)) AS n_seen")
    )
    counts = top_k_per_group(
        totals, [desc("n"), "gram"], max_ngrams // max(num_langs, 1), by=["lang"]
    ).toArrow()
    calibration_models = LanguageModels(
        order, _estimate_models(counts, "n_seen", order)
    )
    calibration = _calibrate(
        sample.filter("unseen"), calibration_models, false_rejection_rate
    )
    release(doc_counts, sample)
    return LanguageModels(order, _estimate_models(counts, "n", order), calibration)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred`` (the language with the lowest per-character ``cross_entropy``), ``score`` and ``rejected``.

    Only the text is used. It is lowercased, and each run of non-letters is collapsed to one space. A text is rejected
    if its cross-entropy exceeds the calibrated threshold of the best language. The score, from 0 to 1, is the
    confidence in that language relative to the other languages and an unknown class. Ties are broken by language name.

    A null text or one without letters is ``und`` and rejected with score 0, as is every text if there are no models.
    """
    predictions = stash_columns(
        docs, guess=_predict_language(docs.sparkSession, models, text_bytes())
    )
    output_columns = ("lang_pred", "score", "cross_entropy", "rejected")
    return restore_columns(
        predictions, docs, **{name: col("guess")[name] for name in output_columns}
    )


def _predict_language(
    spark: SparkSession, models: LanguageModels, text: Column
) -> Column:
    bc_models = spark.sparkContext.broadcast(models)

    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                bc_models.value.guess(chunk)
                for chunk in arrays.decode_in_chunks(texts, _CHARS_PER_CHUNK)
            ]
        )

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    return make_arrow_udf(spark, predict, _PREDICTION_SCHEMA).asNondeterministic()(text)


def _sample_per_language(
    docs: DataFrame, doc_counts: DataFrame, limit: int
) -> DataFrame:
    """Downsample each language to about ``limit`` rows before shuffling any text, then cap each stratum in parallel."""
    hashed = docs.join(broadcast(doc_counts), "lang").withColumn(
        "lot", shiftrightunsigned(xxhash64("text"), 11)
    )
    strata = min(_NUM_STRATA, limit)
    sampled = hashed.filter(col("lot") / 2**53 * col("count") < limit).withColumn(
        "stratum", col("lot") % strata
    )
    capped = top_k_per_group(
        sampled.distinct(), ["lot"], limit // strata, ["lang", "stratum"]
    )
    return capped.select(
        "lang", "text", (col("lot") % _CALIBRATION_MODULUS == 0).alias("unseen")
    )


def _count_ngrams(batches: Batches, order: int) -> Batches:
    for batch in batches:
        for lang, is_holdout in set(
            zip(batch["lang"].to_pylist(), batch["unseen"].to_pylist())
        ):
            texts = batch["text"].filter(
                pc.and_(
                    pc.equal(batch["lang"], lang), pc.equal(batch["unseen"], is_holdout)
                )
            )
            for chunk in arrays.decode_in_chunks(texts, _CHARS_PER_CHUNK):
                ngrams, indices, spans = _distinct_ngrams(chunk, order)
                counts = np.bincount(
                    np.concatenate([indices[start:end] for start, end in spans])
                )
                if len(nonzero := np.flatnonzero(counts)):
                    group = {
                        "lang": [lang] * len(nonzero),
                        "unseen": [is_holdout] * len(nonzero),
                    }
                    yield pa.record_batch(
                        {
                            **group,
                            "gram": list(map(bytes, ngrams[nonzero])),
                            "n": counts[nonzero],
                        }
                    )


def _estimate_models(
    counts: pa.Table, count_column: str, order: int
) -> dict[str, KneserNey]:
    counts = counts.filter(pc.greater(counts[count_column], 0))
    models = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        ngrams = np.frombuffer(
            b"".join(lang_counts["gram"].to_pylist()), np.uint32
        ).reshape(-1, order)
        models[lang] = KneserNey.from_counts(
            ngrams, lang_counts[count_column].to_numpy()
        )
    return models


def _calibrate(
    holdout: DataFrame, models: LanguageModels, false_rejection_rate: float
) -> dict[str, tuple[float, float]]:
    predictions = holdout.select(
        "lang",
        _predict_language(holdout.sparkSession, models, col("text")).alias("guess"),
    )
    correct = predictions.filter("lang = guess.lang_pred").select(
        "lang", "guess.cross_entropy", "guess.characters"
    )
    rows = sorted(correct.dropna().collect())
    num_stddevs = np.sqrt(1 / false_rejection_rate - 1)
    calibration = {}
    for lang in {row.lang for row in rows}:
        entropy, char_counts = np.array([row[1:] for row in rows if row.lang == lang]).T
        residuals = (entropy - entropy.mean()) / np.sqrt(
            1 + _STABLE_TEXT_LENGTH / char_counts
        )
        # Add a pseudo-residual of one bit so a small, low-variance sample does not produce too tight a threshold.
        calibration[lang] = entropy.mean(), num_stddevs * np.sqrt(
            (residuals @ residuals + 1) / len(residuals)
        )
    return calibration


def _distinct_ngrams(
    texts: list[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated texts' distinct n-grams, the n-gram index at each position, and each text's span."""
    padding = np.full(order, _SPACE, np.uint32)
    normalized = [_normalize_text(text) for text in texts]
    joined = np.concatenate(
        [padding, *(part for chars in normalized for part in (chars, padding))]
    )
    lengths = np.array([len(chars) for chars in normalized])
    ends = np.cumsum(lengths + order) - order + 1
    encoded = pa.array(arrays.window_hashes(joined, order)).dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.intp)
    offsets = np.empty(len(encoded.dictionary), np.intp)
    offsets[indices] = np.arange(len(indices))
    return (
        joined[offsets[:, None] + np.arange(order)],
        indices,
        np.column_stack([ends - lengths, ends]),
    )


def _normalize_text(text: str) -> np.ndarray:
    """Return the code points of the lowercased words, with one space after each word."""
    code_points = arrays.code_points(f" {text} ")
    kinds = arrays.get_char_kinds(code_points)
    if kinds.min() >= arrays.MARK:
        return code_points[:0]
    in_word = kinds <= arrays.MARK
    normalized = np.maximum(arrays.to_lowercase(code_points) * in_word, _SPACE)
    return normalized[1:][in_word[1:] | in_word[:-1]]
