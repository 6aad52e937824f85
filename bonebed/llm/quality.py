"""Document quality scoring using a small, interpretable rule ensemble over text statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from bonebed.llm.frames import restore_columns, stash_columns, stored
from bonebed.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from bonebed.llm.text_statistics import TextStatistics, text_statistics
from bonebed.sources.scratch import release


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = 20_000,
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit a binary classifier on ``labels`` (doc_id, quality of 0 or 1). Printing the result lists its rules.

    Training uses at most ``max_labelled_rows`` labelled documents, sampled by id hash. This bounds the labels that are
    broadcast and the statistics that are collected; no text is shuffled. Labels with a null id or quality, or without
    a matching document, are ignored. Multiple labels for one id are averaged, and duplicate documents count once. If
    there are no labelled documents, every score is 0.5.
    """
    mean_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = stored(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled_rows)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    with_stats = examples.select(
        "doc_id", "label", text_statistics(docs.sparkSession).alias("statistics")
    )
    training_df = with_stats.select("doc_id", "label", "statistics.*").distinct()
    sample = (
        training_df.orderBy(xxhash64(*training_df.columns), "doc_id")
        .limit(max_labelled_rows)
        .toArrow()
    )
    release(sampled_labels)
    features = {name: sample[name].to_numpy() for name in TextStatistics._fields}
    return fit_rule_ensemble(
        features, sample["label"].to_numpy(), num_trees, max_depth, penalty
    )


def score_quality(docs: DataFrame, rules: RuleEnsemble) -> DataFrame:
    """Add each text's ``statistics`` and ``score``, the predicted probability that its quality is 1.

    Only the text is used, and the rules are evaluated as a column expression. A null or empty text has all-zero
    statistics and is scored like any other.
    """
    with_stats = stash_columns(docs, statistics=text_statistics(docs.sparkSession))
    return restore_columns(
        with_stats, docs, "statistics", score=rules.probability(col("statistics"))
    )
