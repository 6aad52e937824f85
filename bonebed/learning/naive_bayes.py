"""Multinomial naive Bayes with the model stored as a table, so neither the vocabulary nor the sets must fit in memory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    element_at,
    lit,
    log,
)

from bonebed.functions.aggregates import sum_or_zero
from bonebed.operators.joins import lookup_join
from bonebed.sources.scratch import materialize

# Log probabilities are scaled by this factor and summed as integers, so the result does not depend on row order.
_LOG_PROB_SCALE = 1_000_000


def classify_sets(
    memberships_df: DataFrame,
    labels_df: DataFrame,
    classes: Sequence[str],
    smoothing: float = 0.1,
) -> DataFrame:
    """Predict a class for every group in ``memberships_df`` (group, member), training on ``labels_df`` (group, label).

    Both inputs should be materialized. Members that appear in no labelled group are ignored, and ties go to the
    class listed first. Groups with the same members get the same prediction.
    """
    class_columns = [f"class_{index}" for index in range(len(classes))]
    count_exprs = [
        count_if(col("label") == label).alias(name)
        for name, label in zip(class_columns, classes)
    ]
    model_df = materialize(
        lookup_join(memberships_df, labels_df, ["group"], "inner")
        .groupBy("member")
        .agg(*count_exprs)
    )
    vocabulary_size, *members_per_class = model_df.agg(
        count("*"), *[sum_or_zero(name) for name in class_columns]
    ).first()
    groups_per_class = labels_df.agg(*count_exprs).first()

    def score_class(class_column: str, member_count: int, group_count: int) -> Column:
        if not group_count:
            return lit(-(2**62))
        likelihood = (col(class_column) + smoothing) / (
            member_count + smoothing * vocabulary_size
        )
        return sum_or_zero((log(likelihood) * _LOG_PROB_SCALE).cast("bigint")) + int(
            math.log(group_count) * _LOG_PROB_SCALE
        )

    scores = array(
        *map(score_class, class_columns, members_per_class, groups_per_class)
    ).alias("scores")
    best_position = array_position("scores", array_max("scores")).cast("int")
    scored_df = (
        lookup_join(memberships_df, model_df, ["member"]).groupBy("group").agg(scores)
    )
    return scored_df.select(
        "group", element_at(lit(list(classes)), best_position).alias("prediction")
    )
