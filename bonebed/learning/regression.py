"""Linear and logistic regression.

Logistic models are trained with MLlib and scored as native column expressions, so inference needs neither feature
vectors nor a model object on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    expr,
    lit,
    regr_intercept,
    regr_slope,
    size,
    when,
)

from bonebed.functions.aggregates import sum_or_zero
from bonebed.operators.measures import count_where
from bonebed.sources.scratch import materialize


def fit_linear_by_group(
    df: DataFrame, x: Column, y: Column, by: Sequence[str]
) -> DataFrame:
    """Return the least-squares slope and intercept for each group, or nulls where x is constant."""
    has_variance = F.min(x) < F.max(x)
    return df.groupBy(*by).agg(
        when(has_variance, regr_slope(y, x)).alias("slope"),
        when(has_variance, regr_intercept(y, x)).alias("intercept"),
    )


def fit_logistic(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    l2_penalty: float = 1.0,
    tolerance: float = 1e-14,
    tags: str | None = None,
    tag_count: int = 0,
) -> Callable[[Sequence[Column]], Column]:
    """Fit a logistic regression and return a function that maps feature columns to the positive-class probability.

    Minimises the summed log loss plus ``l2_penalty / 2`` times the squared coefficients, without feature scaling.
    Rows with a null label are ignored, and the probability is null unless both classes are present. ``tags`` names an
    array column of distinct integers below ``tag_count``. Each tag has a coefficient, and the mean coefficient of a
    row's tags is added to its log-odds.
    """
    feature_array = array(*[feature.cast("double") for feature in features]).alias(
        "numbers"
    )
    group_cols = [
        feature_array,
        label.cast("double").alias("label"),
        *([tags] if tags else []),
    ]
    train_df = materialize(df.filter(label.isNotNull()).groupBy(group_cols).count())
    row_count, positive_count = train_df.agg(
        sum_or_zero("count"), sum_or_zero("count", where=col("label") == 1)
    ).first()
    if positive_count in (0, row_count):
        return lambda values: lit(None).cast("double")

    train_df = train_df.withColumn("features", array_to_vector("numbers"))
    estimator = LogisticRegression(
        weightCol="count",
        regParam=l2_penalty / row_count,
        standardization=False,
        tol=tolerance,
        maxIter=500,
    )
    model = estimator.fit(
        _with_tag_features(train_df, tags, tag_count) if tags else train_df
    )

    coefs = model.coefficients.toArray().tolist()

    def predict_probability(values: Sequence[Column]) -> Column:
        log_odds = sum(
            (value * coef for value, coef in zip(values, coefs)), lit(model.intercept)
        )
        if tags:
            tag_coefs = expr(
                f"array({', '.join(f'{coef!r}D' for coef in coefs[len(features) :])})"
            )
            log_odds = aggregate(
                tags, log_odds, lambda acc, tag: acc + tag_coefs[tag] / size(tags)
            )
        return 1 / (1 + exp(-log_odds))

    return predict_probability


def area_under_roc(df: DataFrame, score_col: str, label: Column) -> float | None:
    """Return the ROC AUC over rows with a score, or None unless both classes are present."""
    scored_df = df.dropna(subset=score_col)
    if not all(count_where(scored_df, label, ~label)):
        return None
    labelled_df = scored_df.select(score_col, label.cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
        labelled_df
    )


def _with_tag_features(df: DataFrame, tags: str, tag_count: int) -> DataFrame:
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(tag) for tag in range(tag_count)], tags, "flags"
    )
    vectorized_df = vectorizer.transform(
        df.withColumn(tags, col(tags).cast("array<string>"))
    )
    normalized_df = Normalizer(p=1.0, inputCol="flags", outputCol="shares").transform(
        vectorized_df
    )
    assembler = VectorAssembler(inputCols=["measures", "shares"], outputCol="features")
    return assembler.transform(normalized_df.withColumnRenamed("features", "measures"))
