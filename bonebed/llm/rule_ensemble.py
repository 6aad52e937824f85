"""Sparse rule ensemble (Friedman and Popescu 2008): boosted tree paths weighted by L1 logistic regression."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEARNING_RATE = 0.3
_FEATURES_PER_SPLIT = 0.6
_LASSO_ITERATIONS = 600


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a mapping of feature arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Logistic model whose log odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a single Spark expression over a struct of features."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    trees: int,
    depth: int,
    penalty: float,
) -> RuleEnsemble:
    """Fit a rule ensemble to labels in [0, 1]. Falls back to the smoothed label mean if no split is informative."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    rules_by_mask = {}
    for rule in sorted(
        set(_generate_candidate_rules(features, labels, prior, trees, depth)),
        key=lambda rule: (len(rule), rule),
    ):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    if not rules:
        return RuleEnsemble(prior, {})
    design = np.array([_evaluate_rule(rule, features) for rule in rules], np.float32).T
    intercept, weights = _fit_logistic_lasso(
        design, labels.astype(np.float32), prior, penalty
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    trees: int,
    depth: int,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield the decision path to each non-root node as a rule."""
    rng = np.random.default_rng(0)
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    min_leaf_size = max(1, int(np.sqrt(len(labels)) / 4))
    log_odds = np.full(len(labels), prior)
    for _ in range(trees):
        probabilities = _sigmoid(log_odds)
        residuals = labels - probabilities
        stack = [((), np.ones(len(labels), bool))]
        while stack:
            path, node_mask = stack.pop()
            candidates = [
                name
                for name in features
                if len(path) < depth and rng.random() < _FEATURES_PER_SPLIT
            ]
            rows = {
                name: sort_indices[name][node_mask[sort_indices[name]]]
                for name in candidates
            }
            splits = [
                (
                    *_find_best_split(
                        features[n][rows[n]], residuals[rows[n]], min_leaf_size
                    ),
                    n,
                )
                for n in candidates
            ]
            gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
            if gain > 1e-9:
                for condition in (
                    Condition(name, False, threshold),
                    Condition(name, True, threshold),
                ):
                    stack.append(
                        ((*path, condition), node_mask & condition.holds(features))
                    )
                    yield tuple(sorted((*path, condition)))
            else:
                hessian = (probabilities * (1 - probabilities))[node_mask].sum() + 1
                log_odds[node_mask] += (
                    _LEARNING_RATE * residuals[node_mask].sum() / hessian
                )


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, min_leaf_size: int
) -> tuple[float, float]:
    """Return (gain, threshold) for the split that most reduces squared error. Rows must be sorted by value."""
    left_sizes = np.flatnonzero(values[1:] > values[:-1]) + 1
    left_sizes = left_sizes[
        (left_sizes >= min_leaf_size) & (left_sizes <= len(values) - min_leaf_size)
    ]
    if len(left_sizes) == 0:
        return 0.0, 0.0
    left_sums = np.cumsum(residuals - residuals.mean())[left_sizes - 1]
    gains = left_sums**2 * len(values) / (left_sizes * (len(values) - left_sizes))
    split_index = left_sizes[gains.argmax()]
    return float(gains.max()), float(values[split_index - 1] + values[split_index]) / 2


def _fit_logistic_lasso(
    design: np.ndarray, labels: np.ndarray, prior: float, penalty: float
) -> tuple[float, np.ndarray]:
    """Minimize mean log loss plus an L1 ``penalty`` on the weights, using accelerated proximal gradient descent."""
    means = design.mean(axis=0)
    design = np.column_stack([np.ones(len(labels), np.float32), design - means])
    step_size = 4 * len(labels) / float(np.linalg.eigvalsh(design.T @ design)[-1])
    shrinkage = np.append(0, np.full(len(means), step_size * penalty)).astype(
        np.float32
    )
    weights = lookahead = np.append(prior, np.zeros(len(means))).astype(np.float32)
    for iteration in range(_LASSO_ITERATIONS):
        updated = lookahead - step_size * (
            (_sigmoid(design @ lookahead) - labels) @ design
        ) / len(labels)
        thresholded = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        weights, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - weights
        )
    return float(weights[0] - means @ weights[1:]), weights[1:]
