"""Sparse rule ensembles (RuleFit; Friedman and Popescu, 2008), fitted on a sample and run in Spark.

Shallow gradient-boosted trees are used only to generate candidate rules, one per root-to-node path.
A lasso then fits the rule weights and shrinks most to zero. The result is a short, interpretable
list of rules that Spark evaluates as an ordinary column expression.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, exp, lit, when

from keyweave.llm.logistic import fit_lasso, sigmoid

_LEARNING_RATE = 0.3
_MIN_CASES_IN_NODE = 2
# Fraction of rows and features sampled for each tree, to diversify the candidate rules.
_TREE_SAMPLE_FRACTION = 0.6


@dataclass(frozen=True)
class Condition:
    """A split condition: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds[Values: (np.ndarray, Column)](self, values: Values) -> Values:
        """Evaluate the condition on a NumPy array or Spark column of feature values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are an intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def chance(self) -> Column:
        """Return the probability of label 1, computed from columns named after the features."""
        terms = [
            when(
                reduce(and_, (c.holds(col(c.feature)) for c in rule)), weight
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{w:+.2f} if {' and '.join(map(str, rule))}" for rule, w in sorted_rules
        )
        return "\n".join([f"{self.intercept:+.2f} always", *lines])


def fit_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 60,
    max_depth: int = 3,
    penalty: float = 0.5,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels, with up to ``max_depth`` conditions per rule.

    A higher ``penalty`` selects fewer rules. With a single class or no samples, the model has no
    rules and the intercept gives the smoothed base rate.
    """
    candidates = sorted(
        _generate_candidate_rules(features, labels, n_trees, max_depth), key=len
    )
    # Deduplicate rules that split the samples identically, keeping the shortest.
    rules_by_split: dict[bytes, Rule] = {}
    for rule in candidates:
        mask = _evaluate_rule(rule, features)
        rules_by_split.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    rules = list(rules_by_split.values())
    rule_matrix = np.array([_evaluate_rule(rule, features) for rule in rules])
    intercept, weights = fit_lasso(rule_matrix, labels, penalty)
    return RuleEnsemble(
        intercept, {rule: float(w) for rule, w in zip(rules, weights) if w}
    )


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns as a balanced tree to keep the expression depth logarithmic."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _evaluate_rule(rule: Rule, features: Mapping[str, np.ndarray]) -> np.ndarray:
    return reduce(
        and_, (condition.holds(features[condition.feature]) for condition in rule)
    )


def _generate_candidate_rules(
    features: Mapping[str, np.ndarray], labels: np.ndarray, n_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield the path to each non-root node as a rule."""
    rng = np.random.default_rng(0)
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    logits = np.full(len(labels), np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    for _ in range(n_trees):
        probs = sigmoid(logits)
        residuals, hessians = labels - probs, probs * (1 - probs)
        is_sampled = rng.random(len(labels)) < _TREE_SAMPLE_FRACTION
        sampled_features = rng.permutation(list(features))[
            : max(2, round(_TREE_SAMPLE_FRACTION * len(features)))
        ]
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            sample_mask = node_mask & is_sampled
            splits = [
                (
                    *_best_split(
                        features[name],
                        sort_indices[name],
                        sample_mask,
                        residuals,
                        hessians,
                    ),
                    str(name),
                )
                for name in (sampled_features if len(path) < max_depth else [])
            ]
            gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
            if gain <= 0:
                leaf_value = residuals[sample_mask].sum() / (
                    hessians[sample_mask].sum() + 1
                )
                logits[node_mask] += _LEARNING_RATE * leaf_value
                continue
            for above in (False, True):
                condition = Condition(name, above, threshold)
                nodes.append(
                    ((*path, condition), node_mask & condition.holds(features[name]))
                )
                yield (*path, condition)


def _best_split(
    values: np.ndarray,
    sort_indices: np.ndarray,
    sample_mask: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[float, float]:
    """Return the second-order gain and threshold of a feature's best split within the mask."""
    sort_indices = sort_indices[sample_mask[sort_indices]]
    if len(sort_indices) < 2 * _MIN_CASES_IN_NODE:
        return 0.0, 0.0
    values = values[sort_indices]
    cum_resid = residuals[sort_indices].cumsum()
    cum_hess = hessians[sort_indices].cumsum()
    scores = cum_resid**2 / (cum_hess + 1) + (cum_resid[-1] - cum_resid) ** 2 / (
        cum_hess[-1] - cum_hess + 1
    )
    split_indices = np.arange(
        _MIN_CASES_IN_NODE - 1, len(sort_indices) - _MIN_CASES_IN_NODE
    )
    gains = np.where(
        values[split_indices] < values[split_indices + 1],
        scores[split_indices] - scores[-1],
        0.0,
    )
    best_index = split_indices[gains.argmax()]
    return float(gains.max()), float((values[best_index] + values[best_index + 1]) / 2)
