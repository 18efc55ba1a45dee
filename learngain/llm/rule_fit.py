"""Fit a sparse rule ensemble to a bounded sample (RuleFit; Friedman and Popescu, Annals of Applied Statistics 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold conditions.
L1-regularised (lasso) logistic regression then selects a sparse subset of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.3
_MIN_ROWS_PER_LEAF = 3
_RULES_ADDED_PER_STEP = 8
_MAX_NEWTON_STEPS = 200
_SWEEPS_PER_STEP = 30

Sample = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A split condition: ``statistic > threshold`` if ``above`` is true, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def fit_rules(
    sample: Sample, labels: np.ndarray, n_trees: int, max_depth: int, penalty: float
) -> dict[Rule, float]:
    """Fit the ensemble and return each selected rule's log-odds coefficient. The empty rule is the intercept."""
    n_positive = int(labels.sum())
    prior = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    if n_positive in (0, len(labels)):
        return {(): prior}
    # Deduplicate rules that match the same rows, preferring the fewest conditions and then the largest margin.
    rules_by_mask: dict[bytes, Rule] = {}
    candidate_rules = _generate_tree_rules(sample, labels, prior, n_trees, max_depth)
    for rule in sorted(
        candidate_rules,
        key=lambda rule: (len(rule), -_compute_rule_margin(rule, sample)),
    ):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, sample, len(labels))).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    design = np.array(
        [_evaluate_rule(rule, sample, len(labels)) for rule in rules], np.float32
    )
    weights = fit_lasso_logistic(
        design, labels, np.array([penalty if rule else 0.0 for rule in rules])
    )
    return {
        rule: float(weight)
        for rule, weight in zip(rules, weights, strict=True)
        if weight or not rule
    }


def _evaluate_rule(rule: Rule, sample: Sample, n_rows: int) -> np.ndarray:
    condition_masks = [
        (sample[statistic] > threshold) == above for statistic, above, threshold in rule
    ]
    return np.logical_and.reduce([np.ones(n_rows, bool), *condition_masks])


def _compute_rule_margin(rule: Rule, sample: Sample) -> float:
    """Return the minimum distance from any row to the rule's decision boundary, in standard deviations."""
    slacks = [
        (sample[name] - threshold) / sample[name].std() * (1 if above else -1)
        for name, above, threshold in rule
    ]
    return np.abs(np.min(slacks, axis=0)).min() if rule else np.inf


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_tree_rules(
    sample: Sample, labels: np.ndarray, prior: float, n_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Fit gradient-boosted trees, each on a random half of the rows and features, and yield the path to every node."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        feature_subset = {
            name: sample[name]
            for name in rng.permutation(list(sample))[: len(sample) // 2 + 1].tolist()
        }
        nodes = [
            ((), rng.permutation(len(labels))[: len(labels) // 2 + _MIN_ROWS_PER_LEAF])
        ]
        while nodes:
            rule, rows = nodes.pop()
            yield rule
            if len(rule) < max_depth and (
                split := _find_best_split(feature_subset, residuals, rows)
            ):
                above = sample[split[0]][rows] > split[1]
                nodes += [
                    ((*rule, Condition(split[0], side, split[1])), rows[above == side])
                    for side in (False, True)
                ]
            else:
                leaf_value = residuals[rows].sum() / (hessians[rows].sum() + 1)
                log_odds[_evaluate_rule(rule, sample, len(labels))] += (
                    _LEARNING_RATE * leaf_value
                )


def _find_best_split(
    sample: Sample, residuals: np.ndarray, rows: np.ndarray
) -> tuple[str, float] | None:
    """Return the feature and midpoint threshold that most reduce the residual variance, or None if no split does."""
    best_split, best_gain = None, 1e-9
    centred = residuals[rows] - residuals[rows].mean()
    n_below = np.arange(1, len(rows))
    meets_min_leaf = np.minimum(n_below, n_below[::-1]) >= _MIN_ROWS_PER_LEAF
    for name, column in sample.items() if meets_min_leaf.any() else ():
        order = np.argsort(column[rows], kind="stable")
        values = column[rows][order]
        gains = np.cumsum(centred[order])[:-1] ** 2 * (1 / n_below + 1 / n_below[::-1])
        gains *= meets_min_leaf & (values[1:] > values[:-1])
        if gains[index := gains.argmax()] > best_gain:
            best_split = (name, float(values[index] + values[index + 1]) / 2)
            best_gain = gains[index]
    return best_split


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise the summed log loss plus ``penalties @ abs(weights)``. ``design`` has one row per rule.

    Each proximal Newton step updates an active set: the rules with non-zero weights or the largest KKT violations.
    """

    def objective(weights: np.ndarray) -> float:
        log_odds = weights[weights != 0] @ design[weights != 0]
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + penalties @ np.abs(weights)

    weights = np.zeros(len(design))
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _sigmoid(weights[weights != 0] @ design[weights != 0])
        gradient = design @ (probs - labels).astype(design.dtype)
        violations = np.where(
            weights != 0,
            np.abs(gradient + penalties * np.sign(weights)),
            np.abs(gradient) - penalties,
        )
        if violations.max() <= 0.01 * max(penalties.max(), 1):
            break
        active = np.union1d(
            np.flatnonzero(weights),
            np.argsort(-violations, kind="stable")[:_RULES_ADDED_PER_STEP],
        )
        hessian = (design[active] * (probs * (1 - probs) + 1e-9)) @ design[active].T
        step = np.zeros_like(weights)
        step[active] = _coordinate_descent(
            hessian, gradient[active], weights[active], penalties[active]
        )
        current_objective = objective(weights)
        while objective(weights + step) > current_objective:
            step /= 2
        weights += step
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the step from ``initial_weights`` that minimises a quadratic loss approximation plus the L1 penalty."""
    weights = initial_weights.copy()
    current_gradient = gradient.astype(float)
    for index in np.tile(np.arange(len(initial_weights)), _SWEEPS_PER_STEP):
        linear_term = hessian[index, index] * weights[index] - current_gradient[index]
        new_weight = (
            np.sign(linear_term)
            * max(abs(linear_term) - penalties[index], 0)
            / hessian[index, index]
        )
        current_gradient += hessian[index] * (new_weight - weights[index])
        weights[index] = new_weight
    return weights - initial_weights
