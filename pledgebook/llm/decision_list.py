"""Learn a decision list by sequential covering, growing and pruning rules as in Cohen's IREP*."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

FeatureTable = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features):
        """Evaluate the condition on a mapping of NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def learn_rules(
    features: FeatureTable,
    is_target: np.ndarray,
    min_precision: float = 0.75,
    max_attempts: int = 3,
) -> list[Rule]:
    """Learn rules for the target class, fitting each on the rows not covered by earlier rules.

    Each rule is grown on two thirds of those rows and pruned on the rest. It is accepted if its
    smoothed precision reaches 0.5 on the pruning set and ``min_precision`` on all remaining rows.
    Learning stops when no target rows remain, or after ``max_attempts`` consecutive rejections.
    """
    rng = np.random.default_rng(0)
    rules = []
    remaining = np.arange(len(is_target))
    rejections = 0
    while is_target[remaining].any() and rejections < max_attempts:
        shuffled = rng.permutation(remaining)
        by_class = shuffled[np.argsort(~is_target[shuffled], kind="stable")]
        prune_rows = by_class[2::3]
        grow_rows = np.delete(by_class, np.s_[2::3])
        rule = _prune_rule(
            _grow_rule(features, is_target, grow_rows), features, is_target, prune_rows
        )

        covered = _filter_covered_rows(rule, features, remaining)
        prune_covered = _filter_covered_rows(rule, features, prune_rows)
        passes_validation = _smoothed_precision(is_target[prune_covered]) >= 0.5
        if (
            rule
            and passes_validation
            and _smoothed_precision(is_target[covered]) >= min_precision
        ):
            rules.append(rule)
            remaining = np.setdiff1d(remaining, covered)
            rejections = 0
        else:
            rejections += 1
    return rules


def _filter_covered_rows(
    rule: Sequence[Condition], features: FeatureTable, rows: np.ndarray
) -> np.ndarray:
    for condition in rule:
        rows = rows[condition.holds(features)[rows]]
    return rows


def _smoothed_precision(is_target: np.ndarray) -> float:
    return (is_target.sum() + 1) / (len(is_target) + 2)


def _grow_rule(features: FeatureTable, is_target: np.ndarray, rows: np.ndarray) -> Rule:
    """Greedily add conditions until only target rows are covered or no split has positive gain."""
    rule: Rule = ()
    while not is_target[rows].all():
        gain, _, condition = max(
            _find_best_split(name, above, values[rows], is_target[rows])
            for name, values in features.items()
            for above in (False, True)
        )
        if gain <= 0:
            break
        rule += (condition,)
        rows = _filter_covered_rows([condition], features, rows)
    return rule


def _find_best_split(
    name: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the best split's FOIL information gain, margin (a tie-breaker) and condition."""
    order = np.argsort(-values if above else values)
    values = values[order]
    true_positives = np.cumsum(is_target[order])
    splits = np.flatnonzero(
        ~np.isclose(values[:-1], values[1:]) & (true_positives[:-1] > 0)
    )
    if not len(splits):
        return 0.0, 0.0, Condition(name, above, 0.0)
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / is_target.mean()
    )
    last_covered, first_uncovered = values[splits[gains.argmax()] :][:2]
    margin = abs(last_covered - first_uncovered) / values.std()
    return (
        gains.max(),
        margin,
        Condition(name, above, float(last_covered + first_uncovered) / 2),
    )


def _prune_rule(
    rule: Rule, features: FeatureTable, is_target: np.ndarray, rows: np.ndarray
) -> Rule:
    """Return the rule prefix with the best held-out precision, preferring the longest on ties."""
    prefixes = [rule[:length] for length in range(len(rule), 0, -1)]
    return max(
        prefixes,
        key=lambda r: _smoothed_precision(
            is_target[_filter_covered_rows(r, features, rows)]
        ),
        default=(),
    )
