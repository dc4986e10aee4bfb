"""Decision lists: ordered conjunctions of thresholds, learned by sequential covering.

The learner is IREP* (Cohen, "Fast effective rule induction", ICML 1995). A rule is grown by FOIL
gain on two thirds of the examples and pruned on the rest. The examples that it covers are
removed, and the next rule is learned from those that remain.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

Statistics = dict[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A feature test: `statistic > threshold` if `above`, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Statistics) -> np.ndarray:
        return (features[self.statistic] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class DecisionList:
    """Rules expressed as SQL predicates over feature columns, evaluated in order."""

    rules: tuple[str, ...]

    def first_match(self) -> Column:
        """Build a CASE expression that returns the first rule a row matches, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(expr(rule), rule)
        return case_expr


def learn_decision_list(
    features: Statistics,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that cover the examples with positive `labels`. The input must be shuffled.

    Learning stops at the first rule that covers fewer than `min_support` of the remaining
    positives or has precision below `min_precision`. Empty input produces no rules.
    """
    rules = []
    remaining = np.ones(len(labels), bool)
    holdout_mask = np.arange(len(labels)) % 3 == 2
    while unpruned_rule := _grow_rule(features, labels, remaining & ~holdout_mask):
        rule = _prune_rule(unpruned_rule, features, labels, remaining & holdout_mask)
        covered = remaining & _coverage_mask(rule, features)
        if (
            labels[covered].sum() < min_support
            or labels[covered].mean() < min_precision
        ):
            break
        rules.append(" AND ".join(map(str, rule)))
        remaining &= ~covered
    return DecisionList(tuple(rules))


def _coverage_mask(rule: Sequence[Condition], features: Statistics) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(features) for condition in rule])


def _grow_rule(
    features: Statistics, labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    rule = []
    while 0 < labels[covered].sum() < covered.sum():
        candidates = (
            _find_best_split(name, above, values[covered], labels[covered])
            for name, values in features.items()
            for above in (True, False)
        )
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule.append(condition)
        covered = covered & condition.holds(features)
    return rule


def _find_best_split(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the highest FOIL gain for one feature and the condition that achieves it."""
    uniques, inverse = np.unique(values, return_inverse=True)
    if len(uniques) < 2:
        return 0.0, None
    n_covered = np.cumsum(np.bincount(inverse))[:-1]
    n_positive = np.cumsum(np.bincount(inverse, labels))[:-1]
    if above:
        n_covered = len(values) - n_covered
        n_positive = labels.sum() - n_positive
    gains = n_positive * np.log2(np.maximum(n_positive, 1) / n_covered / labels.mean())
    best = gains.argmax()
    return gains[best], Condition(
        name, above, _round_between(uniques[best], uniques[best + 1])
    )


def _round_between(low: float, high: float) -> float:
    """Return a value near the midpoint with the fewest significant digits, for readable rules."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (x for x in candidates if abs(x - midpoint) < (high - low) / 4), float(low)
    )


def _prune_rule(
    rule: list[Condition],
    features: Statistics,
    labels: np.ndarray,
    holdout_mask: np.ndarray,
) -> list[Condition]:
    """Return the prefix of `rule` with the best smoothed holdout precision; shortest on ties."""

    def smoothed_precision(prefix: list[Condition]) -> float:
        covered_labels = labels[holdout_mask & _coverage_mask(prefix, features)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=smoothed_precision
    )
