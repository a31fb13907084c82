"""Decision lists of threshold rules, learned by sequential covering as in RIPPER (Cohen, 1995)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Statistics = Mapping[str, np.ndarray]

_NEAR_BEST_GAIN_RATIO = 0.85


class Condition(NamedTuple):
    """A predicate of the form ``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a mapping of names to NumPy arrays or Spark columns."""
        values = statistics[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, statistics):
        """Evaluate the rule on a mapping of names to NumPy arrays or Spark columns."""
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    if not rules:
        return lit(None).cast("string")
    case_expr = when(rules[0].covers(statistics), str(rules[0]))
    for rule in rules[1:]:
        case_expr = case_expr.when(rule.covers(statistics), str(rule))
    return case_expr


def learn_rules(
    statistics: Statistics,
    target: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> list[Rule]:
    """Learn rules that cover the positive examples in ``target``, strongest first.

    Each rule is grown on two thirds of the examples not yet covered and pruned on the remaining
    third. Learning stops at the first rule that falls below ``min_precision`` or ``min_support``.
    """
    rules: list[Rule] = []
    while target.any():
        holdout = np.zeros(len(target), bool)
        holdout[np.flatnonzero(target)[2::3]] = holdout[
            np.flatnonzero(~target)[2::3]
        ] = True
        conditions = _grow_rule(_rows(statistics, ~holdout), target[~holdout])
        if not conditions:
            break
        rule = _prune_rule(
            conditions, _rows(statistics, holdout), target[holdout], min_precision
        )
        covered = rule.covers(statistics)
        if (
            target[covered].sum() < min_support
            or target[covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        statistics = _rows(statistics, ~covered)
        target = target[~covered]
    return rules


def _rows(statistics: Statistics, mask: np.ndarray) -> Statistics:
    return {name: values[mask] for name, values in statistics.items()}


def _grow_rule(statistics: Statistics, target: np.ndarray) -> list[Condition]:
    """Greedily add conditions until only positive examples are covered or no split has any gain.

    Among splits with near-best gain, prefer the widest margin, which is most likely to generalize.
    """
    conditions = []
    while not target.all():
        splits = [
            _find_best_threshold(name, above, values, target)
            for name, values in statistics.items()
            for above in (True, False)
            if values.min() < values.max()
        ]
        best_gain = max((gain for gain, _, _ in splits), default=0)
        if best_gain <= 0:
            break
        _, condition = max(
            split[1:]
            for split in splits
            if split[0] >= _NEAR_BEST_GAIN_RATIO * best_gain
        )
        conditions.append(condition)
        covered = condition.holds(statistics)
        statistics, target = _rows(statistics, covered), target[covered]
    return conditions


def _find_best_threshold(
    name: str, above: bool, values: np.ndarray, target: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the FOIL gain, relative margin and condition of the best split in one direction."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    num_covered = np.cumsum(np.bincount(inverse))[:-1]
    true_positives = np.cumsum(np.bincount(inverse, target))[:-1]
    if above:
        num_covered = len(target) - num_covered
        true_positives = target.sum() - true_positives
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / num_covered / target.mean()
    )
    best_idx = int(gains.argmax())
    low, high = unique_values[best_idx : best_idx + 2].tolist()
    margin = (high - low) / (unique_values[-1] - unique_values[0])
    return (
        float(gains[best_idx]),
        float(margin),
        Condition(name, above, _round_between(low, high)),
    )


def _round_between(low: float, high: float) -> float:
    """Return a threshold near the midpoint, rounded to as few significant digits as possible."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    threshold = next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )
    return threshold if threshold < high else low


def _prune_rule(
    conditions: Sequence[Condition],
    statistics: Statistics,
    target: np.ndarray,
    min_precision: float,
) -> Rule:
    """Drop trailing conditions if the newly covered holdout examples meet ``min_precision``."""

    def score_rule(rule: Rule) -> float:
        covered_labels = target[rule.covers(statistics)]
        return covered_labels.sum() - min_precision * len(covered_labels)

    return max(
        (Rule(tuple(conditions[:n])) for n in range(1, len(conditions) + 1)),
        key=score_rule,
    )
