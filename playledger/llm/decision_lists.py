"""Decision lists learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994).

Each rule is grown on two thirds of the rows not covered by earlier rules, one threshold at a time by FOIL gain,
and pruned on the remaining third. The final list compiles to a single ``CASE`` expression.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """A predicate that tests ``feature > value`` if ``above`` is true, and ``feature <= value`` otherwise."""

    feature: str
    above: bool
    value: float

    def holds(self, features: Features) -> np.ndarray:
        """Return a boolean mask of the rows that satisfy the predicate."""
        return (features[self.feature] > self.value) == self.above

    def sql(self) -> str:
        """Return the predicate as a Spark SQL expression."""
        return f"`{self.feature}` {'>' if self.above else '<='} {self.value!r}D"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. Rows that satisfy all thresholds of any rule get the opposite of ``default``."""

    rules: tuple[Rule, ...]
    default: bool

    def _case(self, outcomes: list, otherwise: object) -> str:
        conditions = (
            " AND ".join(threshold.sql() for threshold in rule) for rule in self.rules
        )
        branches = "".join(
            f"WHEN {condition} THEN {outcome} "
            for condition, outcome in zip(conditions, outcomes)
        )
        return f"CASE {branches}ELSE {otherwise} END" if branches else str(otherwise)

    def sql(self) -> str:
        """Return the prediction as Spark SQL over the feature columns, suitable for inspection or storage."""
        return self._case([not self.default] * len(self.rules), self.default)

    def verdict(self) -> Column:
        """Return the predicted label as a column."""
        return expr(self.sql())

    def deciding_rule(self) -> Column:
        """Return the one-based index of the first matching rule, or null if the default applies."""
        return expr(
            self._case(list(range(1, len(self.rules) + 1)), "CAST(NULL AS INT)")
        )


def _find_best_threshold(
    features: Features, positives: np.ndarray, mask: np.ndarray
) -> Threshold | None:
    """Find the threshold with the highest FOIL gain on the selected rows, midway between two adjacent values."""
    best, best_gain = None, 1e-9
    total = mask.sum()
    total_pos = (mask & positives).sum()
    for name, column in features.items():
        order = np.argsort(column[mask], kind="stable")
        values = column[mask][order]
        splits = np.flatnonzero(values[1:] > values[:-1])
        if not len(splits):
            continue
        n_below = splits + 1
        pos_below = np.cumsum(positives[mask][order])[splits]
        for above, size, n_pos in (
            (True, total - n_below, total_pos - pos_below),
            (False, n_below, pos_below),
        ):
            gains = n_pos * (
                np.log2(np.maximum(n_pos, 1) / size) - np.log2(total_pos / total)
            )
            if gains.max() > best_gain:
                lower, upper = values[splits[gains.argmax()] :][:2]
                midpoint = min((lower + upper) / 2, np.nextafter(upper, lower))
                best = Threshold(name, above, float(midpoint))
                best_gain = gains.max()
    return best


def _coverage_mask(rule: Rule, features: Features, mask: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [mask, *(threshold.holds(features) for threshold in rule)]
    )


def _grow_rule(features: Features, positives: np.ndarray, mask: np.ndarray) -> Rule:
    """Add thresholds until the rule covers only positive rows or no threshold has a positive gain."""
    rule: Rule = ()
    while (mask & ~positives).any() and (
        threshold := _find_best_threshold(features, positives, mask)
    ):
        rule += (threshold,)
        mask = mask & threshold.holds(features)
    return rule


def _rule_margin(
    rule: Rule, features: Features, positives: np.ndarray, mask: np.ndarray
) -> int:
    """Return the rule's true positives minus its false positives on the selected rows."""
    covered = _coverage_mask(rule, features, mask)
    return int((covered & positives).sum() - (covered & ~positives).sum())


def _prune_rule(
    rule: Rule,
    features: Features,
    positives: np.ndarray,
    holdout: np.ndarray,
    train: np.ndarray,
) -> Rule:
    """Return the rule prefix with the best holdout margin, breaking ties by training margin, then shortest length."""
    prefixes = [rule[:size] for size in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda p: [
            _rule_margin(p, features, positives, mask) for mask in (holdout, train)
        ],
    )


def learn_decision_list(
    features: Features, labels: np.ndarray, min_margin: int = 2
) -> DecisionList:
    """Learn rules for the minority class from randomly ordered rows. With no rows, the list always predicts true.

    Training stops at the first rule whose margin (true positives minus false positives) is negative on its
    holdout rows or below ``min_margin`` on all uncovered rows.
    """
    default = bool(2 * labels.sum() >= len(labels))
    positives, uncovered = labels != default, np.ones(len(labels), bool)
    rules = []
    while (uncovered & positives).any():
        holdout = np.zeros(len(labels), bool)
        for class_mask in (positives, ~positives):
            holdout[np.flatnonzero(uncovered & class_mask)[2::3]] = True
        if not (rule := _grow_rule(features, positives, uncovered & ~holdout)):
            break
        rule = _prune_rule(rule, features, positives, holdout, uncovered & ~holdout)
        holdout_margin, total_margin = (
            _rule_margin(rule, features, positives, mask)
            for mask in (holdout, uncovered)
        )
        if holdout_margin < 0 or total_margin < min_margin:
            break
        rules.append(rule)
        uncovered &= ~_coverage_mask(rule, features, uncovered)
    return DecisionList(tuple(rules), default)
