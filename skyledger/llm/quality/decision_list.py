"""Decision lists learned by sequential covering, with incremental reduced-error pruning."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_PRUNING_FRACTION = 1 / 3
# A bad random split can cause a rule to be rejected, so stop only after this many consecutive failures.
_MAX_ATTEMPTS = 3

Features = Mapping[str, Column] | pd.DataFrame


@dataclass(frozen=True)
class Threshold:
    """The predicate ``feature > value`` if ``above`` is true, otherwise ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def holds(self, features: Features) -> Column | pd.Series:
        return (
            features[self.feature] > self.value
            if self.above
            else features[self.feature] <= self.value
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.6g}"


@dataclass(frozen=True)
class Rule:
    """A rule that predicts ``verdict`` for rows satisfying all of its thresholds."""

    thresholds: tuple[Threshold, ...]
    verdict: bool

    def covers(self, features: Features) -> Column | pd.Series:
        return reduce(
            and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. The first match determines the prediction, falling back to ``default``."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    @classmethod
    def learn(
        cls,
        features: pd.DataFrame,
        labels: np.ndarray,
        max_rules: int = 16,
        max_thresholds: int = 4,
        seed: int = 0,
    ) -> Self:
        """Learn rules for the minority class. The default is true if the input is empty or the classes are tied.

        Each rule is grown on two thirds of the uncovered rows, pruned to the prefix that scores best
        on the held-out third, and kept if its precision there exceeds 50%.
        """
        default = bool(2 * labels.sum() >= len(labels))
        is_target = labels != default
        rng = np.random.default_rng(seed)
        rules, n_failures = [], 0
        while is_target.any() and len(rules) < max_rules and n_failures < _MAX_ATTEMPTS:
            held_out = rng.random(len(is_target)) < _PRUNING_FRACTION
            candidate = _grow_rule(
                features[~held_out], is_target[~held_out], max_thresholds
            )
            if pruned := _prune_rule(
                candidate, features[held_out], is_target[held_out]
            ):
                rules.append(Rule(pruned, not default))
                uncovered = ~rules[-1].covers(features).to_numpy()
                features = features[uncovered]
                is_target = is_target[uncovered]
                n_failures = 0
            else:
                n_failures += 1
        return cls(tuple(rules), default)

    def verdict(self, features: Mapping[str, Column]) -> Column:
        """Return the prediction as a single ``CASE WHEN`` expression."""
        return self._first_match(
            features, [rule.verdict for rule in self.rules], F.lit(self.default)
        )

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string, or null if no rule matches."""
        return self._first_match(
            features, list(map(str, self.rules)), F.lit(None).cast("string")
        )

    def _first_match(
        self, features: Mapping[str, Column], outcomes: list, fallback: Column
    ) -> Column:
        case_expr = F.when(F.lit(False), fallback)
        for rule, outcome in zip(self.rules, outcomes):
            case_expr = case_expr.when(rule.covers(features), outcome)
        return case_expr.otherwise(fallback)


def _grow_rule(
    features: pd.DataFrame, is_target: np.ndarray, max_thresholds: int
) -> tuple[Threshold, ...]:
    """Greedily add the highest-gain threshold until only target rows are covered or no gain is positive."""
    thresholds = []
    while is_target.any() and not is_target.all() and len(thresholds) < max_thresholds:
        splits = [
            split
            for name in features
            for split in _find_best_splits(name, features[name].to_numpy(), is_target)
        ]
        gain, best_threshold = max(
            splits, key=lambda split: split[0], default=(0, None)
        )
        if gain <= 0:
            break
        thresholds.append(best_threshold)
        covered = best_threshold.holds(features).to_numpy()
        features, is_target = features[covered], is_target[covered]
    return tuple(thresholds)


def _find_best_splits(
    feature: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[float, Threshold]]:
    """Return ``(gain, threshold)`` for the feature's split with the highest FOIL gain in each direction."""
    order = np.argsort(values)
    values = values[order]
    cum_targets = np.cumsum(is_target[order])
    cut_points = np.flatnonzero(values[1:] != values[:-1])
    if not len(cut_points):
        return []
    counts_by_side = {
        False: (cum_targets[cut_points], cut_points + 1),
        True: (cum_targets[-1] - cum_targets[cut_points], len(values) - cut_points - 1),
    }
    splits = []
    for above, (n_correct, n_covered) in counts_by_side.items():
        gains = n_correct * np.log2(
            np.maximum(n_correct, 1) / n_covered / is_target.mean()
        )
        best_cut = cut_points[gains.argmax()]
        splits.append(
            (
                gains.max(),
                Threshold(
                    feature, above, float(values[best_cut] + values[best_cut + 1]) / 2
                ),
            )
        )
    return splits


def _prune_rule(
    thresholds: tuple[Threshold, ...], features: pd.DataFrame, is_target: np.ndarray
) -> tuple[Threshold, ...]:
    """Return the shortest prefix with the best smoothed TP - FP margin, or ``()`` if no margin is positive."""
    best_prefix, best_margin = (), 0.0
    covered = np.ones(len(is_target), bool)
    for length, threshold in enumerate(thresholds, 1):
        covered &= threshold.holds(features).to_numpy()
        margin = (2 * is_target[covered].sum() - covered.sum()) / (covered.sum() + 2)
        if margin > best_margin:
            best_prefix = thresholds[:length]
            best_margin = margin
    return best_prefix
