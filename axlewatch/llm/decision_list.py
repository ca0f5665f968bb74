"""Decision lists learnt by sequential covering, with incremental reduced-error pruning.

Follows Fürnkranz and Widmer (1994) and Cohen (1995). A rule is grown on two thirds of the examples
that no earlier rule covers, one threshold at a time by FOIL gain, and pruned on the other third.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    statistic: str
    above: bool
    limit: float

    def holds(self, values):
        """Evaluate the condition on a NumPy array or a Spark column."""
        return values > self.limit if self.above else values <= self.limit

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of conjunctive rules. The first matching rule classifies a row."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a CASE expression for the text of the first matching rule, or null if none match."""
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            predicate = reduce(
                operator.and_, [cond.holds(col(cond.statistic)) for cond in rule]
            )
            case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
        return case_expr


def learn_decision_list(
    examples: Examples,
    target: np.ndarray,
    min_precision: float = 0.7,
    max_rules: int = 32,
) -> DecisionList:
    """Learn rules that cover the examples for which `target` is true.

    A rule is accepted if its Laplace-corrected precision on the uncovered examples is at least
    `min_precision`. Training stops at the first rejected rule.
    """
    rules = []
    uncovered = np.arange(len(target))
    while target[uncovered].any() and len(rules) < max_rules:
        sorted_by_class = uncovered[np.argsort(~target[uncovered], kind="stable")]
        prune_mask = np.arange(len(sorted_by_class)) % 3 == 2
        rule = _grow(examples, target, sorted_by_class[~prune_mask])
        rule = _prune(
            rule, examples, target, sorted_by_class[prune_mask], min_precision
        )
        covered = _covers(rule, examples, uncovered)
        if not rule or _laplace_precision(target[uncovered[covered]]) < min_precision:
            break
        rules.append(rule)
        uncovered = uncovered[~covered]
    return DecisionList(tuple(rules))


def _grow(examples: Examples, target: np.ndarray, indices: np.ndarray) -> Rule:
    rule = ()
    while not target[indices].all():
        candidates = [
            _best_threshold(feature, above, values[indices], target[indices])
            for feature, values in examples.items()
            for above in (True, False)
        ]
        (gain, _), cond = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule += (cond,)
        indices = indices[_covers([cond], examples, indices)]
    return rule


def _best_threshold(
    feature: str, above: bool, values: np.ndarray, target: np.ndarray
) -> tuple[tuple[float, float], Threshold | None]:
    """Find the split with the highest FOIL gain and return ((gain, relative gap), threshold)."""
    order = np.argsort(-values if above else values, kind="stable")
    sorted_values = values[order]
    split_points = np.flatnonzero(np.diff(sorted_values))
    if not len(split_points):
        return (0.0, 0.0), None
    true_positives = np.cumsum(target[order])[split_points]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (split_points + 1) / target.mean()
    )
    last_included, first_excluded = sorted_values[split_points[gains.argmax()] :][:2]
    gap = abs(last_included - first_excluded) / (
        abs(last_included) + abs(first_excluded)
    )
    return (gains.max(), gap), Threshold(
        feature, above, float(last_included + first_excluded) / 2
    )


def _prune(
    rule: Rule,
    examples: Examples,
    target: np.ndarray,
    indices: np.ndarray,
    min_precision: float,
) -> Rule:
    """Drop trailing conditions if the newly covered pruning examples meet `min_precision`."""
    if not rule or not target[indices].any():
        return rule

    def score_prefix(prefix: Rule) -> float:
        return (
            target[indices[_covers(prefix, examples, indices)]] - min_precision
        ).sum()

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)


def _covers(
    rule: Sequence[Threshold], examples: Examples, indices: np.ndarray
) -> np.ndarray:
    masks = [cond.holds(examples[cond.statistic][indices]) for cond in rule]
    return reduce(operator.and_, masks, np.ones(len(indices), bool))


def _laplace_precision(labels: np.ndarray) -> float:
    return (labels.sum() + 1) / (len(labels) + 2)
