"""Learn a decision list of threshold rules by sequential covering with reduced-error pruning."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum true positive count and precision for a rule, measured on the examples not covered by earlier rules.
MIN_COVERAGE = 2
MIN_PRECISION = 0.8


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def matches(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    empty_case = F.when(F.lit(False), F.lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.matches(features), str(rule)), rules, empty_case
    )


def _find_best_condition(
    examples: pd.DataFrame, is_positive: pd.Series
) -> Condition | None:
    """Return the condition with the highest information gain, if any, breaking ties by the widest margin."""
    best_condition, best_score = None, (1e-9, np.inf)
    for feature, column in examples.items():
        values, inverse = np.unique(column, return_inverse=True)
        if len(values) < 2:
            continue
        n_below, n_pos_below = (
            np.cumsum(np.bincount(inverse, weights))[:-1]
            for weights in (None, is_positive)
        )
        side_counts = {
            False: (n_below, n_pos_below),
            True: (len(column) - n_below, is_positive.sum() - n_pos_below),
        }
        for above, (n_covered, n_pos) in side_counts.items():
            gains = n_pos * np.log2(
                np.maximum(n_pos, 1) / n_covered / is_positive.mean()
            )
            split = gains.argmax()
            score = (gains[split], (values[split + 1] - values[split]) / column.std())
            if score > best_score:
                best_condition = Condition(
                    feature, above, float(values[split : split + 2].mean())
                )
                best_score = score
    return best_condition


def _grow_rule(examples: pd.DataFrame, is_positive: pd.Series) -> list[Condition]:
    """Greedily add conditions until only positive examples remain or no condition gains information."""
    conditions = []
    while is_positive.any() and (
        condition := _find_best_condition(examples, is_positive)
    ):
        conditions.append(condition)
        covered = condition.holds(examples)
        examples = examples[covered]
        is_positive = is_positive[covered]
    return conditions


def _prune_rule(
    conditions: Sequence[Condition], examples: pd.DataFrame, is_positive: pd.Series
) -> Rule | None:
    """Return the shortest prefix of ``conditions`` with the best holdout score, or None if that score is too low."""

    def score_rule(rule: Rule) -> int:
        matched_labels = is_positive[rule.matches(examples)]
        return 2 * matched_labels.sum() - len(matched_labels)

    rule = max(
        (Rule(tuple(conditions[: end + 1])) for end in range(len(conditions))),
        key=score_rule,
        default=None,
    )
    # Accept a score of zero when the holdout set has very few positives, since a good rule may match none of them.
    min_score = 1 if is_positive.sum() > 2 * MIN_COVERAGE else 0
    return rule if rule and score_rule(rule) >= min_score else None


def learn_rules(examples: pd.DataFrame, is_positive: pd.Series) -> list[Rule]:
    """Learn ordered rules for the positive class from examples with one numeric column per feature.

    Each rule is grown on two thirds of the examples not covered by earlier rules and pruned on the remaining third.
    Learning stops at the first rule with insufficient coverage or precision. Single-class input yields no rules.
    """
    rules = []
    while is_positive.any():
        holdout = is_positive.groupby(is_positive).cumcount() % 3 == 2
        rule = _prune_rule(
            _grow_rule(examples[~holdout], is_positive[~holdout]),
            examples[holdout],
            is_positive[holdout],
        )
        if rule is None:
            break
        covered = rule.matches(examples)
        if (
            is_positive[covered].sum() < MIN_COVERAGE
            or is_positive[covered].mean() < MIN_PRECISION
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
        is_positive = is_positive[~covered]
    return rules
