"""Explainable scoring: weighted rules produce flags, a 0-100 score, a risk level and reasons."""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.functions.numbers import clamp, round_half_even, zero_if_missing
from peerwatch.functions.payments import indicator

LOW, MEDIUM, HIGH = "low", "medium", "high"
NO_REASON = "no strong risk signal"


@dataclass(frozen=True)
class Rule:
    """A scoring rule for a single metric.

    The score component scales linearly from 0 at `baseline` to 1 at `baseline + span`. Separately,
    a metric at or above `threshold` sets the `flag` column and adds `phrase` to the reasons.
    A missing metric is treated as 0.
    """

    metric: str
    weight: float
    baseline: float
    span: float
    flag: str
    threshold: float
    phrase: str

    def component(self) -> Column:
        return clamp(
            (zero_if_missing(self.metric) - self.baseline) / self.span, 0.0, 1.0
        )

    def is_raised(self) -> Column:
        return zero_if_missing(self.metric) >= self.threshold


def weighted_score(
    weights: Iterable[Column | float], components: Iterable[Column]
) -> Column:
    """Sum the weighted components in order, multiply by 100 and round to one decimal place."""
    terms = [
        component * weight
        for weight, component in zip(weights, components, strict=True)
    ]
    return round_half_even(reduce(operator.add, terms) * 100, 1)


def needs_review() -> Column:
    """Return whether a scored row's risk level requires analyst review."""
    return F.col("risk_level").isin(MEDIUM, HIGH)


@dataclass(frozen=True)
class Scorecard:
    """Scoring rules and risk level thresholds. Flags and reasons are output in rule order."""

    rules: tuple[Rule, ...]
    medium_from: float
    high_from: float

    def rule_for(self, metric: str) -> Rule:
        return {rule.metric: rule for rule in self.rules}[metric]

    def flags(self) -> dict[str, Column]:
        return {rule.flag: indicator(rule.is_raised()) for rule in self.rules}

    def score(self) -> Column:
        weights = [rule.weight for rule in self.rules]
        return weighted_score(weights, [rule.component() for rule in self.rules])

    def level(self, score: Column) -> Column:
        """Return the risk level for a rounded score, or null if the score is null."""
        return (
            F.when(score >= self.high_from, HIGH)
            .when(score >= self.medium_from, MEDIUM)
            .when(score < self.medium_from, LOW)
        )

    def reasons(self) -> Column:
        reason_text = F.concat_ws(
            "; ", *[F.when(rule.is_raised(), rule.phrase) for rule in self.rules]
        )
        return F.coalesce(F.nullif(reason_text, F.lit("")), F.lit(NO_REASON))

    def apply(self, metrics_df: DataFrame) -> DataFrame:
        """Add the flags, `risk_score`, `risk_level` and `risk_reasons` to published metrics."""
        score_cols, label_cols = self._columns
        return metrics_df.withColumns(score_cols).withColumns(label_cols)

    @cached_property
    def _columns(self) -> tuple[dict[str, Column], dict[str, Column]]:
        """Build the output expressions once, to avoid repeating JVM calls for every micro-batch."""
        return (
            {**self.flags(), "risk_score": self.score()},
            {
                "risk_level": self.level(F.col("risk_score")),
                "risk_reasons": self.reasons(),
            },
        )
