"""Estimate the accuracy of labelling rules from their agreement, without ground-truth labels.

Implements the model of Dawid and Skene (1979). Each document is either good or bad, and each rule
has a separate accuracy for each class when it votes. Abstentions carry no information.
Expectation-maximisation needs only the count of each vote pattern.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors and their weight as a pseudo-count of documents. Each rule checks for a single defect, so
# it passes most good documents but also misses many bad ones.
_ASSUMED_GOOD_SHARE = 0.7
_ASSUMED_ON_GOOD = 0.99
_ASSUMED_ON_BAD = 0.4
_PRIOR_PSEUDO_COUNT = 10

_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class RuleAccuracy:
    """A rule's accuracy on good documents and on bad documents."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """Return a vote's contribution to the log odds of good; 0 unless the rule beats chance."""
        if vote == ABSTAIN or self.on_good + self.on_bad <= 1:
            return 0.0
        if vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and the accuracy of each rule, in vote order."""

    good_share: float
    accuracies: tuple[RuleAccuracy, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(self._prior_log_odds())
        for rule_index, accuracy in enumerate(self.accuracies):
            evidence_by_vote = F.lit(
                [accuracy.evidence(vote) for vote in (BAD, ABSTAIN, GOOD)]
            )
            log_odds += evidence_by_vote[votes[rule_index] - BAD]
        return 1 / (1 + F.exp(-log_odds))

    def probability(self, votes: Sequence[int]) -> float:
        """Compute ``posterior`` in Python for a single vote pattern."""
        log_odds = self._prior_log_odds() + sum(
            map(RuleAccuracy.evidence, self.accuracies, votes)
        )
        return 0.5 + 0.5 * math.tanh(log_odds / 2)

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit the model from the document count of each vote pattern."""
    sorted_counts = sorted(pattern_counts.items())
    model, posteriors = _run_m_step([], n_rules), [math.inf] * len(sorted_counts)
    for _ in range(_MAX_ITERATIONS):
        previous, posteriors = posteriors, [
            model.probability(votes) for votes, _ in sorted_counts
        ]
        if math.dist(previous, posteriors) < _TOLERANCE:
            break
        expected_counts = [
            (votes, n * p, n * (1 - p))
            for (votes, n), p in zip(sorted_counts, posteriors)
        ]
        model = _run_m_step(expected_counts, n_rules)
    return model


def _run_m_step(
    expected_counts: list[tuple[Sequence[int], float, float]], n_rules: int
) -> LabelModel:
    """Estimate the model parameters from each pattern's expected good and bad document counts."""

    def smoothed_rate(hits: float, misses: float, prior: float) -> float:
        return (hits + prior * _PRIOR_PSEUDO_COUNT) / (
            hits + misses + _PRIOR_PSEUDO_COUNT
        )

    def estimate_accuracy(rule_index: int) -> RuleAccuracy:
        good_counts, bad_counts = (
            dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in range(2)
        )
        for votes, n_good, n_bad in expected_counts:
            good_counts[votes[rule_index]] += n_good
            bad_counts[votes[rule_index]] += n_bad
        return RuleAccuracy(
            smoothed_rate(good_counts[GOOD], good_counts[BAD], _ASSUMED_ON_GOOD),
            smoothed_rate(bad_counts[BAD], bad_counts[GOOD], _ASSUMED_ON_BAD),
        )

    total_good, total_bad = (sum(row[i] for row in expected_counts) for i in (1, 2))
    good_share = smoothed_rate(total_good, total_bad, _ASSUMED_GOOD_SHARE)
    return LabelModel(good_share, tuple(map(estimate_accuracy, range(n_rules))))
