"""Unsupervised estimation of the probability that two accounts belong to the same person.

Implements the record linkage model of Fellegi and Sunter (1969). Each pair is reduced to a pattern
of per-field agreement levels. Spark counts the patterns among candidate pairs and among random
pairs. The number of distinct patterns is bounded regardless of data size, and expectation
maximisation over their counts estimates the weight of each agreement level.

The last element of a candidate's pattern is a name frequency penalty: the number of times its odds
are halved because other accounts match equally well.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field agreement levels. A field that is null on either side contributes no evidence.
UNKNOWN, DIFFERENT, SIMILAR, EQUAL = LEVELS = range(4)
ITERATIONS = 30

PatternCounts = Mapping[tuple[int, ...], float]


@dataclass(frozen=True)
class MatchModel:
    """Models the log odds of a match as `prior` plus a weight for each field's agreement level."""

    prior: float
    weights: list[list[float]]

    @classmethod
    def fit(
        cls,
        candidates: PatternCounts,
        random_pairs: PatternCounts,
        num_accounts: int,
        num_fields: int,
    ) -> "MatchModel":
        """Fit the model by expectation maximisation.

        Starts from one match per set of equally good candidates. Non-candidate pairs are treated
        as non-matches.
        """
        total_pairs = max(num_accounts * (num_accounts - 1) / 2, 1)
        u_probs = _estimate_level_probabilities(random_pairs, num_fields)
        matches = {
            pattern: n / 2 ** pattern[num_fields] for pattern, n in candidates.items()
        }
        for _ in range(ITERATIONS):
            weights = [
                [math.log(m_prob / u_prob) for m_prob, u_prob in zip(*field_probs)]
                for field_probs in zip(
                    _estimate_level_probabilities(matches, num_fields), u_probs
                )
            ]
            model = cls(math.log((sum(matches.values()) + 1) / total_pairs), weights)
            matches = {
                pattern: n * model.probability_of(pattern)
                for pattern, n in candidates.items()
            }
        return model

    def probability_of(self, pattern: tuple[int, ...]) -> float:
        log_odds = self.prior + sum(
            field[level] for field, level in zip(self.weights, pattern)
        )
        return 1 / (1 + math.exp(-log_odds) * 2 ** pattern[len(self.weights)])

    def probability(self, pattern: Column) -> Column:
        """Compute `probability_of` as a Spark expression over a column of patterns."""
        match_weights = [
            F.get(F.lit(field), pattern[i]) for i, field in enumerate(self.weights)
        ]
        ambiguity = F.pow(F.lit(2), pattern[len(self.weights)])
        return 1 / (1 + F.exp(-sum(match_weights, F.lit(self.prior))) * ambiguity)


def _estimate_level_probabilities(
    patterns: PatternCounts, num_fields: int
) -> list[list[float]]:
    """Estimate each field's smoothed level probabilities over the pairs where it is non-null."""
    probs = []
    for field in range(num_fields):
        counts = Counter({level: 0.5 for level in LEVELS})
        for pattern, n in sorted(patterns.items()):
            counts[pattern[field]] += n
        known_count = counts.total() - counts[UNKNOWN]
        probs.append(
            [
                1.0 if level == UNKNOWN else counts[level] / known_count
                for level in LEVELS
            ]
        )
    return probs
