"""Unsupervised estimation of the match weight of each comparison level for client records.

Implements the model of Fellegi and Sunter, "A Theory for Record Linkage" (1969), fitted by expectation
maximization (EM). Spark counts the pairs per comparison vector, and EM runs on those counts only.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.learning.classifier import SCORE_DIGITS
from vaultloom.learning.comparisons import (
    COMPARISON_LEVELS,
    build_client_profiles,
    compare_pairs,
)
from vaultloom.model import CLIENT, Table
from vaultloom.session import create_literal_df, materialize
from vaultloom.sources.warehouse import Warehouse

MATCH_WEIGHTS = Table(
    "match_weights",
    "attribute string, level string, m_probability double, u_probability double, weight double",
)

ITERATIONS = 200

# EM is initialized from the priors and smoothed toward them with this pseudocount of pairs. Under the
# priors, each level is half as likely as the previous one for matches, and twice as likely for
# non-matches. Agreement on a frequent value has the same prior as disagreement.
PRIOR_PAIRS = 20


@dataclass(frozen=True)
class Weights:
    """Fellegi-Sunter parameters: the proportion of pairs that match, and the probability of each
    attribute's comparison levels among matches (m) and non-matches (u)."""

    match_share: float
    m: dict[str, np.ndarray]
    u: dict[str, np.ndarray]

    def rows(self) -> list[tuple]:
        return [
            (attribute, level, float(m), float(u), float(np.log(m / u)))
            for attribute, levels in COMPARISON_LEVELS.items()
            for level, m, u in zip(
                levels, self.m[attribute], self.u[attribute], strict=True
            )
        ]

    def probability(self) -> Column:
        """Return the match probability of a compared pair. Unknown levels have zero weight."""
        log_odds = F.lit(float(np.log(self.match_share / (1 - self.match_share))))
        for attribute, level, *_, weight in self.rows():
            log_odds += F.when(F.col(attribute) == level, weight).otherwise(0.0)
        return F.round(1 / (1 + F.exp(-log_odds)), SCORE_DIGITS)


def _prior(levels: list[str], ratio: float) -> np.ndarray:
    base_levels = [level for level in levels if not level.startswith("shared")]
    ranks = np.array(
        [
            base_levels.index(level) if level in base_levels else len(base_levels) - 1
            for level in levels
        ]
    )
    return ratio**ranks / (ratio**ranks).sum()


def fit_weights(comparisons: DataFrame) -> Weights:
    """Fit the match weights to unlabeled comparison vectors using EM."""
    patterns = sorted(comparisons.groupBy(*COMPARISON_LEVELS).count().collect())
    pair_counts = np.array([pattern["count"] for pattern in patterns], dtype=float)
    has_level = {
        attribute: np.array(
            [[pattern[attribute] == level for pattern in patterns] for level in levels],
            dtype=float,
        )
        for attribute, levels in COMPARISON_LEVELS.items()
    }
    m_prior = {
        attribute: _prior(list(levels), 0.5)
        for attribute, levels in COMPARISON_LEVELS.items()
    }
    u_prior = {
        attribute: _prior(list(levels), 2.0)
        for attribute, levels in COMPARISON_LEVELS.items()
    }

    def estimate_probs(
        counts: np.ndarray, prior: dict[str, np.ndarray]
    ) -> dict[str, np.ndarray]:
        totals = {
            attribute: has_level[attribute] @ counts + PRIOR_PAIRS * prior[attribute]
            for attribute in COMPARISON_LEVELS
        }
        return {attribute: total / total.sum() for attribute, total in totals.items()}

    weights = Weights(0.5, m_prior, u_prior)
    for _ in range(ITERATIONS):
        log_bayes_factors = sum(
            np.log(weights.m[name] / weights.u[name]) @ has_level[name]
            for name in COMPARISON_LEVELS
        )
        odds = (
            np.exp(log_bayes_factors) * weights.match_share / (1 - weights.match_share)
        )
        expected_matches = pair_counts * odds / (1 + odds)
        match_share = (expected_matches.sum() + PRIOR_PAIRS / 2) / (
            pair_counts.sum() + PRIOR_PAIRS
        )
        weights = Weights(
            match_share,
            estimate_probs(expected_matches, m_prior),
            estimate_probs(pair_counts - expected_matches, u_prior),
        )
    return weights


def score_pairs_unsupervised(warehouse: Warehouse, pairs: DataFrame) -> DataFrame:
    """Score each distinct unordered pair of keys, and write the fitted match weights."""
    canonical_pairs = pairs.selectExpr(
        "least(left_rk, right_rk) AS left_rk", "greatest(left_rk, right_rk) AS right_rk"
    )
    profiles = build_client_profiles(warehouse.read(CLIENT.satellite), pairs)
    comparisons = materialize(
        compare_pairs(canonical_pairs.distinct(), profiles), "pairs"
    )
    weights = fit_weights(comparisons)
    with warehouse.transaction() as tx:
        tx.replace(
            MATCH_WEIGHTS,
            create_literal_df(tx.spark, weights.rows(), MATCH_WEIGHTS.schema),
        )
    return comparisons.select(
        "left_rk", "right_rk", weights.probability().alias("match_score")
    )
