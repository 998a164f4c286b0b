"""Estimate the probability that two records are the same person, given their agreement pattern.

This is the Fellegi-Sunter model, fitted without labels by expectation maximisation. It has a third
class for housemates, who share a home and often a card but are different people. Its input is one
count per agreement pattern, so its size is independent of the number of records.
"""

from collections.abc import Mapping

import numpy as np

COMPARISON_FIELDS = ("home", "phone", "children", "gender", "card")

# Prior probability that each field agrees between housemates, and between two registrations of
# the same person. Each prior has the weight of `PRIOR_PAIRS` observed pairs.
HOUSEMATE_PRIOR = (0.99, 0.05, 0.2, 0.45, 0.1)
SAME_PERSON_PRIOR = (0.8, 0.8, 0.85, 0.85, 0.1)
PRIOR_PAIRS = 100
ITERATIONS = 200

# An agreement pattern is a bit mask; row `mask` flags which `COMPARISON_FIELDS` it includes.
AGREEMENT_PATTERNS = (
    np.arange(2 ** len(COMPARISON_FIELDS))[:, None] >> np.arange(len(COMPARISON_FIELDS))
) & 1


def count_exact_patterns(cumulative_counts: Mapping[int, int]) -> list[int]:
    """Convert counts of pairs agreeing on at least each pattern's fields into exact counts."""
    pair_counts = [
        cumulative_counts.get(mask, 0) for mask in range(len(AGREEMENT_PATTERNS))
    ]
    for bit in (1 << index for index in range(len(COMPARISON_FIELDS))):
        for mask in range(len(pair_counts)):
            if not mask & bit:
                pair_counts[mask] -= pair_counts[mask | bit]
    return pair_counts


def estimate_match_probabilities(
    cumulative_counts: Mapping[int, int],
) -> dict[int, float]:
    """Return the posterior probability of a same-person match for each exact agreement pattern."""
    pair_counts = np.array(count_exact_patterns(cumulative_counts), dtype=float)
    total_pairs = pair_counts.sum() + 1
    non_match_prior = (pair_counts @ AGREEMENT_PATTERNS + 0.5) / total_pairs
    prior = np.array([non_match_prior, HOUSEMATE_PRIOR, SAME_PERSON_PRIOR])
    same_home_pairs = (
        pair_counts[AGREEMENT_PATTERNS[:, COMPARISON_FIELDS.index("home")] == 1].sum()
        + 1
    )
    class_sizes = np.array([total_pairs, same_home_pairs / 2, same_home_pairs / 2])
    agreement_probs = prior

    for _ in range(ITERATIONS):
        joint = (
            np.where(
                AGREEMENT_PATTERNS[:, None, :], agreement_probs, 1 - agreement_probs
            ).prod(axis=2)
            * class_sizes
        )
        posterior = joint / joint.sum(axis=1, keepdims=True)
        expected_counts = posterior * pair_counts[:, None]
        class_sizes = expected_counts.sum(axis=0) + 1
        agreement_counts = expected_counts.T @ AGREEMENT_PATTERNS + PRIOR_PAIRS * prior
        agreement_probs = agreement_counts / (class_sizes[:, None] + PRIOR_PAIRS)
    return dict(enumerate(posterior[:, -1].tolist()))
