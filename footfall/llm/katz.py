"""Numerical routines for the Katz back-off model ("Estimation of probabilities from sparse data", 1987).

The probability of a retained n-gram is its Good-Turing discounted count divided by its context count. The remaining
probability mass is distributed over all other words in proportion to their lower-order probabilities, using a
back-off weight that makes each context's probabilities sum to exactly 1.
"""

import numpy as np

from footfall.llm.arrays import sum_by_group
from footfall.llm.vocabulary import TokenCounts

# Counts above this threshold are not discounted.
MAX_DISCOUNTED_COUNT = 5

# Log values are stored as integer multiples of this unit (fixed point), so sums are independent of summation order.
LOG_UNIT = 2.0**-30


def to_log_units(values: np.ndarray) -> np.ndarray:
    """Return the log10 of ``values`` as integer multiples of ``LOG_UNIT``."""
    return np.rint(np.log10(values) / LOG_UNIT).astype(np.int64)


def tally(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return counts of counts up to ``MAX_DISCOUNTED_COUNT + 1``, where ``weights[i]`` n-grams have ``counts[i]``."""
    return sum_by_group(
        np.minimum(counts, MAX_DISCOUNTED_COUNT + 2), weights, MAX_DISCOUNTED_COUNT + 3
    )[:-1]


def good_turing_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Return the discount factor for each count up to ``MAX_DISCOUNTED_COUNT + 1``.

    The factor falls back to 1 where ``count_of_counts`` is too irregular to give a valid estimate.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_term = (
            (MAX_DISCOUNTED_COUNT + 1) * count_of_counts[-1] / count_of_counts[1]
        )
        factors = (
            (counts + 1) * count_of_counts[2:] / (counts * count_of_counts[1:-1])
            - cutoff_term
        ) / (1 - cutoff_term)
    return np.concatenate(
        [[1.0], np.where((factors > 0) & (factors < 1), factors, 1.0), [1.0]]
    )


def apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Multiply each count by its discount factor."""
    return counts * discounts[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]


def normalise(
    counts: np.ndarray, discounted_sums: np.ndarray, lower_order_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the denominator and log back-off weight of each context.

    ``counts`` holds the context counts. For the words retained after each context, ``discounted_sums`` is the sum of
    their discounted counts and ``lower_order_mass`` is the sum of their lower-order probabilities. If discounting
    reserves no mass, the denominator is incremented by one so that no word has zero probability.
    """
    denominators = counts + (counts - discounted_sums < 1e-6)
    return denominators, to_log_units(
        (1 - discounted_sums / denominators)
        / np.maximum(1 - lower_order_mass, LOG_UNIT)
    )


def unigram_log_probabilities(
    token_counts: TokenCounts, token_ids: np.ndarray
) -> np.ndarray:
    """Return unigram log probabilities, the base case of the back-off recursion.

    All out-of-vocabulary words map to a single token, which receives the mass reserved by discounting.
    """
    discounts = good_turing_discounts(tally(token_counts.counts, token_counts.sizes))
    discounted_sum = np.array(
        [token_counts.sizes @ apply_discounts(token_counts.counts, discounts)]
    )
    denominator, unknown_log_prob = normalise(
        np.array([token_counts.total]), discounted_sum, np.zeros(1)
    )
    log_probs = to_log_units(
        apply_discounts(np.maximum(token_counts.counts, 1), discounts) / denominator
    )
    return np.where(token_counts.counts > 0, log_probs, unknown_log_prob)[
        token_counts.entry_of(token_ids)
    ]
