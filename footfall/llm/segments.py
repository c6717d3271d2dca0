"""Generate signatures that two sets must share if their Jaccard similarity reaches a threshold.

Based on Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins" (VLDB 2015).
Sets are grouped into bands by size, and each band hash-partitions the universe into its own number of segments. A set
is indexed under its subset in each segment and under every such subset with one element deleted.

Similar sets differ in a bounded number of elements. A probing set allocates a budget of that bound plus one across
its segments: one unit finds sets that match a segment exactly, and two also find those that differ there by one
element. By the pigeonhole principle, any allocation finds every similar set of equal or smaller size, so the cheapest
allocation is used.
"""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from footfall.llm.arrays import (
    GOLDEN_RATIO_64,
    find_sorted,
    mix64,
    take_or_default,
    sum_by_group,
)

# The maximum set size in each band. Each band is about 25% wider than the previous one.
_BAND_UPPER_BOUNDS = list(
    accumulate(range(100), lambda upper_bound, _: upper_bound * 5 // 4 + 1, initial=1)
)

# XOR mask that distinguishes signatures of subsets with one deleted element from those of complete subsets.
_DELETED = np.uint64(GOLDEN_RATIO_64)


@dataclass(frozen=True)
class PostingListLengths:
    """Posting list lengths of the most frequent ``signatures``, sorted by signature. All others have zero cost."""

    signatures: np.ndarray
    lengths: np.ndarray

    def of(self, signatures: np.ndarray) -> np.ndarray:
        """Return the cost of probing each of ``signatures``."""
        return take_or_default(
            self.lengths, find_sorted(self.signatures, signatures.view(np.int64)), 0
        )


def index_signatures(elements: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the signatures used to index a non-empty set of 64-bit hashes."""
    segment_ids, signatures = _split_into_segments(
        elements,
        _BAND_UPPER_BOUNDS[bisect_left(_BAND_UPPER_BOUNDS, len(elements))],
        threshold_pct,
    )
    return np.concatenate([signatures, (signatures[segment_ids] - elements) ^ _DELETED])


def probe_signatures(
    elements: np.ndarray, threshold_pct: int, posting_lengths: PostingListLengths
) -> np.ndarray:
    """Return the cheapest signatures that find all equal-sized or smaller sets with similarity >= ``threshold_pct``."""
    size, probes = len(elements), []
    min_size = -(-size * threshold_pct // 100)
    for upper_bound in _BAND_UPPER_BOUNDS[
        bisect_left(_BAND_UPPER_BOUNDS, min_size) : bisect_left(
            _BAND_UPPER_BOUNDS, size
        )
        + 1
    ]:
        segment_ids, signatures = _split_into_segments(
            elements, upper_bound, threshold_pct
        )
        deletion_signatures = signatures[segment_ids] - elements
        # Unrelated sets share empty subsets by chance, so probing one has a cost even if its posting list is short.
        segment_sizes = np.bincount(segment_ids, minlength=len(signatures))
        exact_cost = posting_lengths.of(signatures) + (segment_sizes == 0)
        deletion_cost = (
            posting_lengths.of(signatures ^ _DELETED)
            + sum_by_group(
                segment_ids, posting_lengths.of(deletion_signatures), len(signatures)
            )
            + (segment_sizes == 1)
        )
        budget = (size + min(upper_bound, size)) * (100 - threshold_pct) // (
            100 + threshold_pct
        ) + 1
        # A segment's deletion probe requires its exact probe, so it must never rank ahead of it.
        cheapest = np.argsort(
            np.concatenate([exact_cost, np.maximum(exact_cost, deletion_cost)]),
            kind="stable",
        )[:budget]
        allocation = np.bincount(cheapest % len(signatures), minlength=len(signatures))
        probes += [
            signatures[allocation > 0],
            signatures[allocation > 1] ^ _DELETED,
            deletion_signatures[allocation[segment_ids] > 1],
        ]
    return np.concatenate(probes)


def clustering_key(
    elements: np.ndarray, threshold_pct: int, posting_lengths: PostingListLengths
) -> np.uint64:
    """Return a key that sets in the same long posting lists tend to share.

    This is the signature of the set's most frequent non-empty subset, or its minimum element if none is frequent.
    """
    segment_ids, signatures = _split_into_segments(
        elements,
        _BAND_UPPER_BOUNDS[bisect_left(_BAND_UPPER_BOUNDS, len(elements))],
        threshold_pct,
    )
    lengths = posting_lengths.of(signatures)[segment_ids]
    return (
        signatures[segment_ids[lengths.argmax()]] if lengths.any() else elements.min()
    )


def _split_into_segments(
    elements: np.ndarray, upper_bound: int, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and each segment's signature (the sum of its elements and a per-segment seed)."""
    n_segments = upper_bound * (100 - threshold_pct) // threshold_pct + 1
    segment_ids = ((elements >> 32) * n_segments >> 32).view(np.int64)
    return segment_ids, sum_by_group(segment_ids, elements, n_segments) + mix64(
        np.arange(n_segments, dtype=np.uint64) + (upper_bound << 32)
    )
