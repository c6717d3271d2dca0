"""Find duplicate substrings within a text shard using its suffix array and Burrows-Wheeler transform (BWT).

The LCP array follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
based on the Burrows-Wheeler transform" (2013), but is only computed up to the required match length.
"""

import numpy as np

from footfall.llm.arrays import ranges, is_run_start


def find_first_equal_windows(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """For each window of ``length`` bytes at ``starts``, return the index in ``starts`` of the first equal window."""
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
    symbols = np.append(alphabet[data], np.uint16(0))
    suffixes = build_suffix_array(symbols, length)
    interval_ids = np.empty_like(suffixes)
    interval_ids[suffixes] = np.cumsum(
        build_lcp_array(symbols[suffixes - 1], length) < length
    )
    first_window = np.full(len(symbols) + 1, len(starts))
    np.minimum.at(first_window, interval_ids[starts], np.arange(len(starts)))
    return first_window[interval_ids[starts]]


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first ``depth`` symbols. Only the last symbol may be 0."""
    count = len(symbols)
    bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // bits
    padded = np.append(symbols, np.zeros(prefix_length, np.int64))
    keys = np.zeros(count, np.int64)
    for offset in range(prefix_length):
        keys = keys << bits | padded[offset : offset + count]
    suffixes = np.argsort(keys)
    keys = keys[suffixes]
    tied = np.arange(count)
    rank = np.empty(count, np.int64)

    while prefix_length < depth and len(tied):
        is_group_start = is_run_start(keys)
        rank[suffixes[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        unsorted = suffixes[tied]
        keys = rank[unsorted] * count + rank[unsorted + prefix_length]
        order = np.argsort(keys, kind="stable")
        suffixes[tied], keys = unsorted[order], keys[order]
        prefix_length *= 2
    return suffixes


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at ``limit``.

    Rows that share a prefix form an interval. Extending all prefixes of one length by one symbol to the left gives
    the intervals for the next length. When an interval ends at a new boundary, the rows on either side have their
    first mismatch at that length. Boundaries still unvisited at the limit have an LCP of at least ``limit``.
    """
    count = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    is_new_symbol = is_run_start(bwt[by_symbol])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, count), np.int32)
    lf_mapping[by_symbol] = np.arange(count)
    prev_occurrence[by_symbol] = np.where(is_new_symbol, -1, np.roll(by_symbol, 1))
    next_occurrence[by_symbol] = np.where(
        np.roll(is_new_symbol, -1), count, np.roll(by_symbol, -1)
    )

    lcp = np.full(count + 1, limit, np.int32)
    lcp[[0, count]] = 0
    low = np.array([0], np.int32)
    high = np.array([count], np.int32)
    for level in range(limit):
        sizes = high - low
        rows = ranges(low, sizes)
        # The LF mapping of a symbol's first and last occurrence in an interval bounds the left-extended interval.
        low = np.sort(lf_mapping[rows[prev_occurrence[rows] < np.repeat(low, sizes)]])
        high = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(high, sizes)]])
            + 1
        )
        is_new = lcp[high] == limit
        low, high = low[is_new], high[is_new]
        lcp[high] = level
        if not len(low):
            break
    return lcp[:-1]
