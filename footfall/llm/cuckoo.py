"""Cuckoo filters: compact probabilistic sets of hashed keys that support deletion (Fan et al., CoNEXT 2014).

A filter is an array with a power-of-two number of buckets, each holding four 16-bit fingerprints; 0 marks an empty
slot. A key's fingerprint is stored in one of two buckets. There are no false negatives, and the false positive rate
is about 1 in 10,000.
"""

import random

import numpy as np

from footfall.llm.arrays import GOLDEN_RATIO_64

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500


def build(keys: np.ndarray) -> np.ndarray:
    """Build a filter from distinct ``keys``, with a load factor of at most 50% to leave room for later inserts."""
    num_buckets = 1 << (2 * len(keys) // _SLOTS_PER_BUCKET).bit_length()
    while not insert(
        table := np.zeros((num_buckets, _SLOTS_PER_BUCKET), np.uint16), keys
    ):
        num_buckets *= 2
    return table


def from_bytes(data: bytes) -> np.ndarray:
    """Deserialize the output of ``tobytes`` into a mutable filter."""
    return np.frombuffer(data, np.uint16).reshape(-1, _SLOTS_PER_BUCKET).copy()


def insert(table: np.ndarray, keys: np.ndarray) -> bool:
    """Insert ``keys`` in place. Return False if the filter overflowed and must be rebuilt."""
    mask, rng = len(table) - 1, random.Random(0)
    for fingerprint, primary, alternate in zip(
        *(part.tolist() for part in _fingerprints_and_buckets(keys, mask)), strict=True
    ):
        bucket = primary if 0 in table[primary] else alternate
        for _ in range(_MAX_KICKS):
            slots = table[bucket].tolist()
            slot = slots.index(0) if 0 in slots else rng.randrange(_SLOTS_PER_BUCKET)
            table[bucket, slot], fingerprint = fingerprint, slots[slot]
            if not fingerprint:
                break
            bucket = _alternate_bucket(bucket, fingerprint, mask)
        else:
            return False
    return True


def delete(table: np.ndarray, keys: np.ndarray) -> None:
    """Delete ``keys`` in place. Each must have been inserted, or another key's fingerprint could be removed."""
    for fingerprint, primary, alternate in zip(
        *_fingerprints_and_buckets(keys, len(table) - 1), strict=True
    ):
        bucket = primary if fingerprint in table[primary] else alternate
        table[bucket, table[bucket].tolist().index(fingerprint)] = 0


def contains(
    tables: np.ndarray, offsets: np.ndarray, num_buckets: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return whether each key may be in its filter: the ``num_buckets[i]`` rows of ``tables`` from ``offsets[i]``."""
    fingerprint, primary, alternate = _fingerprints_and_buckets(keys, num_buckets - 1)
    slots = np.hstack([tables[offsets + primary], tables[offsets + alternate]])
    return (slots == fingerprint[:, None]).any(axis=1)


def _fingerprints_and_buckets(
    keys: np.ndarray, mask: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    fingerprint = np.maximum((keys >> 48) & 0xFFFF, 1)
    return fingerprint, keys & mask, _alternate_bucket(keys & mask, fingerprint, mask)


def _alternate_bucket[T: (int, np.ndarray)](
    bucket: T, fingerprint: T, mask: np.ndarray | int
) -> T:
    return (bucket ^ (fingerprint * (GOLDEN_RATIO_64 >> 20) >> 12 | 1)) & mask
