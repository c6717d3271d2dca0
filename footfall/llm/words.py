"""Vectorized word hashing, sliding-window hashing and anchor selection over the raw bytes of a batch of texts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from footfall.llm.arrays import GOLDEN_RATIO_64, mix64, ranges, is_run_start

_BLOCK_BYTES = 1 << 20
_LONG_WORD = 64
_BYTE_MASKS = np.array([(1 << 8 * width) - 1 for width in range(9)], np.uint64)
_POSITION_MASK = (1 << 32) - 1


class HashSequences(NamedTuple):
    """Concatenated hashes of several texts; text ``i`` corresponds to ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    ``span`` is the index of the input range containing the run, ``start`` and ``end`` bound its window positions, and
    ``anchor_at`` is the first of the ``occurrences`` positions at which its windows selected the anchor.
    """

    span: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor_at: np.ndarray
    occurrences: np.ndarray


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = _BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of ``batches`` with about ``block_bytes`` of ``text``. Longer texts are not split."""
    for batch in batches:
        if batch.num_rows:
            block_starts = np.flatnonzero(
                is_run_start(raw_bytes(batch["text"])[1][:-1] // block_bytes)
            )
            yield from (
                batch.slice(start, end - start)
                for start, end in pairwise([*block_starts, batch.num_rows])
            )


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of binary ``texts``, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(texts: pa.Array, lower_case: bool) -> HashSequences:
    """Split on ASCII whitespace and return a 64-bit hash of each word. ``lower_case`` applies only to A-Z."""
    data, offsets = raw_bytes(texts)
    if lower_case:
        data = data | (data - ord("A") < 26).view(np.uint8) << 5
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != ord(" ")) & (data - ord("\t") > 4)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return HashSequences(
        _hash_slices(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )


def hash_windows(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``length`` values by combining the hashes of its two halves."""
    for step in _doubling_steps(length):
        hashes = mix64(hashes[:-step] * (GOLDEN_RATIO_64 + 4 * seed) + hashes[step:])
    return hashes


def hash_shingles(words: HashSequences, length: int) -> HashSequences:
    """Hash each text's shingles of ``length`` words, preserving order and duplicates. Shorter texts have none."""
    counts = np.maximum(np.diff(words.offsets) - length + 1, 0)
    shingles = hash_windows(words.hashes, length)[ranges(words.offsets[:-1], counts)]
    return HashSequences(shingles, np.append(0, np.cumsum(counts)))


def group_windows_by_anchor(
    hashes: np.ndarray, window_size: int, starts: np.ndarray, ends: np.ndarray
) -> AnchorRuns:
    """Group windows by their anchor, the minimum of the ``window_size`` hashes starting at the window's position.

    The anchor depends only on the window's content, so identical windows have the same anchor at any position,
    and adjacent windows usually share one (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003).
    ``starts`` and ``ends`` specify the windows to consider, as ascending, non-empty ranges of positions.
    """
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(window_size):
        minima = np.minimum(minima[:-step], minima[step:])
    is_boundary = is_run_start(minima)
    is_boundary[starts] = True
    boundaries = np.flatnonzero(is_boundary)
    span = np.searchsorted(ends, boundaries, "right")
    in_range = boundaries >= np.append(starts, len(minima))[span]
    boundaries = boundaries[in_range]
    span = span[in_range]

    anchor_positions = (minima[boundaries] & _POSITION_MASK).view(np.int64)
    run_starts = np.flatnonzero(is_run_start(span, hashes[anchor_positions]))
    span = span[run_starts]
    start = boundaries[run_starts]
    end = np.minimum(np.append(start, len(minima))[1:], ends[span])
    return AnchorRuns(
        span,
        start,
        end,
        anchor_positions[run_starts],
        np.diff(run_starts, append=len(boundaries)),
    )


def _doubling_steps(length: int) -> Iterator[int]:
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        yield step
        covered += step


def _hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes = mix64(
        (uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD, 8):
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ uint64_view[starts[pending] + offset]
            & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
