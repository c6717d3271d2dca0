"""Detect benchmark contamination in documents, so that a model is not evaluated on its training data.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that contains it. Items
are therefore partitioned by size (Zhu et al., "LSH Ensemble", VLDB 2016), and for each partition the documents are
split into windows of that size. Each partition uses enough hash functions to meet the target false negative rate.
Items that share a MinHash value with a window are candidates, verified by exact containment in the whole document.

An item shorter than the shingle length is treated as a single shingle. Each such length has its own partition, for
which the documents are split into shingles of the same length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import to_list_array, mix64, group_indices, ranges
from footfall.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    doc_id_from_key,
    select_keyed_texts,
    text_bytes,
    wrap_documents,
)
from footfall.llm.steps import materialize, stores_result
from footfall.llm.words import (
    HashSequences,
    hash_shingles,
    iter_text_blocks,
    hash_words,
)
from footfall.operators.lookup import join_lookup

# A Bloom filter of the items' MinHash values drops unrelated documents before the shuffle. It is broadcast and
# capped at 32 MB; a benchmark that saturates it only sends more false positives to the join.
_FILTER_BITS_PER_VALUE = 1024
_MAX_FILTER_BITS = 1 << 28
_FILTER_SHIFTS = (0, 12, 24)

_SKETCH_SCHEMA = "shingles array<bigint>, minima array<bigint>"


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if it has at least ``percent`` percent of the item's distinct shingles.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words; shorter items must match in full. The false
    negative probability is at most ``miss_rate``, regardless of where the item's shingles occur in the document.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    def hash_functions(self, capacity: int) -> np.ndarray:
        """Return the hash multipliers for the partition of items with ``capacity / 2 < shingles <= capacity``.

        A hash function finds a match if the item's minimum-hash shingle occurs in the document and is also the minimum
        of its window. This is guaranteed for a contained item with a single shingle.
        """
        min_shingles = capacity // 2 + 1
        match_prob = self.percent / 100 * min_shingles / (min_shingles + capacity - 1)
        num_hashes = (
            1
            if capacity == 1 or match_prob >= 1
            else ceil(log(self.miss_rate) / log(1 - match_prob))
        )
        return mix64(np.arange(1, num_hashes + 1)) | 1


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and ``containment`` for each match.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Texts that are null or have no words never match, null
    ids are preserved, and duplicate rows in either input produce a single pair. The containment threshold is
    inclusive. Other columns are ignored, and the result is empty if either input is empty.
    """
    return _contained_items(documents, benchmark, rule).select(
        doc_id_from_key("doc_key").alias("doc_id"),
        "item_id",
        "item_shingles",
        "shared_shingles",
        (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the remaining rows unchanged."""
    contaminated = (
        _contained_items(documents, benchmark, rule).select(KEY_COLUMNS).distinct()
    )
    return join_lookup(
        wrap_documents(documents), contaminated, KEY_COLUMNS, "left_anti"
    ).select("document.*")


@stores_result
def _contained_items(
    documents: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    items = materialize(
        _sketch_items(benchmark, rule).withColumn(
            "item", F.monotonically_increasing_id()
        )
    )
    index = items.select("item", F.explode("minima").alias("minimum"))
    sizes = items.groupBy("length", "capacity").agg(F.sum(F.size("minima"))).collect()
    partitions = {
        (length, capacity): num_values for length, capacity, num_values in sizes
    }
    bloom_filter = _build_bloom_filter(index, sum(partitions.values()))
    candidate_docs = materialize(
        _sketch_documents(
            select_keyed_texts(documents), list(partitions), bloom_filter, rule
        )
    )

    probes = candidate_docs.select(*KEY_COLUMNS, F.explode("minima").alias("minimum"))
    candidate_pairs = (
        join_lookup(probes, index, ["minimum"]).select(*KEY_COLUMNS, "item").distinct()
    )
    return (
        join_lookup(
            candidate_pairs,
            items.select("item", "item_id", F.col("shingles").alias("wanted")),
            ["item"],
        )
        .join(
            candidate_docs.select(*KEY_COLUMNS, "shingles").dropDuplicates(KEY_COLUMNS),
            KEY_COLUMNS,
        )
        .select(
            *KEY_COLUMNS,
            "item_id",
            F.size("wanted").cast("bigint").alias("item_shingles"),
            F.size(F.array_intersect("shingles", "wanted"))
            .cast("bigint")
            .alias("shared_shingles"),
        )
        .filter(100 * F.col("shared_shingles") >= rule.percent * F.col("item_shingles"))
    )


def _sketch_items(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Compute the shingles, shingle ``length``, MinHash values and ``capacity`` of each distinct item with words."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = hash_words(block["text"], lower_case=True)
            rows = np.flatnonzero(np.diff(words.offsets))
            lengths = np.minimum(np.diff(words.offsets)[rows], rule.shingle_words)
            shingles_by_length = {
                length: _hash_shingles(words, length, rule)
                for length in set(lengths.tolist())
            }
            shingle_sets = [
                np.unique(_get_row_shingles(shingles_by_length[length], row))
                for row, length in zip(rows, lengths, strict=True)
            ]
            capacities = np.array(
                [1 << (len(shingles) - 1).bit_length() for shingles in shingle_sets],
                np.int64,
            )
            minhashes = [
                np.multiply.outer(rule.hash_functions(capacity), shingles).min(axis=1)
                for shingles, capacity in zip(shingle_sets, capacities, strict=True)
            ]
            columns = {
                "capacity": capacities,
                "shingles": _to_hash_list_array(shingle_sets),
                "minima": _to_hash_list_array(minhashes),
            }
            yield pa.record_batch(
                {"item_id": block["item_id"].take(rows), "length": lengths, **columns}
            )

    items = benchmark.select("item_id", text_bytes("text").alias("text")).distinct()
    return items.mapInArrow(
        sketch_batches,
        f"item_id {items.dtypes[0][1]}, length bigint, capacity bigint, {_SKETCH_SCHEMA}",
    )


def _sketch_documents(
    texts: DataFrame,
    partitions: list[tuple[int, int]],
    bloom_filter: np.ndarray,
    rule: ContainmentRule,
) -> DataFrame:
    """Return the keys, shingles and matching MinHash values of documents with a hit in ``bloom_filter``.

    Each partition is a ``(shingle length, capacity)`` pair. All full-length shingles are returned. Shorter shingles
    are returned only if they pass the filter, since the rest cannot match an item.
    """
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 1 << 19):
            words = hash_words(block["text"], lower_case=True)
            full_shingles = _hash_shingles(words, rule.shingle_words, rule)
            hits: dict[int, set[int]] = {}
            short_shingles: dict[int, set[int]] = {}
            for length, capacity in partitions:
                partition_shingles = (
                    full_shingles
                    if length == rule.shingle_words
                    else _hash_shingles(words, length, rule)
                )
                window_rows, window_starts = _split_into_windows(
                    partition_shingles, capacity
                )
                for multiplier in rule.hash_functions(capacity):
                    minhashes = np.minimum.reduceat(
                        partition_shingles.hashes * multiplier, window_starts
                    )
                    for window in _probe_bloom_filter(
                        broadcast_filter.value, minhashes
                    ):
                        hits.setdefault(window_rows[window], set()).add(
                            minhashes[window]
                        )
                        if length < rule.shingle_words:
                            short_shingles.setdefault(window_rows[window], set()).add(
                                partition_shingles.hashes[window]
                            )
            if hits:
                shingles = _to_hash_list_array(
                    [
                        np.append(
                            _get_row_shingles(full_shingles, row),
                            np.fromiter(short_shingles.get(row, ()), np.uint64),
                        )
                        for row in hits
                    ]
                )
                minhash_lists = _to_hash_list_array(
                    [
                        np.array(list(minhashes), np.uint64)
                        for minhashes in hits.values()
                    ]
                )
                keys = block.select(KEY_COLUMNS).take(list(hits))
                yield keys.append_column("shingles", shingles).append_column(
                    "minima", minhash_lists
                )

    return texts.mapInArrow(sketch_batches, f"{KEY_SCHEMA}, {_SKETCH_SCHEMA}")


def _hash_shingles(
    words: HashSequences, length: int, rule: ContainmentRule
) -> HashSequences:
    # Shingle hashes are built from overlapping halves, so "a b c" and "a b b c" would collide without the length term.
    hashes, offsets = hash_shingles(words, length)
    return HashSequences(hashes + (rule.shingle_words - length), offsets)


def _get_row_shingles(shingles: HashSequences, row: int) -> np.ndarray:
    return shingles.hashes[shingles.offsets[row] : shingles.offsets[row + 1]]


def _split_into_windows(
    shingles: HashSequences, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into windows of ``capacity`` shingles. Return each window's row index and start offset."""
    counts = -(-np.diff(shingles.offsets) // capacity)
    rows = group_indices(counts)
    return rows, shingles.offsets[rows] + capacity * ranges(
        np.zeros_like(counts), counts
    )


def _to_hash_list_array(lists: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate([np.empty(0, np.uint64), *lists]).view(np.int64)
    return to_list_array(np.array([len(hashes) for hashes in lists], np.int64), values)


def _build_bloom_filter(index: DataFrame, num_values: int) -> np.ndarray:
    num_bits = min(
        1 << (max(num_values, 1) * _FILTER_BITS_PER_VALUE - 1).bit_length(),
        _MAX_FILTER_BITS,
    )
    bit_positions = [
        F.shiftrightunsigned("minimum", shift).bitwiseAND(num_bits - 1)
        for shift in _FILTER_SHIFTS
    ]
    nonzero_words = (
        index.select(F.explode(F.array(*bit_positions)).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _probe_bloom_filter(bitset: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices of the ``values`` that may be in the Bloom filter."""
    candidates = np.arange(len(values))
    for shift in _FILTER_SHIFTS:
        bit_positions = ((values[candidates] >> shift) & (64 * len(bitset) - 1)).view(
            np.int64
        )
        candidates = candidates[
            (bitset[bit_positions >> 6] >> (bit_positions & 63)) & 1 == 1
        ]
    return candidates
