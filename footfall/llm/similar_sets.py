"""Distributed stages of the Jaccard similarity join: candidate generation and exact verification.

Sets that are likely to form candidate pairs are packed into blocks of bounded size. The posting lists of ``segments``
reference blocks rather than sets, and two blocks are compared in a task if one probes a list containing the other.
Within the task, signatures select the set pairs to verify, so a thousand near-duplicates cost a few rows rather than
a million.

Input DataFrames have one row per distinct set: ``set_id``, ``size`` and its ascending 64-bit ``elements`` as bytes.
"""

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    find,
    find_sorted,
    group,
    group_indices,
    take_or_default,
    ranges,
    is_run_start,
    sum_last_column,
    hash_tuples,
)
from footfall.llm.documents import avoid_broadcast, total
from footfall.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    SHARD_RECORDS,
    ShardedRecords,
    Exchange,
    Shard,
    as_table,
    map_groups,
    choose_shard_count,
)
from footfall.llm.segments import (
    PostingListLengths,
    clustering_key,
    index_signatures,
    probe_signatures,
)
from footfall.llm.steps import materialize, materialize_with_metric, stores_result
from footfall.operators.components import connected_components

BLOCK_ELEMENTS = 1 << 15
_BLOCKS_PER_TASK = 2

# In the first pass, probes of a posting list with more blocks than this are matched against only one of them.
LONG_LIST = 8

# Broadcast at most this many posting list lengths, 16 bytes each. They affect probe selection but never the result.
_MAX_TRACKED_LISTS = 1 << 20
_MIN_TRACKED_LIST_LENGTH = 4

_MIXED_GROUP = -1
_EDGE_SCHEMA = "source bigint, target bigint, jaccard double"


@stores_result
def all_links(sets: DataFrame, percent: int) -> DataFrame:
    """Return one edge (``source``, ``target``, ``jaccard``) for every pair of similar sets."""
    blocks = _in_blocks(
        _with_probes(sets, percent).withColumn("group", F.lit(_MIXED_GROUP))
    )
    edges = _compare_block_pairs(
        blocks,
        materialize(_find_candidate_block_pairs(blocks, percent, None)),
        percent,
        spanning=False,
    )
    endpoints = [
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    ]
    return edges.select(*endpoints, "jaccard").distinct()


@stores_result
def spanning_links(sets: DataFrame, percent: int) -> DataFrame:
    """Return a subset of the edges in ``all_links`` with the same connected components.

    The first pass compares the blocks of a long posting list with only one of them, which connects most of a large
    cluster. The second pass processes those lists in full, but skips pairs that are already in the same component.
    """
    blocks = _in_blocks(
        _with_probes(sets, percent).withColumn("group", F.lit(_MIXED_GROUP))
    )
    is_deferred = F.col("other").isNull()
    block_pairs, deferred_count = materialize_with_metric(
        _find_candidate_block_pairs(blocks, percent, LONG_LIST), F.count_if(is_deferred)
    )
    edges = _compare_block_pairs(blocks, block_pairs, percent, spanning=True)
    if not deferred_count:
        return edges

    edges = materialize(edges)
    remaining = blocks.join(
        avoid_broadcast(block_pairs.filter(is_deferred)), "block", "left_semi"
    ).drop("group", "block")
    members = materialize(
        connected_components(edges)
        .toDF("set_id", "group")
        .join(remaining["set_id", "size"], "set_id")
    )
    large_components = (
        members.groupBy("group")
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") >= BLOCK_ELEMENTS)
    )
    groups = materialize(
        members.join(materialize(large_components), "group", "left_semi").select(
            "set_id", "group"
        )
    )
    blocks = _in_blocks(
        remaining.join(groups, "set_id", "left").fillna(_MIXED_GROUP, "group")
    )
    return edges.unionByName(
        _compare_block_pairs(
            blocks,
            materialize(_find_candidate_block_pairs(blocks, percent, None)),
            percent,
            spanning=True,
        )
    )


def _with_probes(sets: DataFrame, percent: int) -> DataFrame:
    """Add each set's probe signatures (``probes``) and clustering key (``family``)."""
    list_lengths = _collect_posting_list_lengths(sets, percent)

    def add_probe_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                _unpack_hashes(elements) for elements in batch["elements"].to_pylist()
            ]
            probes = pa.array(
                [
                    probe_signatures(member, percent, list_lengths).tobytes()
                    for member in members
                ],
                pa.binary(),
            )
            clustering_keys = np.array(
                [clustering_key(member, percent, list_lengths) for member in members],
                np.uint64,
            ).view(np.int64)
            yield batch.append_column("probes", probes).append_column(
                "family", pa.array(clustering_keys)
            )

    schema = "set_id bigint, size bigint, elements binary, probes binary, family bigint"
    return sets.select("set_id", "size", "elements").mapInArrow(
        add_probe_columns, schema
    )


def _collect_posting_list_lengths(sets: DataFrame, percent: int) -> PostingListLengths:
    exchange = Exchange(
        choose_shard_count(sets.sparkSession, 1.3 * total(sets, "size")), columns=2
    )

    def count_batch(batch: pa.RecordBatch) -> ShardedRecords:
        signatures = np.concatenate(
            [
                index_signatures(_unpack_hashes(packed), percent)
                for packed in batch[0].to_pylist()
            ]
        )
        counts = sum_last_column(as_table(signatures, np.ones_like(signatures)))
        return counts[0], counts

    def send_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return exchange.send(map(count_batch, batches))

    def sum_counts(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
        for shard in shards:
            counts = shard.summed()
            yield pa.record_batch(
                list(counts.compress(counts[1] >= _MIN_TRACKED_LIST_LENGTH, 1)),
                ["signature", "length"],
            )

    shuffle_blocks = sets.select("elements").mapInArrow(
        send_counts, SHUFFLE_BLOCK_SCHEMA
    )
    lengths = materialize(
        exchange.receive(shuffle_blocks, sum_counts, "signature bigint, length bigint")
    )
    # Safe to collect: lengths that sum to n have fewer than sqrt(2n) distinct values.
    histogram = sorted(lengths.groupBy("length").count().collect(), reverse=True)
    cutoff_index = np.searchsorted(
        np.cumsum([list_count for _, list_count in histogram]),
        _MAX_TRACKED_LISTS,
        "right",
    )
    cutoff_length = (
        histogram[cutoff_index].length if cutoff_index < len(histogram) else 0
    )
    longest = (
        lengths.filter(F.col("length") > cutoff_length).toArrow().sort_by("signature")
    )
    return PostingListLengths(
        longest["signature"].to_numpy(), longest["length"].to_numpy()
    )


@stores_result
def _in_blocks(sets: DataFrame) -> DataFrame:
    """Bucket each ``family`` and ``group`` into blocks of up to about ``BLOCK_ELEMENTS``; partition by ``block``."""
    sets = materialize(sets.withColumn("group", F.col("group").cast("bigint")))
    block_counts = materialize(
        sets.groupBy("family", "group").agg(
            F.ceil(F.sum("size") / BLOCK_ELEMENTS).alias("parts")
        )
    )
    block_id = F.xxhash64("family", "group", F.pmod(F.xxhash64("set_id"), "parts"))
    blocks = (
        sets.join(avoid_broadcast(block_counts), ["family", "group"])
        .withColumn("block", block_id)
        .drop("parts")
    )
    return blocks.repartition("block").sortWithinPartitions("block")


def _find_candidate_block_pairs(
    blocks: DataFrame, percent: int, max_list_length: int | None
) -> DataFrame:
    """Pair each ``block`` with every ``other`` block that its probes match, unless both are in the same known group.

    For a posting list with more than ``max_list_length`` blocks, only the first block is matched. Every block that
    probes such a list or appears in it is marked as deferred by a row whose ``other`` is null.
    """
    exchange = Exchange(
        choose_shard_count(blocks.sparkSession, 2 * total(blocks, "size")), columns=4
    )

    def build_entries(batch: pa.RecordBatch) -> ShardedRecords:
        indexed = [
            index_signatures(_unpack_hashes(elements), percent)
            for elements in batch["elements"].to_pylist()
        ]
        signatures = [*indexed, *map(_unpack_hashes, batch["probes"].to_pylist())]
        is_probe, row_indices = np.divmod(
            group_indices([len(hashes) for hashes in signatures]), batch.num_rows
        )
        block_columns = [
            batch[name].to_numpy()[row_indices] for name in ("group", "block")
        ]
        entries = as_table(np.concatenate(signatures), *block_columns, is_probe)
        entries = entries.take(group(hash_tuples(entries))[0], axis=1)
        return entries[0], entries

    def send_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return exchange.send(map(build_entries, batches))

    def match_shards(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(
            _match_shard_blocks(shard.table(), max_list_length) for shard in shards
        )

    shuffle_blocks = blocks.mapInArrow(send_entries, SHUFFLE_BLOCK_SCHEMA)
    return exchange.receive(
        shuffle_blocks, match_shards, "block bigint, other bigint"
    ).distinct()


def _match_shard_blocks(
    entries: np.ndarray, max_list_length: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate block pairs for one shard of (signature, group, block, is_probe) entries."""
    probes, postings = entries[:3, entries[3] == 1], entries[:3, entries[3] == 0]
    postings = postings[:, find(probes[0], postings[0]) >= 0]
    postings = postings[:, np.lexsort(postings[::-1])]
    low, high = (
        np.searchsorted(postings[0], probes[0], side) for side in ("left", "right")
    )
    if max_list_length is not None:
        is_long = high - low > max_list_length
        deferred_blocks = np.union1d(
            probes[2, is_long], postings[2, find(probes[0, is_long], postings[0]) >= 0]
        )
        yield pa.record_batch(
            {
                "block": deferred_blocks,
                "other": pa.nulls(len(deferred_blocks), pa.int64()),
            }
        )
        high[is_long] = low[is_long] + 1

    run_starts = np.flatnonzero(is_run_start(postings[0], postings[1]))
    same_group_run = np.where(
        probes[1] == _MIXED_GROUP,
        -1,
        find(hash_tuples(postings[:2, run_starts]), hash_tuples(probes[:2])),
    )
    skip_start = take_or_default(run_starts, same_group_run, high)
    skip_end = take_or_default(
        np.append(run_starts, postings.shape[1])[1:], same_group_run, high
    )
    starts = np.append(low, skip_end)
    lengths = np.append(skip_start - low, high - skip_end)
    probe_blocks = np.tile(probes[2], 2)
    for batch_indices in np.split(
        np.arange(len(starts)),
        np.flatnonzero(is_run_start(np.cumsum(lengths) // SHARD_RECORDS))[1:],
    ):
        pairs = as_table(
            np.repeat(probe_blocks[batch_indices], lengths[batch_indices]),
            postings[2, ranges(starts[batch_indices], lengths[batch_indices])],
        )
        pairs = pairs[:, pairs[0] != pairs[1]]
        yield pa.record_batch(
            list(pairs.take(group(hash_tuples(pairs))[0], axis=1)), ["block", "other"]
        )


def _compare_block_pairs(
    blocks: DataFrame, block_pairs: DataFrame, percent: int, spanning: bool
) -> DataFrame:
    """Index each block in memory, then stream its own sets and those of its candidate blocks against the index.

    To limit skew, a block whose streamed side exceeds a few blocks in size is salted, with ``rooms`` salt values.
    """
    candidate_sets = blocks.withColumnRenamed("block", "other").join(
        avoid_broadcast(block_pairs), "other"
    )
    salt_count = F.ceil(F.sum("size") / (_BLOCKS_PER_TASK * BLOCK_ELEMENTS)).alias(
        "rooms"
    )
    skewed_blocks = materialize(
        candidate_sets.groupBy("block").agg(salt_count).filter(F.col("rooms") > 1)
    )

    def add_salted_key(sets: DataFrame, salt: Column, is_streamed: bool) -> DataFrame:
        salted = (
            sets.join(skewed_blocks, "block", "left")
            .fillna(1, "rooms")
            .withColumn("room", salt)
        )
        salted_key = F.xxhash64("block", "room").alias("place")
        probes = F.when(F.lit(not is_streamed), F.col("probes")).alias("probes")
        return salted.select(
            salted_key,
            "room",
            F.lit(is_streamed).alias("visits"),
            "set_id",
            "elements",
            probes,
        )

    build_side = add_salted_key(
        blocks, F.explode(F.sequence(F.lit(0), F.col("rooms") - 1)), is_streamed=False
    )
    both_sides = build_side.unionByName(
        add_salted_key(
            candidate_sets, F.pmod(F.hash("set_id"), "rooms"), is_streamed=True
        )
    )

    def compare_groups(
        groups: Iterator[tuple[int, Iterator[dict]]],
    ) -> Iterator[pa.RecordBatch]:
        edges = []
        for _, rows in groups:
            for is_streamed, members in groupby(rows, itemgetter("visits")):
                if not is_streamed:
                    block_index = _BlockIndex(
                        members := list(members), percent, spanning
                    )
                    if len(members) == 1 or members[0]["room"]:
                        continue
                for member in members:
                    edges += block_index.links_to(member)
                    if len(edges) >= SHARD_RECORDS:
                        yield pa.RecordBatch.from_pylist(edges)
                        edges = []
        if edges:
            yield pa.RecordBatch.from_pylist(edges)

    return map_groups(both_sides, "place", compare_groups, _EDGE_SCHEMA, ("visits",))


class _BlockIndex:
    """Index of one block's sets by probe signature. If ``spanning``, edges that would form a cycle are skipped."""

    def __init__(self, members: list[dict], percent: int, spanning: bool):
        self._percent, self._spanning = percent, spanning
        self._ids = np.array([member["set_id"] for member in members])
        sets = [_unpack_hashes(member["elements"]) for member in members]
        self._elements = np.concatenate(sets)
        self._sizes = np.array([len(elements) for elements in sets])
        self._starts = np.cumsum(self._sizes) - self._sizes
        probes = [_unpack_hashes(member["probes"]) for member in members]
        order = np.argsort(signatures := np.concatenate(probes))
        self._probes = signatures[order]
        self._probers = group_indices([len(hashes) for hashes in probes])[order]
        self._trees = np.arange(len(members))

    def links_to(self, member: dict) -> list[dict]:
        elements = _unpack_hashes(member["elements"])
        signatures = index_signatures(elements, self._percent)
        low, high = (
            np.searchsorted(self._probes, signatures, side)
            for side in ("left", "right")
        )
        hits = np.bincount(
            self._probers[ranges(low, high - low)], minlength=len(self._ids)
        )
        candidates = np.flatnonzero((hits > 0) & (self._ids != member["set_id"]))

        sizes = self._sizes[candidates]
        is_common = (
            find_sorted(
                elements, self._elements[ranges(self._starts[candidates], sizes)]
            )
            >= 0
        )
        intersection_sizes = np.bincount(
            group_indices(sizes)[is_common], minlength=len(candidates)
        )
        union_sizes = sizes + len(elements) - intersection_sizes
        matches = np.flatnonzero(
            100 * intersection_sizes >= self._percent * union_sizes
        )
        if self._spanning and len(matches):
            components, first_indices = np.unique(
                self._trees[candidates[matches]], return_index=True
            )
            self._trees[np.isin(self._trees, components)] = components[0]
            matches = matches[first_indices]
        return [
            {
                "source": int(self._ids[candidates[i]]),
                "target": member["set_id"],
                "jaccard": intersection_sizes[i] / union_sizes[i],
            }
            for i in matches
        ]


def _unpack_hashes(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint64)
