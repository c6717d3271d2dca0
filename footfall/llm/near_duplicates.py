"""Detect and cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased. A
shorter document has its whole word sequence as a single shingle, and a document without words has an empty set and
matches nothing. Shingles are compared by 64-bit hashes.

Two lossless optimizations keep the ``similar_sets`` join small. Documents that share too few shingles with the rest
of the corpus to reach the threshold are pruned, and identical sets are deduplicated before the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import group, mix64, is_run_start, sum_last_column
from footfall.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_results,
    doc_id_from_key,
    avoid_broadcast,
    join_salted,
    select_keyed_texts,
    wrap_documents,
)
from footfall.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShardedRecords,
    Exchange,
    Shard,
    as_table,
    choose_shard_count,
)
from footfall.llm.similar_sets import all_links, spanning_links
from footfall.llm.steps import materialize, stores_result
from footfall.llm.words import hash_shingles, iter_text_blocks, hash_words
from footfall.operators.components import connected_components

_BYTES_PER_SHINGLE = 7


@dataclass(frozen=True)
class SimilarityRule:
    """Two documents match if the Jaccard similarity of their shingle sets is at least ``percent`` / 100."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")


def group_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return each row as ``document``, with ``n_shingles`` and ``component_id``, its connected component's minimum id.

    A null or empty text forms its own component. The similarity threshold is inclusive, and duplicate rows share a
    component. Null ids sort last, so ``component_id`` is null only if no member has an id.
    """
    components = _leaders(select_keyed_texts(documents), rule)
    return join_results(
        documents,
        components.select(
            *KEY_COLUMNS,
            "n_shingles",
            doc_id_from_key("leader.doc_key").alias("component_id"),
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the row with the minimum id in each connected component, unchanged. Ties keep a single row."""
    representatives = _leaders(select_keyed_texts(documents), rule).filter(
        F.col("leader") == F.struct(*KEY_COLUMNS)
    )
    return (
        wrap_documents(documents)
        .join(avoid_broadcast(representatives), KEY_COLUMNS, "left_semi")
        .dropDuplicates(KEY_COLUMNS)
        .select("document.*")
    )


def find_similar_pairs(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return matching pairs as ``doc_id``, ``other_id`` (never the smaller id) and their ``jaccard`` similarity.

    Documents with identical sets are represented by the one with the minimum key. The others are paired only with it,
    with similarity 1. All matches between distinct sets are returned, so a large cluster produces very many rows.
    """
    profiles = _profiles(select_keyed_texts(documents), rule)
    distinct_sets = _deduplicate_sets(profiles)
    edges = all_links(distinct_sets, rule.percent)
    for endpoint in ("source", "target"):
        edges = edges.join(
            distinct_sets.select(
                F.col("set_id").alias(endpoint),
                F.col("leader").alias(f"{endpoint}_key"),
            ),
            endpoint,
        )
    duplicate_edges = (
        join_salted(
            profiles, distinct_sets.select("digest", "leader"), ["digest"], KEY_COLUMNS
        )
        .filter(F.col("leader") != F.struct(*KEY_COLUMNS))
        .select(
            F.col("leader").alias("source_key"),
            F.struct(*KEY_COLUMNS).alias("target_key"),
            F.lit(1.0).alias("jaccard"),
        )
        .distinct()
    )
    ordered_keys = {
        "first": F.least("source_key", "target_key"),
        "second": F.greatest("source_key", "target_key"),
    }
    pairs = (
        edges.select(duplicate_edges.columns)
        .unionByName(duplicate_edges)
        .withColumns(ordered_keys)
    )
    id_columns = [
        doc_id_from_key("first.doc_key").alias("doc_id"),
        doc_id_from_key("second.doc_key").alias("other_id"),
    ]
    return pairs.select(*id_columns, "jaccard")


@stores_result
def _leaders(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return ``n_shingles`` and ``leader``, the minimum key in the connected component, per ``KEY_COLUMNS``."""
    profiles = _profiles(texts, rule)
    distinct_sets = _deduplicate_sets(profiles)
    components = connected_components(spanning_links(distinct_sets, rule.percent)).toDF(
        "set_id", "component"
    )
    labelled = distinct_sets.join(components, "set_id", "left")
    labelled = materialize(
        labelled.select(
            "digest", "leader", F.coalesce("component", "set_id").alias("component")
        )
    )
    component_leaders = materialize(
        labelled.groupBy("component").agg(F.min("leader").alias("leader"))
    )
    leaders_by_digest = materialize(
        join_salted(
            labelled.drop("leader"), component_leaders, ["component"], ["digest"]
        ).select("digest", "leader")
    )

    joined = join_salted(profiles, leaders_by_digest, ["digest"], KEY_COLUMNS).select(
        *KEY_COLUMNS, "n_shingles", "leader"
    )
    singletons = profiles.filter(F.col("digest").isNull()).select(
        *KEY_COLUMNS, "n_shingles", F.struct(*KEY_COLUMNS).alias("leader")
    )
    return joined.unionByName(singletons).distinct()


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    candidates = profiles.filter(F.col("digest").isNotNull()).withColumnRenamed(
        "n_shingles", "size"
    )
    distinct_sets = candidates.groupBy("digest", "size", "elements").agg(
        F.min(F.struct(*KEY_COLUMNS)).alias("leader")
    )
    return materialize(
        distinct_sets.withColumn("set_id", F.monotonically_increasing_id())
    )


@stores_result
def _profiles(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each text's ``n_shingles`` and its set's ``elements`` and ``digest``, both null if it cannot match."""

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingle_sets = _build_shingle_sets(block, rule)
            candidate_sets = [
                (
                    shingles.tobytes()
                    if 0 < rule.percent * len(shingles) <= 100 * shared_count
                    else None
                )
                for shingles, shared_count in zip(
                    shingle_sets, block["shared"].fill_null(0).to_pylist(), strict=True
                )
            ]
            sizes = pa.array([len(shingles) for shingles in shingle_sets], pa.int64())
            profiles = block.select(KEY_COLUMNS).append_column("n_shingles", sizes)
            yield profiles.append_column(
                "elements", pa.array(candidate_sets, pa.binary())
            )

    texts_with_counts = texts.join(
        avoid_broadcast(_shared_shingles(texts, rule)), "doc_key", "left"
    )
    profiles = texts_with_counts.mapInArrow(
        build_profiles, f"{KEY_SCHEMA}, n_shingles bigint, elements binary"
    )
    return profiles.withColumn("digest", F.unhex(F.sha2("elements", 256)))


@stores_result
def _shared_shingles(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return, per ``doc_key``, an upper bound on the number of its shingles that also occur in other rows.

    Half of a shingle's hash selects the shard and only the other half is shuffled; collisions only raise the bound.
    """
    spark = texts.sparkSession
    total_bytes, row_count = texts.agg(
        F.sum(F.octet_length("text")), F.count("*")
    ).first()
    shingle_exchange = Exchange(
        choose_shard_count(spark, (total_bytes or 0) / _BYTES_PER_SHINGLE), columns=3
    )
    document_exchange = Exchange(choose_shard_count(spark, row_count), columns=2)

    def partition_shingles(block: pa.RecordBatch) -> ShardedRecords:
        shingle_sets = _build_shingle_sets(block, rule)
        shingles = np.concatenate(shingle_sets)
        doc_keys = np.repeat(
            block["doc_key"].to_numpy(),
            [len(shingle_set) for shingle_set in shingle_sets],
        )
        # Send one occurrence per block to the shingle's shard. The rest are known to be shared, so spread them by doc_key.
        representative_indices, group_ids = group(shingles)
        shard_keys = mix64(doc_keys)
        shard_keys[representative_indices] = shingles[representative_indices] >> 32
        return shard_keys, as_table(
            shingles & 0xFFFFFFFF, doc_keys, np.bincount(group_ids)[group_ids] > 1
        )

    def send_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return shingle_exchange.send(map(partition_shingles, iter_text_blocks(batches)))

    def count_shared(shard: Shard) -> ShardedRecords:
        shingles, doc_keys, shared_in_block = shard.table()
        group_ids = group(shingles)[1]
        matched_doc_keys = doc_keys[
            (shared_in_block == 1) | (np.bincount(group_ids)[group_ids] > 1)
        ]
        counts = sum_last_column(
            as_table(matched_doc_keys, np.ones_like(matched_doc_keys))
        )
        return mix64(counts[0]), counts

    def send_counts(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
        return document_exchange.send(map(count_shared, shards))

    def sum_counts(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(shard.summed()), ["doc_key", "shared"])
            for shard in shards
        )

    partial_counts = shingle_exchange.receive(
        texts.mapInArrow(send_shingles, SHUFFLE_BLOCK_SCHEMA),
        send_counts,
        SHUFFLE_BLOCK_SCHEMA,
    )
    return document_exchange.receive(
        partial_counts, sum_counts, "doc_key bigint, shared bigint"
    )


def _build_shingle_sets(
    block: pa.RecordBatch, rule: SimilarityRule
) -> list[np.ndarray]:
    words = hash_words(block["text"], lower_case=True)
    shingles = hash_shingles(words, rule.shingle_words)
    shingle_sets = []
    for (word_start, word_end), (shingle_start, shingle_end) in zip(
        pairwise(words.offsets), pairwise(shingles.offsets), strict=True
    ):
        if 0 < word_end - word_start < rule.shingle_words:
            shingle_sets.append(
                np.array(
                    [
                        xxhash.xxh3_64_intdigest(
                            words.hashes[word_start:word_end].tobytes()
                        )
                    ],
                    np.uint64,
                )
            )
        else:
            sorted_hashes = np.sort(shingles.hashes[shingle_start:shingle_end])
            shingle_sets.append(sorted_hashes[is_run_start(sorted_hashes)])
    return shingle_sets
