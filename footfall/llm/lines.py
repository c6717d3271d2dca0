"""Remove boilerplate, meaning lines shared by many documents. Supports incremental inserts and deletes.

A reference count table holds the exact number of documents that contain each line. Lines at or above the threshold
are also stored in sharded cuckoo filters, which tasks use as a prefilter to avoid shuffling ordinary lines. Deleting
documents decrements the counts. Lines that fall below the threshold are removed from the filters and are no longer
stripped from the remaining documents.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import cuckoo
from footfall.llm.arrays import to_list_array, group_indices, ranges
from footfall.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_results,
    avoid_broadcast,
    join_salted,
    key_columns,
    select_keyed_texts,
    text_string,
)
from footfall.llm.steps import materialize, materialize_with_metric, stores_result
from footfall.llm.words import iter_text_blocks
from footfall.sources import files
from footfall.sources.tables import create_small_dataframe

# Maximum total size of the broadcast filters. Lines in shards beyond this limit go straight to the exact count lookup.
BROADCAST_BYTES = 64 * 1024 * 1024

# A line is identified by the 128-bit hash of its key. One half selects the shard and the other is the filter key.
_LINE_HASH_COLUMNS = ["high", "low"]
_BLANK_LINE_HASH = np.frombuffer(xxhash.xxh3_128_digest(b""), np.int64)
_TABLE_SCHEMAS = {
    "members": f"{KEY_SCHEMA}, lines array<struct<high: bigint, low: bigint>>",
    "references": "high bigint, low bigint, documents bigint",
    "filters": "shard bigint, slots binary",
}


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of the lines in a set of documents. Updates return a new index and leave this one usable.

    A line's key is the line trimmed of ASCII whitespace and ASCII-lowercased. A non-empty key that occurs in at
    least ``min_documents`` documents is boilerplate.

    ``members`` lists each document's keys, ``references`` holds signed deltas that sum to each key's document count,
    and ``filters`` has one cuckoo filter per shard. The first two are updated incrementally rather than rewritten.
    """

    members: DataFrame
    references: DataFrame
    filters: DataFrame
    min_documents: int
    shards: int

    @classmethod
    def empty(
        cls, spark: SparkSession, min_documents: int = 10, shards: int = 256
    ) -> Self:
        """Create an empty index. A task holds all of a shard's boilerplate keys, so use one shard per million keys."""
        if min_documents < 1:
            raise ValueError("min_documents must be at least 1")
        tables = {
            name: create_small_dataframe(spark, [], schema)
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**tables, min_documents=min_documents, shards=shards)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load an index that ``save`` wrote to ``location``."""
        settings = json.loads(
            files.read_text(spark, files.join(location, "index.json"))
        )
        return cls(
            **{
                name: spark.read.parquet(files.join(location, name))
                for name in _TABLE_SCHEMAS
            },
            **settings,
        )

    def save(self, location: str) -> None:
        """Compact the index and write it to a new ``location``. A partial write cannot be loaded."""
        compacted = replace(
            self,
            references=_sum_reference_counts(self.references).filter(
                F.col("documents") > 0
            ),
        )
        for name in _TABLE_SCHEMAS:
            materialize(getattr(compacted, name), files.join(location, name))
        settings = json.dumps(
            {"min_documents": self.min_documents, "shards": self.shards}
        )
        files.create_text(
            self.members.sparkSession, files.join(location, "index.json"), settings
        )

    def insert(self, documents: DataFrame) -> Self:
        """Add ``documents`` to the index, deduplicating by id and text within the input and against the index."""
        new_members = materialize(
            _build_line_sets(documents)
            .dropDuplicates(KEY_COLUMNS)
            .join(self.members, KEY_COLUMNS, "left_anti")
        )
        return replace(
            self._recount(new_members, 1), members=self.members.unionByName(new_members)
        )

    def delete(self, doc_ids: DataFrame) -> Self:
        """Remove the documents listed in the ``doc_id`` column from the index. Unknown ids are ignored."""
        doc_keys = doc_ids.select(key_columns()[0])
        deleted_members = materialize(
            self.members.join(doc_keys, "doc_key", "left_semi")
        )
        return replace(
            self._recount(deleted_members, -1),
            members=self.members.join(deleted_members, KEY_COLUMNS, "left_anti"),
        )

    def clean(self, documents: DataFrame) -> DataFrame:
        """Return each row as ``document``, with ``n_lines``, ``dropped_lines`` (zero-based) and the cleaned ``text``.

        The documents do not have to be in the index. A null or empty text is treated as one empty line, which is
        kept. If all lines are dropped, the text becomes an empty string.
        """
        dropped_lines = F.coalesce("dropped_lines", F.array().cast("array<int>"))
        document_lines = join_results(
            documents, _boilerplate_lines(documents, self)
        ).select(
            "document",
            F.split(text_string("document.text"), "\n").alias("lines"),
            dropped_lines.alias("dropped_lines"),
        )
        retained_lines = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "dropped_lines"
        )
        cleaned_text = F.array_join(
            F.transform(
                retained_lines, lambda line_number: F.col("lines")[line_number]
            ),
            "\n",
        )
        return document_lines.select(
            "document",
            F.size("lines").cast("bigint").alias("n_lines"),
            "dropped_lines",
            cleaned_text.alias("text"),
        )

    def counts_of(self, lines: DataFrame) -> DataFrame:
        """Return the exact ``documents`` count for each key in ``lines`` that the index has seen."""
        return _sum_reference_counts(
            self.references.join(
                avoid_broadcast(lines), _LINE_HASH_COLUMNS, "left_semi"
            )
        )

    def _recount(self, changed: DataFrame, sign: int) -> Self:
        deltas = materialize(
            _sum_reference_counts(
                changed.select(F.inline("lines"), F.lit(sign).alias("documents"))
            )
        )
        deltas_with_counts = deltas.join(
            self.counts_of(deltas).withColumnRenamed("documents", "before"),
            _LINE_HASH_COLUMNS,
            "left",
        )
        old_count = F.coalesce("before", F.lit(0))
        threshold_crossings = deltas_with_counts.filter(
            (old_count >= self.min_documents)
            != (old_count + F.col("documents") >= self.min_documents)
        )
        references = self.references.unionByName(deltas)

        updated_filters = self._change_filters(self.filters, threshold_crossings, sign)
        filters, overflow_count = materialize_with_metric(
            updated_filters, F.count_if(F.col("slots").isNull())
        )
        if overflow_count:
            # Fingerprints cannot be rehashed into a larger filter, so rebuild overflowed shards from the exact counts.
            overflowed_filters = filters.filter(F.col("slots").isNull())
            affected_references = self._with_shard(references).join(
                F.broadcast(overflowed_filters), "shard", "left_semi"
            )
            rebuilt_filters = self._change_filters(
                overflowed_filters,
                _sum_reference_counts(affected_references).filter(
                    F.col("documents") >= self.min_documents
                ),
                1,
            )
            filters = filters.filter(F.col("slots").isNotNull()).unionByName(
                materialize(rebuilt_filters)
            )
        return replace(self, references=references, filters=filters)

    def _change_filters(
        self, filters: DataFrame, lines: DataFrame, sign: int
    ) -> DataFrame:
        """Insert or delete ``lines`` in their shards' filters. A filter that overflows is set to null."""

        def update_filter(
            shard_key: tuple[pa.Scalar], existing: pa.Table, changed: pa.Table
        ) -> pa.Table:
            keys = np.sort(changed["low"].to_numpy())
            slots = existing["slots"][0].as_py() if existing.num_rows else None
            if slots is None:
                table = cuckoo.build(keys)
            elif sign < 0:
                cuckoo.delete(table := cuckoo.from_bytes(slots), keys)
            elif not cuckoo.insert(table := cuckoo.from_bytes(slots), keys):
                table = None
            slots = pa.array([None if table is None else table.tobytes()], pa.binary())
            return pa.table({"shard": [shard_key[0].as_py()], "slots": slots})

        lines_by_shard = self._with_shard(lines).select("shard", "low").groupBy("shard")
        return (
            filters.groupBy("shard")
            .cogroup(lines_by_shard)
            .applyInArrow(update_filter, _TABLE_SCHEMAS["filters"])
        )

    def _with_shard(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn("shard", F.pmod("high", F.lit(self.shards)))


def remove_boilerplate(documents: DataFrame, min_documents: int = 10) -> DataFrame:
    """Index ``documents`` and apply ``LineIndex.clean`` to them. Duplicate rows count as one document."""
    return (
        LineIndex.empty(documents.sparkSession, min_documents)
        .insert(documents)
        .clean(documents)
    )


@stores_result
def _boilerplate_lines(documents: DataFrame, index: LineIndex) -> DataFrame:
    candidates = materialize(
        _find_candidate_lines(select_keyed_texts(documents), index)
    )
    counts = index.counts_of(candidates.select(_LINE_HASH_COLUMNS).distinct())
    boilerplate_hashes = materialize(
        counts.filter(F.col("documents") >= index.min_documents).select(
            _LINE_HASH_COLUMNS
        )
    )
    dropped_lines = F.sort_array(F.collect_set("number")).alias("dropped_lines")
    return (
        join_salted(candidates, boilerplate_hashes, _LINE_HASH_COLUMNS, KEY_COLUMNS)
        .groupBy(KEY_COLUMNS)
        .agg(dropped_lines)
    )


def _find_candidate_lines(texts: DataFrame, index: LineIndex) -> DataFrame:
    """Return the lines that the cuckoo filters cannot rule out, which may include false positives."""
    num_shards = index.shards
    filter_sizes = np.zeros(num_shards, np.int64)
    for shard, size in index.filters.select("shard", F.octet_length("slots")).collect():
        filter_sizes[shard] = size
    num_broadcast_shards = int(
        np.searchsorted(np.cumsum(filter_sizes), BROADCAST_BYTES, "right")
    )
    tables = [cuckoo.build(np.empty(0, np.int64))] * num_shards
    for shard, slots in index.filters.filter(
        F.col("shard") < num_broadcast_shards
    ).collect():
        tables[shard] = cuckoo.from_bytes(slots)
    bucket_counts = np.array([len(table) for table in tables])
    bucket_offsets = np.cumsum(bucket_counts) - bucket_counts
    broadcast_filters = texts.sparkSession.sparkContext.broadcast(np.vstack(tables))

    def probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            row_idx, line_numbers, high, low = _hash_lines(block)
            shard = high % num_shards
            is_candidate = (shard >= num_broadcast_shards) | cuckoo.contains(
                broadcast_filters.value,
                bucket_offsets[shard],
                bucket_counts[shard],
                low,
            )
            keys = block.select(KEY_COLUMNS).take(row_idx[is_candidate]).columns
            columns = [
                *keys,
                line_numbers[is_candidate].astype(np.int32),
                high[is_candidate],
                low[is_candidate],
            ]
            yield pa.record_batch(
                columns, [*KEY_COLUMNS, "number", *_LINE_HASH_COLUMNS]
            )

    return texts.mapInArrow(
        probe_filters, f"{KEY_SCHEMA}, number int, high bigint, low bigint"
    )


def _build_line_sets(documents: DataFrame) -> DataFrame:
    def extract_distinct_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            row_idx, _, high, low = _hash_lines(block)
            lines = pa.table({"row": row_idx, "high": high, "low": low})
            lines = (
                lines.group_by(lines.column_names, use_threads=False)
                .aggregate([])
                .sort_by("row")
            )
            lengths = np.bincount(lines["row"].to_numpy(), minlength=block.num_rows)
            line_hashes = pa.StructArray.from_arrays(
                [lines[column].to_numpy() for column in _LINE_HASH_COLUMNS],
                _LINE_HASH_COLUMNS,
            )
            yield block.select(KEY_COLUMNS).append_column(
                "lines", to_list_array(lengths, line_hashes)
            )

    return select_keyed_texts(documents).mapInArrow(
        extract_distinct_hashes, _TABLE_SCHEMAS["members"]
    )


def _hash_lines(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the row index, line number, and high and low halves of the key hash for each non-blank line."""
    lines_per_text = [text.lower().split(b"\n") for text in block["text"].to_pylist()]
    digests = b"".join(
        [
            xxhash.xxh3_128_digest(line.strip())
            for lines in lines_per_text
            for line in lines
        ]
    )
    hashes = np.frombuffer(digests, np.int64).reshape(-1, 2)
    counts = np.array([len(lines) for lines in lines_per_text])
    non_blank = (hashes != _BLANK_LINE_HASH).any(axis=1)
    return (
        group_indices(counts)[non_blank],
        ranges(np.zeros_like(counts), counts)[non_blank],
        hashes[non_blank, 0],
        hashes[non_blank, 1],
    )


def _sum_reference_counts(references: DataFrame) -> DataFrame:
    return references.groupBy(_LINE_HASH_COLUMNS).agg(
        F.sum("documents").alias("documents")
    )
