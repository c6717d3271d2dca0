"""Remove long byte substrings that occur more than once in the corpus, using suffix arrays over bounded shards.

The corpus is too large for one suffix array, but it is enough to send equal windows to the same shard. Each window
has an anchor, a substring selected by content alone. Windows whose anchor occurs once cannot repeat and are filtered
out. The rest are partitioned by anchor, and ``bwt`` finds the byte-exact duplicates within each shard.

A hot anchor that is too frequent for one shard is salted across several. Each of them finds its local duplicates
and forwards one copy of each distinct window to the next round. Each round uses a longer anchor, up to the whole window.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_struct_lists,
    to_list_array,
    merge_spans,
    group_indices,
    ranges,
    to_span_array,
    is_run_start,
)
from footfall.llm.bwt import find_first_equal_windows
from footfall.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    SPANS_TYPE,
    join_results,
    avoid_broadcast,
    select_keyed_texts,
    text_bytes,
)
from footfall.llm.parcels import map_groups
from footfall.llm.steps import materialize, materialize_with_metric, stores_result
from footfall.llm.words import group_windows_by_anchor, raw_bytes, iter_text_blocks
from footfall.operators.lookup import join_large_lookup

# Texts are split into excerpts of this many windows. An anchor is rare if it has at most RARE_PIECES runs of windows,
# so the shard for an excerpt's rare anchors holds at most about that many excerpts. Other anchors get one shard per
# SHARD_BYTES.
EXCERPT_WINDOWS = 1 << 14
RARE_PIECES = 32
SHARD_BYTES = 1 << 17

_POSITION_COLUMNS = [*KEY_COLUMNS, "offset"]
_POSITION_SCHEMA = f"{KEY_SCHEMA}, offset bigint"


def remove_repeated_bytes(documents: DataFrame, length: int = 400) -> DataFrame:
    """Return each row as ``document``, with ``n_bytes``, the ``removed`` byte spans and the ``kept`` bytes.

    A byte is removed if it lies in a window of ``length`` bytes that also occurs at any other position, including in
    the same text. All occurrences are removed, even the first. Windows may overlap, never cross texts, and are matched
    against the original input. A span can end inside a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty. Ids are ignored, and duplicate rows count as separate occurrences.
    """
    text = text_bytes("document.text")
    n_bytes = F.octet_length(text_bytes("document.text"))
    annotated_df = join_results(
        documents, _repeated_spans(select_keyed_texts(documents), length)
    )
    annotated_df = annotated_df.withColumn(
        "removed", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )
    gap_starts = F.array_prepend("removed.end", 0)
    gap_ends = F.array_append("removed.start", n_bytes)
    gaps = F.transform(
        F.array(text),
        lambda data: F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.substring(data, start + 1, end - start),
        ),
    )[0]
    kept_bytes = F.array_join(gaps.cast("array<string>"), "").cast("binary")
    return annotated_df.select(
        "document",
        n_bytes.cast("bigint").alias("n_bytes"),
        "removed",
        kept_bytes.alias("kept"),
    )


@stores_result
def _repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    offsets = F.sequence(
        F.lit(0).cast("bigint"), F.octet_length("text") - length, F.lit(EXCERPT_WINDOWS)
    )
    excerpts = (
        texts.filter(F.octet_length("text") >= length)
        .withColumn("offset", F.explode(offsets))
        .select(
            *_POSITION_COLUMNS,
            F.substring(
                "text", F.col("offset") + 1, EXCERPT_WINDOWS + length - 1
            ).alias("text"),
        )
    )
    chunk_dfs, duplicate_dfs = [], []
    for choices in (length // 2 + 1, length // 20 + 1, 1):
        chunk_dfs.append(_route(excerpts, length, choices))
        results_df, n_forwarded = materialize_with_metric(
            _search_shards(chunk_dfs[-1], length), F.sum(F.size("passed_on"))
        )
        duplicate_dfs.append(
            results_df.select("digest", "spans").filter(F.size("spans") > 0)
        )
        excerpts = results_df.select(*KEY_COLUMNS, F.inline("passed_on"))
        if not n_forwarded:
            break

    chunks_df, duplicates_df = (
        reduce(DataFrame.unionByName, dfs) for dfs in (chunk_dfs, duplicate_dfs)
    )
    span = F.struct(
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end"))
    )
    positions_df = chunks_df.select(
        *_POSITION_COLUMNS, F.unhex(F.sha2("text", 256)).alias("digest")
    )
    document_spans_df = (
        join_large_lookup(positions_df, duplicates_df, ["digest"])
        .select(*_POSITION_COLUMNS, F.inline("spans"))
        .groupBy(KEY_COLUMNS)
        .agg(F.collect_set(span).alias("spans"))
    )

    def merge_document_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = to_span_array(
                batch.num_rows, *merge_spans(*flatten_struct_lists(batch["spans"]))
            )
            yield batch.select(KEY_COLUMNS).append_column("spans", spans)

    return document_spans_df.mapInArrow(
        merge_document_spans, f"{KEY_SCHEMA}, spans {SPANS_TYPE}"
    )


@stores_result
def _route(excerpts: DataFrame, length: int, choices: int) -> DataFrame:
    """Extract the chunks of ``excerpts`` whose anchors occur more than once and assign each a ``shard``."""
    runs_df = materialize(_split_by_anchor(excerpts, length, choices))
    total_bytes = F.sum(F.col("end") - F.col("start") + length)
    # Route rare anchors to the shard of an excerpt that contains them, so a copied passage stays in one chunk.
    is_rare = F.count("*") <= RARE_PIECES
    anchors_df = runs_df.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences"),
        F.when(is_rare, F.min(F.xxhash64(*_POSITION_COLUMNS)))
        .otherwise(F.col("anchor"))
        .alias("home"),
        F.when(is_rare | F.lit(choices == 1), 1)
        .otherwise(F.ceil(total_bytes / SHARD_BYTES))
        .alias("parts"),
    )
    repeated_anchors_df = materialize(
        anchors_df.filter(F.col("occurrences") > 1).drop("occurrences")
    )
    # An odd id marks a salted shard, which holds only some of its anchor's windows.
    shard = F.shiftleft(F.xxhash64("home", F.col("lot") % F.col("parts")), 1) + (
        F.col("parts") > 1
    ).cast("int")
    sorted_runs = F.sort_array(
        F.collect_set(F.struct("start", "end", shard.alias("shard")))
    ).alias("pieces")
    candidates_df = materialize(
        join_large_lookup(runs_df, repeated_anchors_df, ["anchor"])
        .groupBy(_POSITION_COLUMNS)
        .agg(sorted_runs)
    )

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 1 << 17):
            data, offsets = raw_bytes(block["text"])
            rows, starts, ends, shards = flatten_struct_lists(block["pieces"])
            is_chunk_start = is_run_start(rows, shards) | (starts != np.roll(ends, 1))
            rows = rows[is_chunk_start]
            starts = starts[is_chunk_start]
            ends = ends[np.roll(is_chunk_start, -1)] + length - 1
            bounds = zip(offsets[rows] + starts, offsets[rows] + ends, strict=True)
            texts = pa.array(
                [data[start:end].tobytes() for start, end in bounds], pa.binary()
            )
            position_arrays = [
                *block.select(KEY_COLUMNS).take(rows).columns,
                block["offset"].to_numpy()[rows] + starts,
            ]
            yield pa.record_batch(
                [*position_arrays, texts, shards[is_chunk_start]],
                [*_POSITION_COLUMNS, "text", "shard"],
            )

    schema = f"{_POSITION_SCHEMA}, text binary, shard bigint"
    return excerpts.join(avoid_broadcast(candidates_df), _POSITION_COLUMNS).mapInArrow(
        extract_chunks, schema
    )


def _split_by_anchor(excerpts: DataFrame, length: int, choices: int) -> DataFrame:
    """Split excerpts into runs of windows that share an ``anchor``.

    The salt, ``lot``, is a hash of all the bytes in a run, so identical runs go to the same shard.
    """

    def find_anchor_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 1 << 17):
            data, offsets = raw_bytes(block["text"])
            hashes = _rolling_hashes(data, length - choices + 1)
            runs = group_windows_by_anchor(
                hashes, choices, offsets[:-1], offsets[1:] - length + 1
            )
            bounds = zip(
                runs.start.tolist(), (runs.end + length - 1).tolist(), strict=True
            )
            columns = {
                "start": runs.start - offsets[runs.span],
                "end": runs.end - offsets[runs.span],
                "anchor": hashes[runs.anchor_at].view(np.int64),
                "occurrences": runs.occurrences,
                "lot": [
                    xxhash.xxh3_64_intdigest(data[start:end]) >> 36
                    for start, end in bounds
                ],
            }
            position_arrays = block.select(_POSITION_COLUMNS).take(runs.span).columns
            yield pa.record_batch(
                [*position_arrays, *columns.values()], [*_POSITION_COLUMNS, *columns]
            )

    schema = f"{_POSITION_SCHEMA}, start bigint, end bigint, anchor bigint, occurrences bigint, lot bigint"
    return excerpts.mapInArrow(find_anchor_runs, schema)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every ``length``-byte window. A collision only makes a shard larger."""
    powers = np.cumprod(np.full(len(data), GOLDEN_RATIO_64, np.uint64))
    prefix_sums = np.append(np.uint64(0), np.cumsum(powers * data))
    n_windows = len(data) - length + 1
    return (
        (prefix_sums[length:] - prefix_sums[:n_windows])
        * powers[::-1][:n_windows]
        * pow(GOLDEN_RATIO_64, -len(data), 1 << 64)
    )


def _search_shards(chunks_df: DataFrame, length: int) -> DataFrame:
    """For each distinct chunk, keyed by ``digest``, find the ``spans`` that repeat within its shard.

    For salted shards, ``passed_on`` holds the excerpts to forward to the next round. They cover the first copy of each
    window, and each carries the position of one of its occurrences.
    """

    def search_in_batches(
        shards: Iterator[tuple[int, Iterator[dict]]],
    ) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for _, rows in shards:
            for row in rows:
                buffered_rows.append(row)
                buffered_bytes += len(row["text"])
            if buffered_bytes >= SHARD_BYTES:
                yield _search_batch(buffered_rows, length)
                buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield _search_batch(buffered_rows, length)

    position_aggs = (F.first(name).alias(name) for name in _POSITION_COLUMNS)
    distinct_df = chunks_df.groupBy("shard", "text").agg(
        F.count("*").alias("copies"), *position_aggs
    )
    schema = f"{KEY_SCHEMA}, digest binary, spans {SPANS_TYPE}, passed_on array<struct<offset: bigint, text: binary>>"
    return map_groups(distinct_df, "shard", search_in_batches, schema)


def _search_batch(rows: list[dict], length: int) -> pa.RecordBatch:
    chunks = pa.RecordBatch.from_pylist(rows)
    copies, shard, offset = (
        chunks[name].to_numpy() for name in ("copies", "shard", "offset")
    )
    data, bounds = raw_bytes(chunks["text"])
    window_counts = np.diff(bounds) - length + 1
    window_starts = ranges(bounds[:-1], window_counts)
    window_rows = group_indices(window_counts)
    first_copy = find_first_equal_windows(data, window_starts, length)

    def to_byte_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        selected_starts = window_starts[mask]
        row_indices = window_rows[mask]
        is_span_start = is_run_start(
            row_indices, selected_starts - np.arange(len(selected_starts))
        )
        starts = selected_starts - bounds[row_indices]
        return (
            row_indices[is_span_start],
            starts[is_span_start],
            starts[np.roll(is_span_start, -1)] + length,
        )

    repeated_spans = to_byte_spans(
        np.bincount(first_copy, copies[window_rows])[first_copy] > 1
    )
    row_indices, starts, ends = to_byte_spans(
        (first_copy == np.arange(len(window_starts))) & (shard % 2 == 1)[window_rows]
    )
    texts = [
        rows[i]["text"][start:end]
        for i, start, end in zip(row_indices, starts, ends, strict=True)
    ]
    excerpts = pa.StructArray.from_arrays(
        [offset[row_indices] + starts, pa.array(texts, pa.binary())], ["offset", "text"]
    )
    columns = {
        "digest": pa.array([hashlib.sha256(row["text"]).digest() for row in rows]),
        "spans": to_span_array(len(rows), *repeated_spans),
        "passed_on": to_list_array(
            np.bincount(row_indices, minlength=len(rows)), excerpts
        ),
    }
    return pa.record_batch(
        [*chunks.select(KEY_COLUMNS).columns, *columns.values()],
        [*KEY_COLUMNS, *columns],
    )
