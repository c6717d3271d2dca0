"""Remove passages that appear in an earlier document, found by repeatedly doubling the window length.

A long window can only repeat if the shorter windows inside it do. The search therefore starts with short windows and
doubles the length only where a window occurs in at least two documents. It stops when no candidates remain or the
full length is reached. Below the full length, each candidate is represented by its anchor (minimizer), the
sub-window with the smallest hash. This misses no duplicates and shuffles only a few records per hundred words.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    flatten_struct_lists,
    group,
    merge_spans,
    to_span_array,
    hash_tuples,
)
from footfall.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    SPANS_TYPE,
    join_results,
    avoid_broadcast,
    select_keyed_texts,
    total_span_length,
    text_bytes,
    total,
)
from footfall.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShardedRecords,
    Exchange,
    Shard,
    as_table,
    choose_shard_count,
)
from footfall.llm.steps import materialize, materialize_with_metric, stores_result
from footfall.llm.words import (
    group_windows_by_anchor,
    iter_text_blocks,
    hash_windows,
    hash_words,
)

_BYTES_PER_WORD = 5


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, first_length: int | None = None
) -> DataFrame:
    """Return each row as ``document``, with ``n_words``, the ``removed`` word spans and the remaining ``text``.

    A word is removed if it lies in ``window`` consecutive words that also appear in a document with a smaller id.
    Words are compared exactly, whitespace is ignored, and all windows are matched against the original input. The
    search starts at ``first_length`` words (a quarter of the window by default), which only affects performance.

    The remaining text keeps its original whitespace. Null text has no words. Rows with the same id are not
    deduplicated against each other, so duplicate rows and repeats within a text are preserved. Null ids sort last.
    """
    spans_df = _repeated_spans(
        select_keyed_texts(documents),
        window,
        min(first_length or ceil(window / 4), window),
    )

    @F.arrow_udf("n_words bigint, text binary")
    def remove_spans_udf(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
        rows = [
            _remove_spans(text.as_py(), spans.as_py())
            for text, spans in zip(texts, removed_spans, strict=True)
        ]
        return pa.array(
            rows, pa.struct([("n_words", pa.int64()), ("text", pa.binary())])
        )

    annotated_df = join_results(documents, spans_df).withColumn(
        "removed", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )
    return annotated_df.withColumn(
        "rest", remove_spans_udf(text_bytes("document.text"), "removed")
    ).select(
        "document",
        "rest.n_words",
        "removed",
        F.col("rest.text").cast("string").alias("text"),
    )


@stores_result
def _repeated_spans(texts: DataFrame, window: int, length: int) -> DataFrame:
    full_text_spans = F.array(F.struct(F.lit(0), F.octet_length("text"))).cast(
        SPANS_TYPE
    )
    candidates_df = texts.withColumn("spans", full_text_spans)
    n_positions = total(texts, F.octet_length("text")) / _BYTES_PER_WORD
    while length < window:
        spans_df = _search_level(candidates_df, length, window, n_positions)
        spans_df, n_positions = materialize_with_metric(
            spans_df, F.sum(total_span_length("spans"))
        )
        if not n_positions:
            return spans_df
        candidates_df = materialize(
            candidates_df.drop("spans").join(avoid_broadcast(spans_df), KEY_COLUMNS)
        )
        length = min(2 * length, window)
    return _search_level(candidates_df, window, window, n_positions)


def _search_level(
    candidates_df: DataFrame, length: int, window: int, n_positions: float
) -> DataFrame:
    """Run one level of the search over the full-length windows that start within the candidates' ``spans``.

    Below the full length, return the ``spans`` of start positions that are still candidates. At the full length,
    return the ``spans`` of words to remove.
    """
    is_last_level = length == window
    choices = window - length + 1
    n_shards = choose_shard_count(
        candidates_df.sparkSession, 2 * n_positions / (choices + 1)
    )
    anchor_exchange = Exchange(n_shards, columns=6)
    document_exchange = Exchange(n_shards, columns=4)

    def build_anchor_records(block: pa.RecordBatch) -> ShardedRecords:
        words = hash_words(block["text"], lower_case=False)
        rows, starts, ends = flatten_struct_lists(block["spans"])
        ends = np.minimum(ends, np.diff(words.offsets)[rows] - window + 1)
        rows, starts, ends = (values[starts < ends] for values in (rows, starts, ends))
        hashes = hash_windows(words.hashes, length)
        runs = group_windows_by_anchor(
            hashes, choices, words.offsets[rows] + starts, words.offsets[rows] + ends
        )
        rows, hashes = rows[runs.span], hashes[runs.anchor_at]
        keys = as_table(*(block[name].to_numpy()[rows] for name in KEY_COLUMNS))

        # The last level shards by a second hash, so a false match requires both hashes to collide.
        shard_keys = (
            hash_windows(words.hashes, length, seed=1)[runs.anchor_at]
            if is_last_level
            else hashes
        )
        # Only the earliest document with each hash in a block needs a global check. The others are known duplicates,
        # so shard them by document key to avoid hot keys.
        has_earlier, is_local_match = _flag_duplicates(hashes, keys[0], is_last_level)
        table = as_table(
            hashes,
            is_local_match,
            *keys,
            runs.start - words.offsets[rows],
            runs.end - runs.start,
        )
        return np.where(has_earlier, hash_tuples(keys), shard_keys), table

    def send_anchor_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return anchor_exchange.send(
            map(build_anchor_records, iter_text_blocks(batches))
        )

    def select_matches(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
        tables = (shard.table() for shard in shards)
        matches = (
            table[
                2:,
                (table[1] == 1)
                | _flag_duplicates(table[0], table[2], is_last_level)[1],
            ]
            for table in tables
        )
        return document_exchange.send(
            (hash_tuples(table[:2]), table) for table in matches
        )

    def merge_document_spans(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
        for shard in shards:
            doc_key, text_key, start, count = table = shard.table()
            first_indices, rows = group(hash_tuples(table[:2]))
            spans = to_span_array(
                len(first_indices),
                *merge_spans(rows, start, start + count + is_last_level * (window - 1)),
            )
            yield pa.record_batch(
                [doc_key[first_indices], text_key[first_indices], spans],
                [*KEY_COLUMNS, "spans"],
            )

    matches_df = anchor_exchange.receive(
        candidates_df.mapInArrow(send_anchor_records, SHUFFLE_BLOCK_SCHEMA),
        select_matches,
        SHUFFLE_BLOCK_SCHEMA,
    )
    return document_exchange.receive(
        matches_df, merge_document_spans, f"{KEY_SCHEMA}, spans {SPANS_TYPE}"
    )


def _flag_duplicates(
    hashes: np.ndarray, doc_keys: np.ndarray, is_last_level: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each hash occurs in an earlier document, and whether its record counts as a match.

    At the last level, only records from later documents match. Earlier levels also need the earliest document's records.
    """
    first_indices, group_ids = group(hashes)
    min_doc_keys = doc_keys[first_indices]
    np.minimum.at(min_doc_keys, group_ids, doc_keys)
    has_earlier = doc_keys > min_doc_keys[group_ids]
    is_shared = (
        np.bincount(group_ids[has_earlier], minlength=len(first_indices))[group_ids] > 0
    )
    return has_earlier, has_earlier if is_last_level else is_shared


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> tuple[int, bytes]:
    """Return the original word count, and ``text`` without the words in ``spans`` or their trailing whitespace."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == ord(" ")) | (data - ord("\t") <= 4)
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    bounds = [
        0,
        *(word_starts[position] for span in spans for position in span.values()),
        len(text),
    ]
    return len(word_starts) - 1, b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
