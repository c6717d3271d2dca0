"""Compute exact whole-text token counts without encoding a very long text in a single call.

A long text is split into overlapping chunks, which are distributed across the cluster and encoded with offsets. A
split can change nearby tokens, so adjacent chunks are merged at a position where both start a unit (a pre-token): a
span that the tokenizer splits off and encodes independently. Units are found left to right with no lookbehind, so from
a shared unit boundary onward, the right chunk's encoding is the continuation of the left chunk's. The first chunk
starts at the beginning of the text, so by induction the merged encoding equals that of the whole text. If two chunks
share no boundary, the text is retried with a larger overlap, in the worst case as a single chunk.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import group_indices, is_run_start, sum_by_group
from footfall.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    avoid_broadcast,
    key_columns,
    text_string,
    wrap_documents,
)
from footfall.llm.parcels import iter_rows
from footfall.llm.steps import materialize, materialize_with_metric, stores_result
from footfall.llm.words import iter_text_blocks

_OVERLAP_GROWTH_FACTOR = 4
_MAX_CACHED_WORDS = 1 << 20
_WORDS_PER_CALL = 2048

# A unit boundary is safe only at least this many characters and units from a chunk edge, because chunking may have
# split a special token, a run of combining marks or the lookahead of a split pattern.
_MARGIN_CHARS = 16
_MARGIN_UNITS = 2

_TOKEN_STARTS_TYPE = pa.map_(pa.int64(), pa.int64())


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``.json`` file for the tokenizers library or a ``.model`` file for sentencepiece.

    Set ``splits_at_spaces`` if the tokenizer drops ASCII whitespace and never uses context across it. Texts that fit
    in one chunk are then counted word by word, and each task caches the token counts of distinct words.
    """

    content: bytes
    suffix: str
    splits_at_spaces: bool = False

    @classmethod
    def read(cls, path: str | Path, splits_at_spaces: bool = False) -> Self:
        """Read the file on the driver. Executors receive its content and need no local copy."""
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer")
        return cls(path.read_bytes(), path.suffix, splits_at_spaces)

    def encoder(self) -> "_JsonEncoder | _PieceEncoder":
        """Load the tokenizer with the encoder for its file type."""
        return (
            _JsonEncoder(self.content)
            if self.suffix == ".json"
            else _SentencePieceEncoder(self.content)
        )


class _JsonEncoder:
    def __init__(self, content: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.margin = max(
            [_MARGIN_CHARS, *(len(token.content) for token in added_tokens)]
        )

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def count_words(self, words: list[str]) -> np.ndarray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))

    def units(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's starting character offset and whether it starts a unit."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(
            [start for start, _ in encoding.offsets], np.int64
        ), is_run_start(np.array(encoding.word_ids))


class _SentencePieceEncoder:
    margin = _MARGIN_CHARS

    def __init__(self, content: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        # Units are words with their leading spaces, unless any piece spans a word boundary.
        has_units = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self._opens = np.array(
            [has_units and piece.startswith("▁") for piece in pieces]
        )
        self._is_space = np.array([piece.endswith("▁") for piece in pieces])

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))

    def count_words(self, words: list[str]) -> np.ndarray:
        return np.array(
            [len(ids) for ids in self._processor.encode(words, num_threads=1)]
        )

    def units(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's starting character offset and whether it starts a unit."""
        encoding = self._processor.encode(text, return_type="offset_mapping")
        ids = np.array(encoding["ids"], np.int64)
        starts = np.array([start for start, _ in encoding["offsets"]], np.int64)
        return starts, self._opens[ids] & ~np.roll(self._is_space[ids], 1)


def count_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    chunk_chars: int = 1 << 15,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return each row as ``document``, with ``n_bytes``, ``n_tokens`` and the number of encoded chunks, ``n_chunks``.

    No BOS or EOS tokens are added, and nothing is truncated or padded. A null or empty text has no tokens. Token
    counts depend only on the text, regardless of IDs, duplicates, ``chunk_chars`` and ``overlap_chars``.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    texts = documents.select(
        *key_columns(), F.make_valid_utf8(text_string("text")).alias("text")
    )
    sized_documents = wrap_documents(documents).withColumn(
        "n_bytes", F.octet_length(text_string("document.text")).cast("bigint")
    )
    return sized_documents.join(
        avoid_broadcast(_counts(texts, tokenizer, chunk_chars, overlap_chars)),
        KEY_COLUMNS,
    ).drop(*KEY_COLUMNS)


@stores_result
def _counts(
    texts: DataFrame, tokenizer: TokenizerFile, chunk_chars: int, overlap: int
) -> DataFrame:
    needs_chunking = F.length("text") > chunk_chars + overlap
    results = [
        _count_unchunked(texts.filter(~needs_chunking), tokenizer).dropDuplicates(
            KEY_COLUMNS
        )
    ]
    pending, pending_count = materialize_with_metric(
        texts.filter(needs_chunking).dropDuplicates(KEY_COLUMNS), F.count("*")
    )
    while pending_count:
        chunks = materialize(
            _encode_chunks(pending, tokenizer, max(chunk_chars, overlap), overlap)
        )
        merged, pending_count = materialize_with_metric(
            _merge_chunk_counts(chunks), F.count_if(F.col("n_tokens").isNull())
        )
        results.append(merged.filter(F.col("n_tokens").isNotNull()))
        pending = pending.join(results[-1], KEY_COLUMNS, "left_anti")
        overlap *= _OVERLAP_GROWTH_FACTOR
    return reduce(DataFrame.unionByName, results)


def _count_unchunked(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, cache = None, {}
        for block in iter_text_blocks(batches, 1 << 22):
            encoder = encoder or tokenizer.encoder()
            if tokenizer.splits_at_spaces:
                counts = _count_by_words(block["text"], encoder, cache)
            else:
                counts = [encoder.count(text) for text in block["text"].to_pylist()]
            yield block.select(KEY_COLUMNS).append_column(
                "n_tokens", pa.array(counts, pa.int64())
            )

    counts = texts.mapInArrow(count_partition_tokens, f"{KEY_SCHEMA}, n_tokens bigint")
    return counts.withColumn("n_chunks", F.lit(1).cast("bigint"))


def _count_by_words(
    texts: pa.Array,
    encoder: _JsonEncoder | _SentencePieceEncoder,
    cache: dict[str, int],
) -> np.ndarray:
    words = pc.ascii_split_whitespace(texts)
    encoded = words.flatten().dictionary_encode()
    distinct_words = encoded.dictionary.to_pylist()
    if len(cache) > _MAX_CACHED_WORDS:
        cache.clear()
    uncached_words = [word for word in distinct_words if word not in cache]
    for start in range(0, len(uncached_words), _WORDS_PER_CALL):
        batch = uncached_words[start : start + _WORDS_PER_CALL]
        cache.update(zip(batch, encoder.count_words(batch).tolist(), strict=True))
    counts = np.array([cache[word] for word in distinct_words], np.int64)[
        encoded.indices.to_numpy()
    ]
    return sum_by_group(
        group_indices(pc.list_value_length(words).to_numpy()), counts, len(texts)
    )


def _encode_chunks(
    texts: DataFrame, tokenizer: TokenizerFile, stride: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and, for both overlaps, a map of safe boundaries to preceding token counts."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            starts = range(0, max(len(row["text"]) - overlap, 1), stride)
            chunks = [row["text"][start : start + stride + overlap] for start in starts]
            yield pa.RecordBatch.from_pylist(
                [{**row, "text": text, "chunk": i} for i, text in enumerate(chunks)]
            )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in iter_text_blocks(batches):
            encoder = encoder or tokenizer.encoder()
            boundaries = [
                _find_chunk_boundaries(encoder, text, stride, overlap)
                for text in block["text"].to_pylist()
            ]
            token_counts, heads, tails = zip(*boundaries, strict=True)
            columns = [
                pa.array(token_counts, pa.int64()),
                pa.array(heads, _TOKEN_STARTS_TYPE),
                pa.array(tails, _TOKEN_STARTS_TYPE),
            ]
            key_names = [*KEY_COLUMNS, "chunk"]
            yield pa.record_batch(
                [*block.select(key_names).columns, *columns],
                [*key_names, "tokens", "head", "tail"],
            )

    chunks = texts.mapInArrow(
        split_into_chunks, f"{KEY_SCHEMA}, text string, chunk bigint"
    ).repartition(*KEY_COLUMNS, "chunk")
    map_type = "map<bigint, bigint>"
    return chunks.mapInArrow(
        encode_partition,
        f"{KEY_SCHEMA}, chunk bigint, tokens bigint, head {map_type}, tail {map_type}",
    )


def _find_chunk_boundaries(
    encoder: _JsonEncoder | _SentencePieceEncoder, text: str, stride: int, overlap: int
) -> tuple[int, list, list]:
    """Return the token count and the safe unit boundaries in the head and tail overlaps.

    Offsets are relative to the start of their overlap, so they are comparable between adjacent chunks.
    """
    positions, is_unit_start = encoder.units(text)
    is_interior = (positions >= encoder.margin) & (
        positions <= len(text) - encoder.margin
    )
    token_indices = np.flatnonzero(
        is_unit_start & is_run_start(positions) & is_interior
    )[_MARGIN_UNITS:-_MARGIN_UNITS]
    boundaries = list(
        zip(positions[token_indices].tolist(), token_indices.tolist(), strict=True)
    )
    head = [
        (position, token_index)
        for position, token_index in boundaries
        if position < overlap
    ]
    tail = [
        (position - stride, token_index)
        for position, token_index in boundaries
        if position >= stride
    ]
    return len(positions), head, tail


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per text, counting overlaps once. The sum is null if adjacent chunks share no boundary."""
    left_chunks = chunks.select(
        *KEY_COLUMNS,
        (F.col("chunk") + 1).alias("chunk"),
        "tail",
        F.col("tokens").alias("left_tokens"),
    )
    boundary = F.array_min(F.array_intersect(F.map_keys("head"), F.map_keys("tail")))
    overlap_tokens = F.when(F.col("chunk") == 0, 0).otherwise(
        F.col("head")[boundary] + F.col("left_tokens") - F.col("tail")[boundary]
    )
    net_counts = (
        chunks.drop("tail")
        .join(left_chunks, [*KEY_COLUMNS, "chunk"], "left")
        .withColumn("added", F.col("tokens") - overlap_tokens)
    )
    n_tokens = F.when(F.count("added") == F.count("*"), F.sum("added"))
    return net_counts.groupBy(KEY_COLUMNS).agg(
        n_tokens.alias("n_tokens"), F.count("*").alias("n_chunks")
    )
