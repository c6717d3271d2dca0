"""Assign IDs to the words of a corpus by frequency, and encode texts as those IDs.

The vocabulary stays a distributed table regardless of size. Texts are processed in blocks, and each block looks up
only its distinct words. Frequent words get small IDs, which keeps shuffled n-grams compact. A word's count can be
derived from its ID, because words with the same count have consecutive IDs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import find, group, mix64, take_or_default, ranges
from footfall.llm.documents import KEY_COLUMNS, select_keyed_texts, total
from footfall.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShardedRecords,
    Exchange,
    Shard,
    as_table,
    bounded_slices,
    pack,
    iter_rows,
    choose_shard_count,
    unpack,
)
from footfall.llm.steps import materialize
from footfall.llm.words import iter_text_blocks, hash_words
from footfall.operators.ordered import preceding_count, scan_groups

# END terminates every text and also pads its start. UNKNOWN represents out-of-vocabulary words.
END, UNKNOWN = 0, 1


@dataclass(frozen=True)
class TokenCounts:
    """Run-length encoded token counts: each ID in ``[first_ids[i], first_ids[i + 1])`` occurs ``counts[i]`` times.

    A corpus of N tokens has fewer than sqrt(2N) distinct counts, so this stays small for any corpus.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the occurrence count of each token in ``ids``."""
        return self.counts[self.entry_of(ids)]

    def entry_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the index into ``counts`` for each token in ``ids``. Only rare tokens need their own binary search."""
        lookup_table = (
            np.searchsorted(self.first_ids, np.arange(len(ids) // 8 + 1), "right") - 1
        )
        entries = lookup_table.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids >= len(lookup_table))
        entries[rare_indices] = (
            np.searchsorted(self.first_ids, ids[rare_indices], "right") - 1
        )
        return entries

    @property
    def sizes(self) -> np.ndarray:
        """The number of token IDs for each entry in ``counts``."""
        return np.diff(self.first_ids)

    @property
    def total(self) -> int:
        """The total number of tokens in the corpus."""
        return int(self.sizes @ self.counts)

    @property
    def distinct(self) -> int:
        """The number of distinct tokens that occur at least once."""
        return int(self.sizes[self.counts > 0].sum())


def split_into_words(documents: DataFrame) -> DataFrame:
    """Split texts into ASCII-lowercased words and materialize them as dictionary-encoded blocks.

    ``texts`` is a packed table of a unique row ID, ``KEY_COLUMNS`` and the word count. ``words`` holds the hash and
    count of each distinct word, and ``ids`` holds the texts as indices into ``words``.
    """

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 1 << 23):
            words = hash_words(block["text"], lower_case=True)
            first_indices, local_ids = group(words.hashes)
            texts = as_table(
                *(block[name].to_numpy() for name in ("row", *KEY_COLUMNS)),
                np.diff(words.offsets)
            )
            row = {
                "block": int(mix64(texts[0, :1])[0] >> 1),
                "n_texts": block.num_rows,
                "n_distinct": len(first_indices),
                "texts": pack(texts),
                "words": pack(
                    as_table(words.hashes[first_indices], np.bincount(local_ids))
                ),
                "ids": pack(as_table(local_ids)),
            }
            yield pa.RecordBatch.from_pylist([row])

    schema = "block bigint, n_texts bigint, n_distinct bigint, texts binary, words binary, ids binary"
    return materialize(
        select_keyed_texts(documents)
        .withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(split_partition, schema)
    )


def build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return each distinct ``word`` hash in ``blocks`` with its ``count`` and ``id``."""
    exchange = Exchange(
        choose_shard_count(blocks.sparkSession, total(blocks, "n_distinct")), columns=2
    )

    def send_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return exchange.send(
            (counts[0], counts)
            for row in iter_rows(batches)
            for counts in [unpack(row["words"])]
        )

    def sum_counts(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(shard.summed()), ["word", "count"]) for shard in shards
        )

    shuffle_blocks = blocks.select("words").mapInArrow(
        send_counts, SHUFFLE_BLOCK_SCHEMA
    )
    counts = materialize(
        exchange.receive(shuffle_blocks, sum_counts, "word bigint, count bigint")
    )
    ranked = scan_groups(
        counts.withColumn("rarity", -F.col("count")),
        [],
        ["rarity", "word"],
        rank=preceding_count(),
    )
    return ranked.select("word", "count", (F.col("rank") + UNKNOWN + 1).alias("id"))


def collect_token_counts(vocabulary: DataFrame, text_count: int) -> TokenCounts:
    """Collect the word counts in ``vocabulary``, plus one ``END`` token per text."""
    id_ranges = sorted(
        vocabulary.groupBy("count").agg(F.max("id").alias("last")).collect(),
        reverse=True,
    )
    first_ids = [END, UNKNOWN, UNKNOWN + 1, *(last_id + 1 for _, last_id in id_ranges)]
    return TokenCounts(
        np.array(first_ids),
        np.array([text_count, 0, *(count for count, _ in id_ranges)]),
    )


def encode(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each block's ``texts`` with their words encoded as vocabulary ``ids``."""
    shard_count = choose_shard_count(
        blocks.sparkSession, total(blocks, "n_distinct") + vocabulary.count()
    )
    word_exchange = Exchange(shard_count, columns=3)
    block_exchange = Exchange(shard_count, columns=3)
    vocabulary_marker = -1

    def send_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            as_table(
                batch["word"], np.full(batch.num_rows, vocabulary_marker), batch["id"]
            )
            for batch in batches
        )
        return word_exchange.send((table[0], table) for table in entries)

    def build_requests(row: dict) -> ShardedRecords:
        words = unpack(row["words"])[0]
        return words, as_table(
            words, np.full(len(words), row["block"]), np.arange(len(words))
        )

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return word_exchange.send(map(build_requests, iter_rows(batches)))

    def look_up_ids(shard: Shard) -> ShardedRecords:
        table = shard.table()
        entries, (words, block_ids, local_ids) = (
            table[:, table[1] == vocabulary_marker],
            table[:, table[1] != vocabulary_marker],
        )
        return block_ids, as_table(
            block_ids,
            local_ids,
            take_or_default(entries[2], find(entries[0], words), UNKNOWN),
        )

    def send_responses(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
        return block_exchange.send(map(look_up_ids, shards))

    def remap_ids(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
        for shard in shards:
            responses = shard.table()
            for row in shard.residents:
                _, local_ids, vocabulary_ids = responses[
                    :, responses[0] == row["block"]
                ]
                id_map = np.empty(len(local_ids), np.int64)
                id_map[local_ids] = vocabulary_ids
                yield pa.record_batch(
                    {"texts": [row["texts"]], "ids": [pack(id_map[unpack(row["ids"])])]}
                )

    requests = blocks.select("block", "words").mapInArrow(
        send_requests, SHUFFLE_BLOCK_SCHEMA
    )
    responses = word_exchange.receive(
        requests.union(vocabulary.mapInArrow(send_entries, SHUFFLE_BLOCK_SCHEMA)),
        send_responses,
        SHUFFLE_BLOCK_SCHEMA,
    )
    sharded_blocks = blocks.select(
        F.pmod("block", F.lit(shard_count)).alias("shard"), "block", "texts", "ids"
    )
    return block_exchange.receive(
        responses, remap_ids, "texts binary, ids binary", sharded_blocks
    )


def ngrams(block: dict, order: int) -> Iterator[np.ndarray]:
    """Yield an n-gram per token of an encoded block: the ``order - 1`` preceding tokens, the token and its row ID.

    Output tables are bounded in size regardless of text length, because each is copied several times downstream.
    """
    texts = unpack(block["texts"])
    lengths = texts[-1]
    starts = np.cumsum(lengths + order) - lengths - 1
    padded = np.full(starts[-1] + lengths[-1] + 1, END)
    padded[ranges(starts, lengths)] = unpack(block["ids"])[0]
    positions = ranges(starts, lengths + 1)
    row_ids = np.repeat(texts[0], lengths + 1)
    for batch_slice in bounded_slices(len(positions)):
        yield as_table(
            *(padded[positions[batch_slice] - lag] for lag in reversed(range(order))),
            row_ids[batch_slice]
        )
