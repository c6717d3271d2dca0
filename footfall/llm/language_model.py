"""Train a Katz back-off model on a full corpus and use it to score texts.

Each order above the first is stored as a sharded table. N-grams are partitioned by context, so counts and back-off
weights are co-located; a hot context that is too frequent for one shard is split across several by the next word.
For scoring, each token is shuffled to the shard of its longest n-gram. If the n-gram is found, the token is resolved.
Otherwise the back-off weight is applied and the lookup continues at the next lower order. Only a few statistics per
shard are broadcast.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    find,
    find_with_prefilter,
    find_sorted,
    group,
    mix64,
    take_or_default,
    ranges,
    sum_by_group,
    sum_last_column,
    hash_tuples,
)
from footfall.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_results,
    key_columns,
    total,
)
from footfall.llm.katz import (
    LOG_UNIT,
    apply_discounts,
    good_turing_discounts,
    to_log_units,
    normalise,
    tally,
    unigram_log_probabilities,
)
from footfall.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    Exchange,
    Shard,
    as_table,
    bounded_slices,
    pack,
    iter_rows,
    choose_shard_count,
    unpack,
)
from footfall.llm.steps import materialize, stores_result
from footfall.llm.vocabulary import (
    END,
    TokenCounts,
    build_vocabulary,
    encode,
    ngrams,
    split_into_words,
    collect_token_counts,
)
from footfall.sources import files
from footfall.sources.scratch import new_scratch_path, scratch_scope

# A request holds an n-gram's word ids, an owner id and a log value. This sentinel word id marks a resolved partial sum.
_RESOLVED = -1

# Shards look up their lower-order probabilities in this many passes to reduce peak scratch space for shuffle data.
_BACKOFF_WEIGHT_PASSES = 3

_NgramSource = Callable[[dict], Iterator[np.ndarray]]
_Router = Callable[[Iterable[np.ndarray]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class ShardLayout:
    """Partitioning scheme for the n-grams of one order.

    ``split`` holds the sorted hashes of the hot contexts, and ``parts`` the number of parts each is split into.
    """

    order: int
    shards: int
    split: np.ndarray
    parts: np.ndarray

    def shard_of(self, grams: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram."""
        context_hashes = hash_tuples(grams[:-1])
        num_parts = take_or_default(
            self.parts, find_sorted(self.split, context_hashes), 1
        )
        return (
            (context_hashes >> 2).view(np.int64) + grams[-1] % num_parts
        ) % self.shards


@dataclass(frozen=True)
class NgramLevel:
    """Per-order metadata sent to every task: discounts, plus denominators and back-off weights of split contexts.

    A shard with a very frequent n-gram receives far more lookups than others, so it is replicated to mitigate skew.
    ``copies`` holds the replica count of each shard.
    """

    layout: ShardLayout
    discounts: np.ndarray
    copies: np.ndarray
    split_denominators: np.ndarray
    split_backoffs: np.ndarray


@dataclass(frozen=True)
class KatzModel:
    """A trained model: the vocabulary, token counts, and a level and materialized table for each order from 2 up.

    Each table has one row per ``shard``, with two packed arrays: ``grams`` (word ids and count) and ``contexts``
    (word ids, denominator and log back-off weight).
    """

    vocabulary: DataFrame
    tokens: TokenCounts
    levels: tuple[NgramLevel, ...] = ()
    tables: tuple[DataFrame, ...] = ()

    def save(self, location: str) -> None:
        """Write the model to a new ``location`` for use across applications. A partial write cannot be loaded."""
        materialize(self.vocabulary, files.join(location, "vocabulary"))
        for order, table in enumerate(self.tables, start=2):
            materialize(table, files.join(location, f"order-{order}"))
        metadata = [asdict(component) for component in (self.tokens, *self.levels)]
        metadata_json = json.dumps(
            metadata,
            default=lambda array: {"object": array.tolist(), "dtype": array.dtype.name},
        )
        files.create_text(
            self.vocabulary.sparkSession,
            files.join(location, "model.json"),
            metadata_json,
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load a model that ``save`` wrote to ``location``."""
        metadata_json = files.read_text(spark, files.join(location, "model.json"))
        token_counts, *levels = json.loads(
            metadata_json,
            object_hook=lambda obj: np.array(**obj) if "dtype" in obj else obj,
        )
        levels = tuple(
            NgramLevel(**level | {"layout": ShardLayout(**level["layout"])})
            for level in levels
        )
        table_names = [
            "vocabulary",
            *(f"order-{level.layout.order}" for level in levels),
        ]
        vocabulary, *tables = (
            spark.read.parquet(files.join(location, name)) for name in table_names
        )
        return cls(vocabulary, TokenCounts(**token_counts), levels, tuple(tables))


def train_katz(documents: DataFrame, min_counts: Sequence[int] = (1, 1)) -> KatzModel:
    """Train a model on all ``documents``, with one order above the first for each entry in ``min_counts``.

    Tokens are the ASCII-lowercased words plus one end token per text. A null text yields only the end token, and
    duplicate rows are counted. By default every n-gram is retained. A minimum above 1 prunes the model: rarer n-grams
    are still counted, but their probability mass goes to the back-off. With no documents, every token is unknown.
    """
    spark = documents.sparkSession
    vocabulary_path, *table_paths = (
        new_scratch_path(spark, "katz") for _ in range(len(min_counts) + 1)
    )
    with scratch_scope(spark):
        corpus_path = new_scratch_path(spark, "corpus")
        with scratch_scope(spark):
            blocks = split_into_words(documents)
            vocabulary = materialize(build_vocabulary(blocks), vocabulary_path)
            model = KatzModel(
                vocabulary, collect_token_counts(vocabulary, total(blocks, "n_texts"))
            )
            corpus = materialize(encode(blocks, vocabulary), corpus_path)

        token_counts = model.tokens
        num_shards = choose_shard_count(spark, token_counts.total)
        split_threshold = max(1, token_counts.total // (4 * num_shards))
        hot_word_ids = ranges(
            token_counts.first_ids[:-1],
            token_counts.sizes * (token_counts.counts > split_threshold),
        )
        hot_ngrams = as_table(hot_word_ids, token_counts.of(hot_word_ids))
        for order, (min_count, table_path) in enumerate(
            zip(min_counts, table_paths, strict=True), start=2
        ):
            # Add the start-of-text context explicitly, as it is not an n-gram of the previous order.
            start_context = np.array(
                [[END]] * (order - 1) + [[token_counts.counts[END]]]
            )
            hot_ngrams = np.hstack([start_context, hot_ngrams])
            split_hashes, first_idx = np.unique(
                hash_tuples(hot_ngrams[:-1]), return_index=True
            )
            layout = ShardLayout(
                order,
                num_shards,
                split_hashes,
                hot_ngrams[-1, first_idx] // split_threshold + 1,
            )
            with scratch_scope(spark):
                ngram_counts = materialize(
                    _count_ngrams(corpus, layout, min_count, split_threshold)
                )
                summaries = ngram_counts.select("frequent").collect()
                hot_ngrams = np.hstack(
                    [
                        np.empty((order + 1, 0), np.int64),
                        *(unpack(row[0]) for row in summaries),
                    ]
                )
                model = _add_level(model, ngram_counts, layout, table_path)
    return model


def score_documents(
    documents: DataFrame, model: KatzModel, passes: int = 3
) -> DataFrame:
    """Return each row as ``document``, with ``n_tokens``, ``n_known`` and two log10 probabilities of its text.

    ``score`` comes from the model. ``unigram_score`` is a baseline with additive smoothing of 0.5 over the vocabulary
    plus one unknown token. A null or empty text is scored as just the end token, and scores depend only on the text.

    The documents are hashed into ``passes`` buckets that are scored one at a time. This reduces peak scratch space
    for shuffle data and does not affect the scores.
    """
    bucket = F.pmod(F.xxhash64(*key_columns()), F.lit(passes))
    scores = [_scores(documents.filter(bucket == i), model) for i in range(passes)]
    return join_results(
        documents, reduce(DataFrame.unionByName, scores).dropDuplicates(KEY_COLUMNS)
    )


def _count_ngrams(
    corpus: DataFrame, layout: ShardLayout, min_count: int, split_threshold: int
) -> DataFrame:
    """Return one row per shard with the retained ``grams``, their ``contexts`` and summary statistics.

    The context counts and the statistics include pruned n-grams.
    """
    exchange = Exchange(layout.shards, layout.order + 1)

    def send_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (
            grams[:-1]
            for block in iter_rows(batches)
            for grams in ngrams(block, layout.order)
        )
        partial_counts = (
            sum_last_column(as_table(*grams, np.ones_like(grams[0])))
            for grams in tables
        )
        return exchange.send(
            (layout.shard_of(table[:-1]), table) for table in partial_counts
        )

    def aggregate_shard(shard: Shard) -> pa.RecordBatch:
        grams = shard.summed()
        counts = grams[-1]
        context_hashes = hash_tuples(grams[:-2])
        first_idx, context_idx = group(context_hashes)
        contexts = as_table(
            *grams[:-2].take(first_idx, axis=1),
            sum_by_group(context_idx, counts, len(first_idx)),
        )
        keep_context = find_sorted(layout.split, context_hashes[first_idx]) >= 0
        keep_context[context_idx[counts >= min_count]] = True
        row = {
            "shard": shard.number,
            "grams": _pack_sorted(grams.compress(counts >= min_count, axis=1)),
            "contexts": _pack_sorted(contexts.compress(keep_context, axis=1)),
            "frequent": pack(grams.compress(counts > split_threshold, axis=1)),
            "tally": tally(counts, np.ones_like(counts)).tolist(),
            "tokens": int(counts.sum()),
        }
        return pa.RecordBatch.from_pylist([row])

    def aggregate_shards(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
        return map(aggregate_shard, shards)

    schema = "shard bigint, grams binary, contexts binary, frequent binary, tally array<bigint>, tokens bigint"
    return exchange.receive(
        corpus.mapInArrow(send_counts, SHUFFLE_BLOCK_SCHEMA), aggregate_shards, schema
    )


def _add_level(
    model: KatzModel, ngram_counts: DataFrame, layout: ShardLayout, output_path: str
) -> KatzModel:
    """Extend ``model`` by one order: compute its back-off weights and write its table to ``output_path``."""
    token_counts = model.tokens
    shard_loads = np.zeros(layout.shards, np.int64)
    count_of_counts = tally(shard_loads[:0], shard_loads[:0])
    for summary in ngram_counts.select("shard", "tally", "tokens").collect():
        count_of_counts += summary.tally
        shard_loads[summary.shard] = summary.tokens
    discounts = good_turing_discounts(count_of_counts)

    def compute_backoffs(
        row: dict, grams: np.ndarray, lower_order_log_probs: np.ndarray
    ) -> pa.RecordBatch:
        contexts = unpack(row["contexts"])
        context_hashes = hash_tuples(contexts[:-1])
        context_idx = find(context_hashes, hash_tuples(grams[:-2]))
        discounted_sums = sum_by_group(
            context_idx, apply_discounts(grams[-1], discounts), len(context_hashes)
        )
        lower_order_mass = sum_by_group(
            context_idx, 10 ** (lower_order_log_probs * LOG_UNIT), len(context_hashes)
        )
        split_idx = find_sorted(layout.split, context_hashes)
        backoff_table = as_table(
            *contexts[:-1], *normalise(contexts[-1], discounted_sums, lower_order_mass)
        ).compress(split_idx < 0, axis=1)
        partial_sums = np.column_stack(
            [split_idx, contexts[-1], discounted_sums, lower_order_mass]
        )[split_idx >= 0].ravel()
        columns = [
            [row["shard"]],
            [row["grams"]],
            [pack(backoff_table)],
            pa.array([partial_sums], pa.list_(pa.float64())),
        ]
        return pa.record_batch(columns, ["shard", "grams", "contexts", "part_sums"])

    def compute_bigram_backoffs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            grams = unpack(row["grams"])
            yield compute_backoffs(
                row, grams, unigram_log_probabilities(token_counts, grams[1])
            )

    def iter_suffixes(row: dict) -> Iterator[np.ndarray]:
        grams = unpack(row["grams"])
        for chunk in bounded_slices(grams.shape[1]):
            yield as_table(
                *grams[1:-1, chunk],
                np.arange(chunk.start, chunk.stop) * layout.shards + row["shard"],
            )

    def compute_higher_order_backoffs(
        shards: Iterator[Shard],
    ) -> Iterator[pa.RecordBatch]:
        for shard in shards:
            (row,), (owner_ids, log_probs) = shard.residents, shard.table()
            grams = unpack(row["grams"])
            yield compute_backoffs(
                row,
                grams,
                sum_by_group(owner_ids // layout.shards, log_probs, grams.shape[1]),
            )

    ngram_counts = ngram_counts.select("shard", "grams", "contexts")
    schema = "shard bigint, grams binary, contexts binary, part_sums array<double>"
    if model.levels:
        result_exchange = Exchange(layout.shards, columns=2)
        pass_inputs = [
            ngram_counts.filter(F.col("shard") % _BACKOFF_WEIGHT_PASSES == i)
            for i in range(_BACKOFF_WEIGHT_PASSES)
        ]
        pass_results = [
            result_exchange.receive(
                _evaluate_ngrams(df, iter_suffixes, model, result_exchange),
                compute_higher_order_backoffs,
                schema,
                df,
            )
            for df in pass_inputs
        ]
    else:
        pass_results = [ngram_counts.mapInArrow(compute_bigram_backoffs, schema)]
    pass_results = [
        materialize(df, files.join(output_path, f"portion-{i}"))
        for i, df in enumerate(pass_results)
    ]
    table = reduce(DataFrame.unionByName, pass_results)

    split_idx, *partial_sums = (
        table.select(F.explode("part_sums")).toArrow()[0].to_numpy().reshape(-1, 4).T
    )
    counts, discounted_sums, lower_order_mass = (
        sum_by_group(split_idx.astype(np.int64), values, len(layout.split))
        for values in partial_sums
    )
    replica_counts = shard_loads * layout.shards // (2 * max(token_counts.total, 1)) + 1
    level = NgramLevel(
        layout,
        discounts,
        replica_counts,
        *normalise(counts.astype(np.int64), discounted_sums, lower_order_mass),
    )
    return replace(
        model,
        levels=(*model.levels, level),
        tables=(*model.tables, table.drop("part_sums")),
    )


@stores_result
def _scores(documents: DataFrame, model: KatzModel) -> DataFrame:
    corpus = _encoded(documents, model.vocabulary)
    token_counts = model.tokens

    def compute_unigram_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            *id_columns, n_words = unpack(block["texts"])
            token_ids = np.insert(unpack(block["ids"])[0], np.cumsum(n_words), END)
            counts, offsets = (
                token_counts.of(token_ids),
                np.cumsum(n_words + 1) - n_words - 1,
            )
            log_probs = np.log10(
                (counts + 0.5)
                / (token_counts.total + 0.5 * (token_counts.distinct + 1))
            )
            sums = [
                np.add.reduceat(values, offsets)
                for values in (np.sign(counts), log_probs)
            ]
            yield pa.record_batch(
                [*id_columns, n_words + 1, *sums],
                ["row", *KEY_COLUMNS, "n_tokens", "n_known", "unigram_score"],
            )

    def sum_log_probs(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
        for shard in shards:
            row_ids, log_probs = shard.summed()
            yield pa.record_batch({"row": row_ids, "score": log_probs * LOG_UNIT})

    extract_ngrams = partial(ngrams, order=len(model.levels) + 1)
    schema = f"row bigint, {KEY_SCHEMA}, n_tokens bigint, n_known bigint, unigram_score double"
    unigram_scores = materialize(corpus.mapInArrow(compute_unigram_scores, schema))
    result_exchange = Exchange(
        choose_shard_count(documents.sparkSession, unigram_scores.count()), columns=2
    )
    scores = result_exchange.receive(
        _evaluate_ngrams(corpus, extract_ngrams, model, result_exchange),
        sum_log_probs,
        "row bigint, score double",
    )
    return unigram_scores.join(scores, "row").drop("row")


@stores_result
def _encoded(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return encode(split_into_words(documents), vocabulary)


def _evaluate_ngrams(
    df: DataFrame,
    extract_ngrams: _NgramSource,
    model: KatzModel,
    result_exchange: Exchange,
) -> DataFrame:
    """Look up the n-grams of ``df`` in ``model``, backing off from the highest order to the lowest.

    The last column of each n-gram table is an owner id. Returns shuffle blocks for ``result_exchange``, keyed by
    owner id, holding partial sums that add up to each owner's total log probability.
    """
    token_counts = model.tokens

    def resolve_unigrams(requests: np.ndarray) -> np.ndarray:
        word_ids, _, log_probs = requests
        log_probs[word_ids != _RESOLVED] = unigram_log_probabilities(
            token_counts, word_ids[word_ids != _RESOLVED]
        )
        return sum_last_column(requests[1:])

    def send_results(tables: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        return result_exchange.send(
            (sums[0], sums) for sums in map(resolve_unigrams, tables)
        )

    routers = [send_results, *map(_make_router, model.levels)]

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (grams for row in iter_rows(batches) for grams in extract_ngrams(row))
        return routers[-1](
            as_table(*grams, np.zeros_like(grams[0])) for grams in tables
        )

    shuffle_blocks = df.mapInArrow(send_requests, SHUFFLE_BLOCK_SCHEMA)
    for level, table, next_router in reversed(
        list(zip(model.levels, model.tables, routers[:-1], strict=True))
    ):
        shuffle_blocks = _back_off(shuffle_blocks, level, table, next_router)
    return shuffle_blocks


def _make_router(level: NgramLevel) -> _Router:
    """Build a router that sends requests to a replica of their n-gram's shard and partitions partial sums by owner."""
    exchange = Exchange(int(level.copies.sum()), level.layout.order + 2)
    replica_offsets = np.cumsum(level.copies) - level.copies

    def get_destinations(requests: np.ndarray) -> np.ndarray:
        shard_ids = level.layout.shard_of(requests[:-2])
        owner_hashes = (mix64(requests[-2]) >> 1).view(np.int64)
        return np.where(
            requests[0] == _RESOLVED,
            owner_hashes,
            replica_offsets[shard_ids] + owner_hashes % level.copies[shard_ids],
        )

    return lambda tables: exchange.send(
        (get_destinations(requests), requests) for requests in tables
    )


def _back_off(
    shuffle_blocks: DataFrame, level: NgramLevel, table: DataFrame, next_router: _Router
) -> DataFrame:
    """Run one back-off step: resolve the requests found at this order and forward the rest to the next lower one."""
    replica_offsets = np.cumsum(level.copies) - level.copies

    def replicate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            for replica in range(level.copies[row["shard"]]):
                yield pa.RecordBatch.from_pylist(
                    [{**row, "shard": replica_offsets[row["shard"]] + replica}]
                )

    def resolve_and_forward(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
        return next_router(
            _resolve_requests(requests, level, shard)
            for shard in shards
            for requests in shard.chunks()
        )

    exchange = Exchange(int(level.copies.sum()), level.layout.order + 2)
    return exchange.receive(
        shuffle_blocks,
        resolve_and_forward,
        SHUFFLE_BLOCK_SCHEMA,
        table.mapInArrow(replicate_shards, table.schema),
    )


def _resolve_requests(
    requests: np.ndarray, level: NgramLevel, shard: Shard
) -> np.ndarray:
    """Return the requests for the next lower order, plus the partial sums including this order's contribution."""
    grams = contexts = np.empty((level.layout.order + 1, 0), np.int64)
    if shard.residents:
        grams, contexts = (
            unpack(shard.residents[0][name]) for name in ("grams", "contexts")
        )
    is_pending = requests[0] != _RESOLVED
    query_grams = requests[:-2].compress(is_pending, axis=1)
    context_hashes = hash_tuples(query_grams[:-1])
    context_idx = find_with_prefilter(hash_tuples(contexts[:-2]), context_hashes)
    split_idx = find_sorted(level.layout.split, context_hashes)
    denominators = take_or_default(
        level.split_denominators,
        split_idx,
        take_or_default(contexts[-2], context_idx, 1),
    )
    log_terms = take_or_default(
        level.split_backoffs, split_idx, take_or_default(contexts[-1], context_idx, 0)
    )
    gram_idx = find_with_prefilter(hash_tuples(grams[:-1]), hash_tuples(query_grams))
    is_found = gram_idx >= 0
    log_terms[is_found] = to_log_units(
        apply_discounts(grams[-1, gram_idx[is_found]], level.discounts)
        / denominators[is_found]
    )

    needs_backoff = is_pending.copy()
    needs_backoff[is_pending] = ~is_found
    backoff_requests = requests[1:].compress(needs_backoff, axis=1)
    requests[-1, is_pending] = log_terms
    partial_sums = sum_last_column(
        requests[-2:].compress(~needs_backoff | (requests[-1] != 0), axis=1)
    )
    return np.hstack(
        [
            backoff_requests,
            np.vstack(
                [
                    np.full((len(requests) - 3, partial_sums.shape[1]), _RESOLVED),
                    partial_sums,
                ]
            ),
        ]
    )


def _pack_sorted(table: np.ndarray) -> bytes:
    """Serialize ``table`` sorted by its first word id, so that column compresses to almost nothing."""
    return pack(table.take(np.argsort(table[0]), axis=1))
