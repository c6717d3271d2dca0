"""Sample the sources of a corpus by target weight and partition the result into evenly mixed, shuffled shards.

Each source is treated as a stream of documents in seeded random order, repeated if its target exceeds its size, and
split into blocks of equal word count. The target determines the source's quota of blocks. A binary tree over the
shards then splits those quotas: each node samples its left child's blocks from a multivariate hypergeometric
distribution, which simulates a global shuffle of the blocks using only counts. Each leaf gets a disjoint range of
each source's permuted blocks. Only built-in Spark functions are used and all randomness is hash-based, so results
are deterministic across reruns and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.documents import (
    KEY_COLUMNS,
    avoid_broadcast,
    key_columns,
    text_string,
    split_words,
    wrap_documents,
)
from footfall.llm.steps import materialize, materialize_with_metric, stores_result
from footfall.operators.lookup import join_lookup
from footfall.operators.ordered import (
    preceding_count,
    scan_groups,
    preceding_sum,
    group_aggregate,
)

# Each tree node holds one quota per source. Above roughly this many, sources are split across multiple trees.
SOURCES_PER_TREE = 256

_LEVELS_PER_SHUFFLE = 8
_PERMUTATION_ROUNDS = 48


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings for a data mix.

    The mix has ``share`` times the corpus word count and includes each document at most ``max_epochs`` times. It has
    at least ``min_shards`` shards, and more if needed to keep each near ``shard_words`` words.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 4096
    min_shards: int = 256
    shard_words: int = 1 << 24
    seed: int = 0


def cyclic_weights(documents: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .withColumn("is_null", F.col("source").isNull())
    )
    ranked = scan_groups(sources, [], ["is_null", "source"], rank=preceding_count())
    weight = F.array(*(F.lit(float(weight)) for weight in weight_cycle))[
        F.col("rank") % len(weight_cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row as ``document``, with its ``size`` in words, its source's ``source_size`` and ``target``, and
    ``placements``: the ``epoch`` and ``shard`` of each sampled copy.

    ``documents`` must have a ``source`` column, and ``weights`` has one ``weight`` per ``source``; null is treated
    as a regular source. Targets are proportional to the weights but capped at ``max_epochs`` times the source size,
    and any excess is redistributed to the other sources by weight. Documents are never split, so a source deviates
    from its target by at most half its longest document. Sources without a positive weight and texts without words
    are not sampled. Duplicate rows (same id, text and source) are all counted and get the same placements.
    """
    plan = _plan(documents, weights, recipe)
    keyed_documents = wrap_documents(documents).withColumn(
        "origin", _source_join_key("document.source")
    )
    return keyed_documents.join(avoid_broadcast(plan), [*KEY_COLUMNS, "origin"]).drop(
        *KEY_COLUMNS, "origin"
    )


def mix_documents(
    documents: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row per copy sampled by ``plan_mix``, with ``document``, ``shard``, ``epoch`` and ``shuffle_key``.

    Each shard is contained in a single partition and sorted by ``shuffle_key``.
    """
    samples = plan_mix(documents, weights, recipe).select(
        "document", F.inline("placements")
    )
    shuffle_key = F.xxhash64(
        F.lit(recipe.seed), "epoch", "document.doc_id", "document.text"
    ).alias("shuffle_key")
    keyed_samples = samples.select("document", "shard", "epoch", shuffle_key)
    return keyed_samples.repartition("shard").sortWithinPartitions(
        "shard", "shuffle_key"
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Distribute each ``origin``'s ``quota`` of blocks across shards, returning ``origin``, ``block`` and ``shard``.

    Each block is assigned exactly once, and within a tree, shard sizes differ by at most one block.
    """
    num_trees = max(1, ceil(quotas.count() / SOURCES_PER_TREE))
    allocation = F.struct(
        "origin",
        F.lit(0).cast("bigint").alias("first"),
        F.col("quota").alias("blocks"),
        "quota",
    )
    nodes = (
        quotas.filter(F.col("quota") > 0)
        .groupBy(F.pmod(F.xxhash64("origin"), F.lit(num_trees)).alias("tree"))
        .agg(
            F.sum("quota").alias("total"),
            F.sort_array(F.collect_list(allocation)).alias("claims"),
        )
        .withColumns(
            {"low": F.lit(0).cast("bigint"), "high": F.lit(shards).cast("bigint")}
        )
    )
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, shards, seed)
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "tree", "low"
            )

    # Offset each tree's shard ids by a hash, so that remainder blocks do not skew the same shards.
    shard = (
        F.pmod(F.col("low") + F.hash("tree"), F.lit(shards)).cast("int").alias("shard")
    )
    slots = F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1)).alias(
        "slot"
    )
    block = _permute_index(
        F.col("slot"), F.col("quota"), F.xxhash64(F.lit(seed), "origin")
    ).alias("block")
    leaves = nodes.select(shard, F.inline("claims")).filter(F.col("blocks") > 0)
    return leaves.select("origin", "quota", "shard", slots).select(
        "origin", block, "shard"
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` are among ``draws`` items taken from ``population`` without replacement.

    Uses the Gumbel-max trick: outcomes within ten standard deviations get log weights from the ratios of consecutive
    probabilities, and the outcome with the highest log weight plus Gumbel noise is a sample from the distribution.
    """
    mean = draws.cast("double") * successes / F.greatest(population, F.lit(1))
    max_deviation = 10 * F.sqrt(mean) + 20
    lower_bound = F.greatest(
        F.lit(0), draws - (population - successes), F.floor(mean - max_deviation)
    )
    upper_bound = F.least(draws, successes, F.ceil(mean + max_deviation))

    def make_state(
        log_weight: Column,
        noisy_weight: Column,
        outcome: Column,
        best: Column | None = None,
    ) -> Column:
        candidate = F.struct(
            noisy_weight.alias("noisy_weight"), outcome.alias("outcome")
        )
        best = candidate if best is None else F.greatest(best, candidate)
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def update_state(acc: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, outcome), 12) + 0.5) / 2.0**52
        log_numerator = F.log(successes - outcome) + F.log(draws - outcome)
        log_denominator = F.log(outcome + 1) + F.log(
            population - successes - draws + outcome + 1
        )
        noisy_weight = acc.log_weight - F.log(-F.log(uniform))
        return make_state(
            acc.log_weight + log_numerator - log_denominator,
            noisy_weight,
            outcome,
            acc.best,
        )

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        initial_state,
        update_state,
        lambda acc: acc.best.outcome,
    )


@stores_result
def _plan(documents: DataFrame, weights: DataFrame, recipe: MixConfig) -> DataFrame:
    word_count = F.size(split_words(text_string("text"))).cast("bigint").alias("size")
    doc_sizes = documents.select(
        *key_columns(), _source_join_key("source").alias("origin"), word_count
    )
    unique_docs = doc_sizes.groupBy(*KEY_COLUMNS, "origin", "size").agg(
        F.sum("size").alias("words")
    )
    unique_docs = unique_docs.withColumn(
        "lot", F.xxhash64(F.lit(recipe.seed), *KEY_COLUMNS)
    )
    unique_docs, corpus_words = materialize_with_metric(unique_docs, F.sum("words"))

    # Use a single range-partitioned running total over all sources, so that a large source does not cause skew.
    doc_offsets = materialize(
        scan_groups(
            unique_docs,
            [],
            ["origin", "lot", *KEY_COLUMNS],
            before=preceding_sum(F.col("words")),
        )
    )
    sources = doc_offsets.groupBy("origin").agg(
        F.sum("words").alias("source_size"), F.min("before").alias("source_start")
    )
    sources = materialize(
        _with_targets(sources, weights, recipe.share * corpus_words, recipe.max_epochs)
    )
    quotas = sources.select(
        "origin", F.ceil(F.col("target") / recipe.block_words).alias("quota")
    )
    shards = max(
        recipe.min_shards, ceil(recipe.share * corpus_words / recipe.shard_words)
    )
    block_assignments = materialize(split_quotas(quotas, shards, recipe.seed))

    # A copy is assigned to the block containing its midpoint, and is sampled if that midpoint is within the target.
    midpoint = (
        F.col("epoch") * F.col("source_size")
        + F.col("before")
        - F.col("source_start")
        + F.col("words") / 2
    )
    is_sampled = (F.col("words") > 0) & (midpoint < F.col("target"))
    placement = F.when(F.col("is_taken"), F.struct("epoch", "shard"))
    return (
        join_lookup(doc_offsets, sources, ["origin"])
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(recipe.max_epochs - 1)))
        )
        .withColumns(
            {"block": F.floor(midpoint / recipe.block_words), "is_taken": is_sampled}
        )
        .filter(F.col("is_taken") | (F.col("epoch") == 0))
        .join(avoid_broadcast(block_assignments), ["origin", "block"], "left")
        .groupBy(*KEY_COLUMNS, "origin", "size", "source_size", "target")
        .agg(F.sort_array(F.collect_list(placement)).alias("placements"))
    )


def _source_join_key(source: str) -> Column:
    """Build a non-null join key from the column named ``source``."""
    return F.coalesce(F.concat(F.lit("/"), F.col(source).cast("string")), F.lit(""))


def _with_targets(
    sources: DataFrame, weights: DataFrame, words: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` column that allocates ``words`` by weight, subject to each source's cap (water-filling).

    Sources reach their caps in order of cap divided by weight. Capping all sources before a given one and allocating
    the remainder by weight never overestimates the words per unit of weight, and is exact at the first source that
    stays below its cap. The maximum of these rates is therefore the correct one.
    """
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    positive_weights = weights.filter(weight > 0).select(
        _source_join_key("source").alias("origin"), weight.cast("double")
    )
    weighted_sources = sources.join(positive_weights, "origin", "left").withColumn(
        "room", cap / weight
    )
    running_totals = scan_groups(
        materialize(weighted_sources),
        [],
        ["room", "origin"],
        filled=preceding_sum(F.when(weight.isNotNull(), cap)),
        weight_before=preceding_sum(weight),
        all_weight=group_aggregate(F.sum, weight),
    )
    rate = F.try_divide(
        words - F.col("filled"), F.col("all_weight") - F.col("weight_before")
    )
    source_stats, max_rate = materialize_with_metric(running_totals, F.max(rate))
    target = F.least(
        cap.cast("double"), F.coalesce(weight * float(max_rate), F.lit(0.0))
    )
    return source_stats.select(*sources.columns, target.alias("target"))


def _split_nodes(nodes: DataFrame, shards: int, seed: int) -> DataFrame:
    """Bisect each node's shard range and split its per-source block allocations between the two children."""
    low, high = F.col("low"), F.col("high")
    mid = F.shiftright(low + high + 1, 1)

    def count_blocks(start: Column, end: Column) -> Column:
        offsets = [
            F.call_function("div", F.col("total") * bound, F.lit(shards))
            for bound in (start, end)
        ]
        return offsets[1] - offsets[0]

    def make_state(population: Column, draws: Column, drawn: Column) -> Column:
        return F.struct(
            population.alias("population"), draws.alias("draws"), drawn.alias("drawn")
        )

    def sample_left_count(acc: Column, allocation: Column) -> Column:
        sample_seed = F.xxhash64(F.lit(seed), low, high, allocation.origin)
        sample = F.array(
            sample_hypergeometric(
                acc.population, allocation.blocks, acc.draws, sample_seed
            )
        )
        return F.transform(
            sample,
            lambda left_count: make_state(
                acc.population - allocation.blocks,
                acc.draws - left_count,
                F.array_append(acc.drawn, left_count),
            ),
        )[0]

    def allocate_left(allocation: Column, left_count: Column) -> Column:
        return allocation.withField("blocks", left_count)

    def allocate_right(allocation: Column, left_count: Column) -> Column:
        return allocation.withField("first", allocation.first + left_count).withField(
            "blocks", allocation.blocks - left_count
        )

    initial_state = make_state(
        count_blocks(low, high), count_blocks(low, mid), F.array().cast("array<bigint>")
    )
    children = [
        F.struct(
            start.alias("low"),
            end.alias("high"),
            F.zip_with("claims", "drawn", allocate).alias("claims"),
        )
        for start, end, allocate in (
            (low, mid, allocate_left),
            (mid, high, allocate_right),
        )
    ]
    nodes_with_counts = nodes.withColumn(
        "drawn",
        F.aggregate("claims", initial_state, sample_left_count, lambda acc: acc.drawn),
    )
    return nodes_with_counts.select(
        "tree", "total", F.inline(F.array(*children))
    ).filter(low < high)


def _permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Apply a seeded permutation of ``[0, size)`` to ``index`` (Hoang, Morris and Rogaway's swap-or-not shuffle)."""

    def swap_or_not(value: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, round_number), size) - value, size)
        return F.when(
            F.xxhash64(seed, round_number, F.greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS)), index, swap_or_not
    )
