"""Test per-source targets, recursive quota splitting and document mixing."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.llm.mixing import (
    MixConfig,
    cyclic_weights,
    sample_hypergeometric,
    mix_documents,
    plan_mix,
    split_quotas,
)
from footfall.sources.tables import create_small_dataframe
from tests.comparison import to_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, prose, split_words

RECIPE = MixConfig(block_words=100, min_shards=5)


def make_synthetic_rows():
    rng = random.Random(0)
    sources = (
        ["big"] * 150 + ["Tiny"] * 2 + ["é"] * 12 + ["z"] * 40 + [""] * 10 + [None] * 25
    )
    rows = [
        (doc_id, prose(rng, rng.randint(1, 60)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[0],
        (None, "no id", "z"),
        (-1, None, "blank"),
        *((-2, text, "big") for text in EDGE_CASE_TEXTS),
    ]


def compute_expected_targets(sizes, weights):
    targets, uncapped_sources = {}, set(sizes)
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        over_cap = {
            source
            for source in uncapped_sources
            if rate * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return targets | {
                source: rate * weights[source] for source in uncapped_sources
            }
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped_sources -= over_cap


def test_sources_meet_their_targets(spark, limits):
    rows = make_synthetic_rows()
    documents_df = make_corpus_df(spark, rows, "source")
    weights_df = cyclic_weights(documents_df, (5, 2, 1))
    assert dict(weights_df.collect()) == {
        "": 5,
        "Tiny": 2,
        "big": 1,
        "blank": 5,
        "z": 2,
        "é": 1,
        None: 5,
    }

    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes, dict(weights_df.collect()))
    plan = plan_mix(documents_df, weights_df, RECIPE).collect()
    assert Counter(row.document[:3] for row in plan) == Counter(rows)
    for row in plan:
        source = row.document.source
        assert (row.size, row.source_size) == (
            len(split_words(row.document.text)),
            sizes[source],
        )
        assert row.target == pytest.approx(targets[source])
        epochs = targets[source] / sizes[source] if row.size else 0
        assert math.floor(epochs) <= len(row.placements) <= math.ceil(epochs)
        assert all(placement.shard in range(5) for placement in row.placements)
        sampled_sizes[source] += row.size * len(row.placements)
    assert all(
        abs(sampled_sizes[source] - target) <= 30 for source, target in targets.items()
    )


def test_mix_is_shuffled_and_independent_of_input_order_and_partitioning(spark):
    rows = make_synthetic_rows()
    weights_df = create_small_dataframe(
        spark,
        [("big", 1.0), ("z", 1.0), ("é", 0.0), ("absent", 9.0)],
        "source string, weight double",
    )
    first, second = (
        [
            (row.shard, row.document.doc_id, row.document.source)
            for row in mix_documents(df, weights_df, RECIPE).collect()
        ]
        for df in (
            make_corpus_df(spark, rows, "source"),
            make_corpus_df(spark, rows[::-1], "source").repartition(7),
        )
    )
    assert first == second
    for shard in range(5):
        ids = [doc_id or 0 for row_shard, doc_id, _ in first if row_shard == shard]
        assert ids != sorted(ids)
        assert {source for row_shard, _, source in first if row_shard == shard} == {
            "big",
            "z",
        }


def test_each_block_is_assigned_once_and_shards_are_balanced(spark):
    quotas = {"a": 1000, "b": 333, "c": 1, "d": 0}
    assignments = to_sorted_tuples(
        split_quotas(
            create_small_dataframe(
                spark, quotas.items(), "origin string, quota bigint"
            ),
            11,
            seed=0,
        )
    )
    assert [row[:2] for row in assignments] == [
        (origin, block) for origin, quota in quotas.items() for block in range(quota)
    ]
    assert (
        sorted(Counter(shard for *_, shard in assignments).values())
        == [121] * 8 + [122] * 3
    )
    assert all(
        15 <= count <= 48
        for count in Counter(
            shard for origin, _, shard in assignments if origin == "b"
        ).values()
    )
    assert len({shard for *_, shard in assignments[:40]}) > 8


def test_samples_follow_hypergeometric_distribution(spark):
    sample_col = sample_hypergeometric(
        *(F.lit(value).cast("bigint") for value in (20, 14, 9)), F.col("id")
    )
    counts = dict(spark.range(20_000).groupBy(sample_col).count().collect())
    for outcome in range(10):
        probability = (
            math.comb(14, outcome) * math.comb(6, 9 - outcome) / math.comb(20, 9)
        )
        assert counts.get(outcome, 0) == pytest.approx(
            20_000 * probability, abs=4 * math.sqrt(20_000 * probability)
        )


def test_handles_empty_input(spark):
    documents_df = make_corpus_df(spark, [], "source")
    assert (
        mix_documents(documents_df, cyclic_weights(documents_df, (1,)), RECIPE).count()
        == 0
    )
