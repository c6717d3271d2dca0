"""Test the distributed Katz model against a reference implementation that is verified to be normalised."""

import math
import random

import numpy as np
import pytest

from footfall.llm import arrays, language_model, parcels
from footfall.llm.katz import LOG_UNIT
from footfall.llm.language_model import (
    KatzModel,
    ShardLayout,
    NgramLevel,
    score_documents,
    train_katz,
)
from footfall.llm.vocabulary import END, TokenCounts, ngrams
from tests.llm.brute_force import padded_ngrams, fit_reference_katz
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_by_id_and_text,
    prose,
    collect_results,
)


def make_training_texts():
    rng = random.Random(0)
    texts = [prose(rng, rng.randint(1, 150), vocabulary=1500) for _ in range(120)]
    return [*texts, *texts[:3], *EDGE_CASE_TEXTS, "on and " * 1500]


def test_reference_probabilities_sum_to_one_per_context():
    probability, counts = fit_reference_katz(make_training_texts(), (1, 2))
    tokens = [*(token for (token,) in counts), b"never seen"]
    seen_contexts = padded_ngrams(make_training_texts()[0], 2)[:9]
    for context in [
        *seen_contexts,
        (None, None),
        (b"on", b"and"),
        (b"a", b"a"),
        (b"unknown", b"a"),
    ]:
        assert sum(probability((*context, token)) for token in tokens) == pytest.approx(
            1, abs=1e-12
        )


def assert_scores_match_reference(
    spark, training_texts, rows, min_counts, passes, location=None
):
    model = train_katz(
        make_corpus_df(spark, list(enumerate(training_texts))), min_counts
    )
    if location:
        model.save(location)
        model = KatzModel.load(spark, location)
    actual = collect_results(
        score_documents(make_corpus_df(spark, rows), model, passes),
        "n_tokens",
        "n_known",
        "unigram_score",
        "score",
    )

    probability, counts = fit_reference_katz(training_texts, min_counts)
    assert model.tokens.total == counts.total()
    assert [row[:2] for row in actual] == sort_by_id_and_text(rows)
    for _, text, *values in actual:
        unigram_counts = [counts[ngram] for ngram in padded_ngrams(text, 1)]
        unigram_score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in unigram_counts
        )
        score = sum(
            math.log10(probability(ngram))
            for ngram in padded_ngrams(text, len(min_counts) + 1)
        )
        assert values == pytest.approx(
            [len(unigram_counts), sum(map(bool, unigram_counts)), unigram_score, score],
            abs=1e-4,
        )


def make_rows_to_score():
    rng = random.Random(1)
    texts = [
        *make_training_texts(),
        *(prose(rng, 80, vocabulary=3000) for _ in range(30)),
        "on and on a and and",
    ]
    return [*enumerate(texts), (0, texts[0]), (0, "a a"), (None, "A b")]


def test_reloaded_trigram_model_matches_reference(spark, limits, tmp_path):
    assert_scores_match_reference(
        spark,
        make_training_texts(),
        make_rows_to_score(),
        (1, 2),
        passes=2,
        location=str(tmp_path),
    )


def test_default_model_keeps_singleton_trigrams(spark, limits):
    texts = make_training_texts()[:20]
    documents_df = make_corpus_df(spark, list(enumerate(texts)))
    actual = collect_results(
        score_documents(documents_df, train_katz(documents_df), passes=1), "score"
    )
    probability, _ = fit_reference_katz(texts, (1, 1))
    expected = [
        sum(math.log10(probability(ngram)) for ngram in padded_ngrams(text, 3))
        for text in texts
    ]
    assert [row[-1] for row in actual] == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("min_counts", [(), (2, 1, 1)])
def test_other_ngram_orders_match_reference(spark, min_counts):
    assert_scores_match_reference(
        spark, make_training_texts(), make_rows_to_score(), min_counts, passes=1
    )


@pytest.mark.parametrize(
    ("training", "rows"),
    [([], [(1, "a b"), (2, None)]), (["a b"], []), ([None], [(1, "a")])],
)
def test_handles_empty_input_and_null_text(spark, training, rows):
    assert_scores_match_reference(spark, training, rows, (1, 2), passes=1)


def test_long_text_ngrams_are_yielded_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(parcels, "SHARD_RECORDS", 40)
    tokens_by_row = {7: list(range(2, 150)), 8: [], 9: [5, 6]}
    row_ids = np.array(list(tokens_by_row))
    lengths = np.array([len(ids) for ids in tokens_by_row.values()])
    block = {
        "texts": parcels.pack(parcels.as_table(row_ids, row_ids, row_ids, lengths)),
        "ids": parcels.pack(
            np.array([[token_id for ids in tokens_by_row.values() for token_id in ids]])
        ),
    }
    batches = list(ngrams(block, 3))
    assert max(batch.shape[1] for batch in batches) <= 40
    padded = {row_id: [END, END, *ids, END] for row_id, ids in tokens_by_row.items()}
    expected = [
        [*ids[pos : pos + 3], row_id]
        for row_id, ids in padded.items()
        for pos in range(len(ids) - 2)
    ]
    assert np.hstack(batches).T.tolist() == expected


def test_small_request_batch_does_not_index_entire_shard(monkeypatch):
    token_ids = np.arange(2, 40_002)
    empty = np.empty(0, np.int64)
    tables = {
        "grams": [token_ids, token_ids + 1, np.full_like(token_ids, 10)],
        "contexts": [token_ids, 10 * token_ids, -token_ids],
    }
    shard = parcels.Shard(
        0,
        [{name: parcels.pack(np.array(table)) for name, table in tables.items()}],
        iter(()),
        4,
    )
    level = NgramLevel(
        ShardLayout(2, 1, empty.view(np.uint64), empty),
        np.ones(7),
        np.ones(1, np.int64),
        empty,
        empty,
    )
    index_sizes, fill_table = [], arrays._fill_table
    monkeypatch.setattr(
        arrays,
        "_fill_table",
        lambda keys, *args: index_sizes.append(len(keys)) or fill_table(keys, *args),
    )

    requests = np.array(
        [[40_000, 40_001, 1, 0], [100, 7, 2, 0], [50_000, 8, 3, 0]]
    ).T.copy()
    responses = sorted(
        language_model._resolve_requests(requests, level, shard).T.tolist()
    )
    assert responses == [
        [-1, 1, round(math.log10(1 / 40_000) / LOG_UNIT)],
        [-1, 2, -100],
        [7, 2, 0],
        [8, 3, 0],
    ]
    assert max(index_sizes) < len(token_ids) / 4


def test_count_lookup_handles_frequent_and_rare_tokens():
    tokens = TokenCounts(np.array([0, 1, 2, 3, 9, 50]), np.array([4, 0, 30, 2, 1]))
    ids = np.random.default_rng(0).integers(50, size=200)
    assert (
        tokens.of(ids).tolist() == np.repeat(tokens.counts, tokens.sizes)[ids].tolist()
    )
    assert tokens.of(ids[:0]).tolist() == []
