"""Test the containment search against a brute-force comparison of all document and benchmark item pairs."""

import random

import pytest

from footfall.llm.contamination import decontaminate, find_contamination
from footfall.sources.tables import create_small_dataframe
from tests.comparison import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    apply_random_edits,
    prose,
    sliding_windows,
    split_words,
)


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def test_find_contamination_matches_brute_force(spark, limits):
    rng = random.Random(0)
    texts = [prose(rng, length) for length in (4, 5, 6, 8, 12, 14, 20, 21, 37, 60, 140)]
    items = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (9, texts[9]), (None, texts[8])]

    def make_contaminated_text(item_text):
        item_words = apply_random_edits(rng, item_text, rng.choice([0, 0, 1, 3])).split(
            " "
        )
        split_idx = rng.choice([0, 0, len(item_words) // 2])
        return " ".join(
            [
                prose(rng, rng.choice([0, 50, 3000])),
                *item_words[:split_idx],
                prose(rng, 300),
                *item_words[split_idx:],
            ]
        )

    rows = list(
        enumerate(
            [
                *(make_contaminated_text(rng.choice(texts)) for _ in range(120)),
                texts[3].upper(),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    rows += [(None, texts[7]), (-1, texts[6]), (-1, texts[6]), (-1, "clean")]
    shingled_docs = [
        (
            key,
            {
                shingle
                for n in range(1, 6)
                for shingle in sliding_windows(split_words(text, True), n)
            },
        )
        for key, text in set(rows)
    ]
    shingled_items = [
        (key, set(sliding_windows(words, min(len(words), 5))))
        for key, text in set(items)
        if (words := split_words(text, True))
    ]
    expected = {
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in shingled_docs
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 100 * len(item_shingles & doc_shingles) >= 80 * len(item_shingles)
    }
    actual = to_sorted_tuples(
        find_contamination(make_corpus_df(spark, rows), make_benchmark_df(spark, items))
    )
    assert len(actual) == len(expected) > 50
    assert set(actual) == expected


def test_drops_only_rows_at_or_above_threshold(spark):
    rows = [(1, "x A b c d e f g h y"), (1, "a b c d e f g"), (2, None), (2, None)]
    documents_df = make_corpus_df(spark, rows)
    clean_df = decontaminate(
        documents_df, make_benchmark_df(spark, [(1, "a b c d e f g h i")])
    )
    assert clean_df.columns == documents_df.columns
    assert to_sorted_tuples(clean_df, "doc_id", "text") == rows[1:]


def test_items_shorter_than_a_shingle_require_full_match(spark):
    benchmark_df = make_benchmark_df(
        spark, [(1, "Q"), (2, "a b"), (3, "a b c"), (4, "a b b c"), (5, " "), (6, None)]
    )
    rows = [
        (1, "q"),
        (2, "x y A\tb\nc z"),
        (3, "a b b c"),
        (4, "qq b x a"),
        (5, "b c"),
        (6, ""),
        (7, None),
    ]
    actual = to_sorted_tuples(
        find_contamination(make_corpus_df(spark, rows), benchmark_df)
    )
    assert actual == [
        (*pair, 1, 1, 1.0) for pair in [(1, 1), (2, 2), (2, 3), (3, 2), (3, 4)]
    ]
    assert (
        to_sorted_tuples(
            decontaminate(make_corpus_df(spark, rows), benchmark_df), "doc_id", "text"
        )
        == rows[3:]
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c d e")]), ([(1, "a b c d e")], [])]
)
def test_handles_empty_input(spark, rows, items):
    assert (
        find_contamination(
            make_corpus_df(spark, rows), make_benchmark_df(spark, items)
        ).count()
        == 0
    )
