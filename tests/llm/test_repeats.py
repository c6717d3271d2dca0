"""Test byte-level and word-level substring deduplication against brute-force references."""

import pytest

from footfall.llm.repeated_bytes import remove_repeated_bytes
from footfall.llm.repeated_words import remove_repeated_passages
from tests.llm.brute_force import deduplicate_byte_spans, deduplicate_word_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_by_id_and_text,
    collect_results,
    generate_rows_with_duplicates,
    split_words,
)


@pytest.mark.parametrize("length", [400, 23])
def test_byte_dedup_matches_brute_force(spark, limits, length):
    rows = generate_rows_with_duplicates(length)
    actual = collect_results(
        remove_repeated_bytes(make_corpus_df(spark, rows), length),
        "n_bytes",
        "removed",
        "kept",
    )
    assert actual == sort_by_id_and_text(deduplicate_byte_spans(rows, length))


def test_byte_dedup_respects_document_but_not_character_boundaries(spark):
    rows = [(1, "12abc"), (2, "def34"), (3, "abcdef"), (4, "wxyé"), (5, "wxyè")]
    actual = [
        row[-1]
        for row in collect_results(
            remove_repeated_bytes(make_corpus_df(spark, rows), 4), "kept"
        )
    ]
    assert actual == [b"12abc", b"def34", b"abcdef", b"\xa9", b"\xa8"]


@pytest.mark.parametrize(("window", "first_length"), [(50, None), (3, 1)])
def test_word_dedup_matches_brute_force(spark, limits, window, first_length):
    rows = generate_rows_with_duplicates(window)
    actual = collect_results(
        remove_repeated_passages(make_corpus_df(spark, rows), window, first_length),
        "n_words",
        "removed",
        "text",
    )
    assert [(*row[:-1], split_words(row[-1])) for row in actual] == list(
        deduplicate_word_spans(rows, window)
    )


def test_word_dedup_keeps_passage_in_lowest_doc_id_and_preserves_whitespace(spark):
    rows = [(5, "Start\n\na  b\tc\nend  here"), (2, "x a b c"), (9, "A b c")]
    actual = [
        row[-1]
        for row in collect_results(
            remove_repeated_passages(make_corpus_df(spark, rows), 3, 2), "text"
        )
    ]
    assert actual == ["x a b c", "Start\n\nend  here", "A b c"]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_removes_nothing_below_minimum_length(spark, remove, texts):
    rows = list(enumerate(texts))
    assert collect_results(remove(make_corpus_df(spark, rows)), "removed") == [
        (*row, []) for row in rows
    ]


@pytest.mark.parametrize(("size", "removed"), [(399, False), (400, True)])
def test_byte_dedup_uses_byte_threshold_and_removes_all_occurrences(
    spark, size, removed
):
    passage = " ".join(f"w{i}" for i in range(200))[:size]
    assert len(split_words(passage)) > 50
    rows = [(1, f"<{passage}>"), (2, f"[{passage}]")]
    actual = [
        row[-1].decode()
        for row in collect_results(
            remove_repeated_bytes(make_corpus_df(spark, rows)), "kept"
        )
    ]
    assert actual == (["<>", "[]"] if removed else [text for _, text in rows])
