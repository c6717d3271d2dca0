"""Test boilerplate line removal against a pure-Python reference, including index inserts, deletes and save/load."""

import random

import numpy as np
import pytest

from footfall.llm.lines import LineIndex, remove_boilerplate
from tests.llm.brute_force import find_boilerplate_lines, remove_boilerplate_lines
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, collect_results

COLUMNS = ["n_lines", "dropped_lines", "text"]


def make_synthetic_rows():
    rng = random.Random(0)

    def make_line():
        prefix = rng.choice([str.lower, str.upper])(rng.choice(["line", "ligné"]))
        return rng.choice(
            [f"{prefix} {int(rng.expovariate(0.04))}"] * 9 + [""]
        ) + rng.choice(["", " ", "\r"])

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 14))) for _ in range(150)
    ]
    return [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "\n".join(map(str, range(20_000)))]),
        (None, texts[0]),
        *[(3, "rare")] * 12,
    ]


def test_remove_boilerplate_matches_brute_force(spark, limits):
    rows = make_synthetic_rows()
    assert collect_results(
        remove_boilerplate(make_corpus_df(spark, rows)), *COLUMNS
    ) == list(remove_boilerplate_lines(rows, find_boilerplate_lines(rows, 10)))


def test_incremental_index_updates_match_full_rebuild(spark, tmp_path):
    def assert_matches_reference(index, indexed_rows):
        boilerplate = find_boilerplate_lines(indexed_rows, 3)
        assert collect_results(
            index.clean(make_corpus_df(spark, rows)), *COLUMNS
        ) == list(remove_boilerplate_lines(rows, boilerplate))
        slots = b"".join(row.slots for row in index.filters.collect())
        assert np.count_nonzero(np.frombuffer(slots, np.uint16)) == len(boilerplate)

    rows = make_synthetic_rows()[:150]
    initial_index = LineIndex.empty(spark, min_documents=3, shards=2).insert(
        make_corpus_df(spark, rows[:10])
    )
    updated_index = initial_index.insert(make_corpus_df(spark, rows[5:]))
    assert_matches_reference(updated_index, rows)

    updated_index.delete(spark.range(40, 500).toDF("doc_id")).save(
        str(tmp_path / "index")
    )
    assert_matches_reference(LineIndex.load(spark, str(tmp_path / "index")), rows[:40])
    assert_matches_reference(initial_index, rows[:10])


def test_handles_empty_input(spark):
    assert (
        collect_results(remove_boilerplate(make_corpus_df(spark, [])), *COLUMNS) == []
    )


def test_rejects_min_documents_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        LineIndex.empty(spark, min_documents=0)
