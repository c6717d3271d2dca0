"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from footfall.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from tests.comparison import to_sorted_tuples
from tests.llm.brute_force import find_connected_components, links, shingles
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    sort_by_id_and_text,
    prose,
    collect_results,
    generate_rows_with_duplicates,
)


@pytest.mark.parametrize(
    "rule", [SimilarityRule(), SimilarityRule(shingle_words=1, percent=60)]
)
def test_groups_match_brute_force(spark, limits, rule):
    rows = sort_by_id_and_text(generate_rows_with_duplicates(rule.percent))
    actual = collect_results(
        group_near_duplicates(make_corpus_df(spark, rows), rule),
        "n_shingles",
        "component_id",
    )
    assert actual == find_connected_components(rows, rule)


def test_pairs_cover_similar_distinct_sets_and_link_duplicates_to_first_occurrence(
    spark, tight_limits
):
    rng = random.Random(1)
    template = prose(rng, 90)
    texts = [apply_random_edits(rng, template, rng.randint(0, 5)) for _ in range(80)]
    shingle_sets = [shingles(text, 5) for text in texts]
    canonical_ids = {shingle_sets.index(shingle_set) for shingle_set in shingle_sets}
    expected = [
        (i, j, jaccard)
        for i, j, jaccard in links(shingle_sets, 80)
        if i in canonical_ids and (j in canonical_ids or jaccard == 1)
    ]
    assert (
        to_sorted_tuples(
            find_similar_pairs(make_corpus_df(spark, list(enumerate(texts))))
        )
        == expected
    )


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    def make_text(num_shingles):
        return " ".join(f"w{i}" for i in range(num_shingles + 4))

    chain = [
        (7, make_text(16)),
        (3, make_text(20)),
        (5, make_text(25)),
        (9, make_text(32)),
    ]
    documents_df = make_corpus_df(
        spark,
        [
            *chain,
            (9, make_text(32)),
            (11, ""),
            (12, None),
            (13, "Short one"),
            (14, "short  ONE"),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id") == [
        (3,),
        (9,),
        (11,),
        (12,),
        (13,),
    ]


def test_handles_empty_input(spark):
    assert (
        collect_results(
            group_near_duplicates(make_corpus_df(spark, [])),
            "n_shingles",
            "component_id",
        )
        == []
    )
