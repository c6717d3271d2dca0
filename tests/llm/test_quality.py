"""Test quality metrics against a pure-Python reference, and classification of documents with no training label."""

import random

from pyspark.sql import functions as F

from footfall.feeds import FeedReader
from footfall.llm.quality import QualityRules, fit_log_ratios, evaluate_quality
from footfall.sources.tables import create_small_dataframe
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.corpora import (
    make_corpus_df,
    sort_by_id_and_text,
    prose,
    collect_results,
    generate_rows_with_duplicates,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
]


def make_doc_ids_df(spark, doc_ids):
    return create_small_dataframe(
        spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint"
    )


def test_metrics_match_brute_force(spark):
    def make_text(start, end):
        return " ".join(map(str, range(start, end)))

    boundary_texts = [
        make_text(0, 49),
        make_text(0, 50),
        f"{make_text(0, 45)} {make_text(0, 15)}",
        f"{make_text(0, 44)} {make_text(0, 15)}",
    ]
    rows = [
        *generate_rows_with_duplicates(),
        *enumerate(
            [*boundary_texts, "a a a", "a a a a", "<#>\n \n<#>\n \n<#> \n$*%&|"]
        ),
    ]
    actual = collect_results(
        evaluate_quality(make_corpus_df(spark, rows), [0]), *METRIC_COLUMNS
    )
    assert actual == sort_by_id_and_text(
        (*row, *compute_quality_metrics(row[1])) for row in rows
    )


def test_rejects_text_dissimilar_to_trusted_documents(spark, limits):
    rng = random.Random(0)
    texts = [prose(rng, 200) for _ in range(60)]
    rows = list(
        enumerate([*texts[:50], *(text.replace(" ", " >> ") for text in texts[50:])])
    )
    log_ratios = fit_log_ratios(
        make_corpus_df(spark, rows), make_doc_ids_df(spark, [*range(20), 3, None, 999])
    )
    actual = collect_results(
        evaluate_quality(make_corpus_df(spark, rows), log_ratios), "kept"
    )
    assert [row[-1] for row in actual] == [True] * 50 + [False] * 10


def test_score_is_a_mean_and_threshold_is_inclusive(spark):
    documents_df = make_corpus_df(spark, [(1, "a b, c"), (2, "word " * 3), (3, None)])
    for min_score, should_keep in [(-0.25, True), (-0.2499, False)]:
        scored_df = evaluate_quality(
            documents_df, [-250_000], QualityRules(min_words=0, min_score=min_score)
        )
        assert [row[2:] for row in collect_results(scored_df, "score", "kept")] == [
            (-0.25, should_keep),
            (-0.25, should_keep),
            (None, False),
        ]


def test_log_ratios_are_zero_without_trusted_documents(spark):
    assert (
        fit_log_ratios(
            make_corpus_df(spark, [(1, "a b")]), make_doc_ids_df(spark, []), buckets=4
        )
        == [0] * 4
    )
    assert (
        fit_log_ratios(
            make_corpus_df(spark, []), make_doc_ids_df(spark, [1]), buckets=4
        )
        == [0] * 4
    )
    assert (
        collect_results(
            evaluate_quality(make_corpus_df(spark, []), [0]), *METRIC_COLUMNS
        )
        == []
    )


def test_held_out_accuracy(spark, medium_feeds):
    documents_df, labels_df = (
        FeedReader(spark, medium_feeds).read(name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scored_df = evaluate_quality(
        documents_df,
        fit_log_ratios(
            documents_df, labels_df.filter(~is_held_out).filter("quality = 1")
        ),
    )
    predictions_df = (
        scored_df.filter("n_words >= 50")
        .select("document.doc_id", "kept")
        .join(labels_df.filter(is_held_out), "doc_id")
    )
    assert (
        predictions_df.agg(
            F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.97
    )
