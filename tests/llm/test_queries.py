"""Test report counts and digests on the shared test corpus against brute-force references."""

import hashlib
import math
import os
import zlib
from collections import Counter

import pytest
import tokenizers

from footfall.feeds import FeedReader
from footfall.llm import queries
from footfall.llm.near_duplicates import SimilarityRule
from tests.comparison import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import split_words


@pytest.fixture(scope="module")
def rows(spark, small_feeds):
    return to_sorted_tuples(
        FeedReader(spark, small_feeds).read("documents"), "doc_id", "text"
    )


@pytest.fixture
def report(spark, small_feeds):
    """Return a function that runs a report, validates the schema of its leading columns and collects them."""

    def run_report(query, schema_ddl):
        result_df = query(spark, small_feeds)
        expected_dtypes = [
            tuple(column.split())
            for column in f"doc_id bigint, {schema_ddl}".split(", ")
        ]
        assert result_df.dtypes[: len(expected_dtypes)] == expected_dtypes
        return to_sorted_tuples(result_df, *dict(expected_dtypes))

    return run_report


def digest(data):
    return hashlib.sha256(data).hexdigest()


def test_source_mix(report, rows):
    actual = report(
        queries.source_mix,
        "size bigint, source_size bigint, target double, taken bigint",
    )
    assert [row[:2] for row in actual] == [
        (doc_id, len(split_words(text))) for doc_id, text in rows
    ]
    assert all(
        sampled_size in (0, size, 2 * size, 3 * size)
        for _, size, *_, sampled_size in actual
    )
    assert sum(row[-1] for row in actual) == pytest.approx(
        sum(row[1] for row in actual), rel=0.05
    )


def test_suffix_array_dedup(report, rows):
    actual = report(
        queries.suffix_array_dedup,
        "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    )
    assert actual == [
        (doc_id, size, size - len(retained_bytes), len(spans), digest(retained_bytes))
        for doc_id, _, size, spans, retained_bytes in brute_force.deduplicate_byte_spans(
            rows, 400
        )
    ]


def test_quality_rules(report, rows):
    metrics_ddl = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    actual = report(
        queries.quality_rules, f"{metrics_ddl}, base_failed boolean, kept boolean"
    )
    assert [row[:-1] for row in actual] == [
        (doc_id, *brute_force.compute_quality_metrics(text)[:-1])
        for doc_id, text in rows
    ]


def test_language_model_scores(report, rows):
    metrics_ddl = (
        "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint"
    )
    actual = report(
        queries.language_model_scores, f"{metrics_ddl}, base_score double, score double"
    )
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    probability, token_counts = brute_force.fit_reference_katz(
        [text for doc_id, text in rows if doc_id not in held_out_ids], (1, 1)
    )
    for (doc_id, text), (_, is_held_out, _, _, train_tokens, _, score) in zip(
        rows, actual, strict=True
    ):
        assert (is_held_out, train_tokens) == (
            doc_id in held_out_ids,
            token_counts.total(),
        )
        assert score == pytest.approx(
            sum(
                math.log10(probability(ngram))
                for ngram in brute_force.padded_ngrams(text, 3)
            )
        )
    assert sum(row[-1] - row[-2] for row in actual if row[1]) > 0


def test_benchmark_contamination(spark, small_feeds, report, rows):
    items = to_sorted_tuples(FeedReader(spark, small_feeds).read("benchmark"))
    shingled_docs, shingled_items = (
        [(key, brute_force.shingles(text, 5)) for key, text in records]
        for records in (rows, items)
    )
    expected = [
        (doc_id, item_id)
        for doc_id, doc_shingles in shingled_docs
        for item_id, item_shingles in shingled_items
        if 5 * len(doc_shingles & item_shingles) >= 4 * len(item_shingles)
    ]
    assert report(queries.benchmark_contamination, "item_id bigint") == expected != []


def test_personal_data(report, rows):
    metrics_ddl = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint"
    actual = report(
        queries.personal_data, f"{metrics_ddl}, base_sha256 string, spans string"
    )
    for (doc_id, text), (*values, spans) in zip(rows, actual, strict=True):
        matches = sorted(brute_force.find_pii_matches(text), key=lambda match: match[1])
        expected_spans, counts_by_kind = [
            "{}:{}:{}".format(*match) for match in matches
        ], Counter(kind for kind, *_ in matches)
        expected_counts = [
            counts_by_kind[kind] for kind in brute_force.REFERENCE_PII_PATTERNS
        ]
        assert values == [
            doc_id,
            *expected_counts,
            digest(",".join(expected_spans).encode()),
        ]
        assert set(expected_spans) <= set(spans.split(","))


def test_substring_dedup(report, rows):
    assert report(
        queries.substring_dedup, "n_words bigint, n_removed bigint, kept_sha256 string"
    ) == [
        (doc_id, size, size - len(retained_words), digest(b" ".join(retained_words)))
        for doc_id, _, size, _, retained_words in brute_force.deduplicate_word_spans(
            rows, 50
        )
    ]


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
def test_token_counts(report, rows):
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    counts = [len(tokenizer.encode(text, add_special_tokens=False)) for _, text in rows]
    assert report(
        queries.token_counts, "n_bytes bigint, n_tokens bigint, over_limit boolean"
    ) == [
        (doc_id, len(text.encode()), count, count > 2048)
        for (doc_id, text), count in zip(rows, counts, strict=True)
    ]


def test_jaccard_groups(report, rows):
    expected = [
        (doc_id, *rest)
        for doc_id, _, *rest in brute_force.find_connected_components(
            rows, SimilarityRule()
        )
    ]
    assert (
        report(queries.jaccard_groups, "n_shingles bigint, component_id bigint")
        == expected
    )


def test_line_dedup(report, rows):
    assert report(
        queries.line_dedup, "n_lines bigint, n_dropped bigint, kept_sha256 string"
    ) == [
        (doc_id, num_lines, len(dropped_lines), digest(text.encode()))
        for doc_id, _, num_lines, dropped_lines, text in brute_force.remove_boilerplate_lines(
            rows, brute_force.find_boilerplate_lines(rows, 10)
        )
    ]
