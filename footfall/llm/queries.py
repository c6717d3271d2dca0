"""Report queries that run the corpus operators with production settings, given a SparkSession and a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``quality``) and
``benchmark`` (``item_id``, ``text``), each stored as ``<name>.parquet``. The queries return counts and digests
instead of the full texts that the operators produce.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.feeds import FeedReader
from footfall.llm.contamination import find_contamination
from footfall.llm.documents import total_span_length
from footfall.llm.language_model import score_documents, train_katz
from footfall.llm.lines import remove_boilerplate
from footfall.llm.mixing import cyclic_weights, plan_mix
from footfall.llm.near_duplicates import group_near_duplicates
from footfall.llm.pii import find_personal_data, train_tagger
from footfall.llm.pii_patterns import PATTERNS
from footfall.llm.quality import fit_log_ratios, evaluate_quality
from footfall.llm.repeated_bytes import remove_repeated_bytes
from footfall.llm.repeated_words import remove_repeated_passages
from footfall.llm.token_counts import TokenizerFile, count_tokens

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return (
        FeedReader(spark, data_dir)
        .read("labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix and which shards they are assigned to."""
    documents = _read_documents(spark, data_dir)
    return plan_mix(documents, cyclic_weights(documents, SOURCE_WEIGHTS)).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("placements")).alias("taken"),
        F.array_join(F.col("placements.shard").cast("array<string>"), ",").alias(
            "shards"
        ),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing 400-byte substrings that occur more than once."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "document.doc_id",
        "n_bytes",
        total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality filter."""
    documents = _read_documents(spark, data_dir)
    quality_df = evaluate_quality(
        documents, fit_log_ratios(documents, read_trusted_ids(spark, data_dir))
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_df.select(
        "document.doc_id", *metric_columns, "base_failed", "kept", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log probability under a trigram model trained on 80% of the corpus, and a baseline."""

    def is_held_out(id_column: str) -> Column:
        return (F.crc32(F.col(id_column).cast("string")) % 5).eqNullSafe(1)

    documents = _read_documents(spark, data_dir)
    model = train_katz(documents.filter(~is_held_out("doc_id")))
    return score_documents(documents, model).select(
        "document.doc_id",
        is_held_out("document.doc_id").alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens.total).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    return find_contamination(
        _read_documents(spark, data_dir), FeedReader(spark, data_dir).read("benchmark")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the pattern matches, and all spans as a string."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(matches, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    documents = _read_documents(spark, data_dir)
    matches = F.filter("spans", lambda span: span.by_pattern)
    return find_personal_data(documents, train_tagger(documents)).select(
        "document.doc_id",
        *map(count_matches, PATTERNS),
        F.sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing 50-word passages that appear in an earlier document."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "document.doc_id",
        "n_words",
        total_span_length("removed").alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's size in bytes and tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(
        _read_documents(spark, data_dir),
        TokenizerFile.read(path, splits_at_spaces=True),
    ).select(
        "document.doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "n_chunks",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return group_near_duplicates(_read_documents(spark, data_dir)).select(
        "document.doc_id", "n_shingles", "component_id"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing lines that appear in at least ten documents."""
    return remove_boilerplate(_read_documents(spark, data_dir)).select(
        "document.doc_id",
        "n_lines",
        F.size("dropped_lines").cast("bigint").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeedReader(spark, data_dir).read("documents")
