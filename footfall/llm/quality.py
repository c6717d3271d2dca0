"""Evaluate document quality using heuristic rules and n-gram similarity to a trusted subset of the corpus.

Unigrams and bigrams of tokens (words and runs of punctuation) are hashed into a fixed number of buckets. The trusted
documents and the whole corpus each define a multinomial over the buckets, and a document's score is the mean log
ratio of the two over its unigrams and bigrams (Xie et al., "Data selection for language models via importance
resampling", NeurIPS 2023). Everything runs on built-in Spark functions, in two scans, without shuffling tokens.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.evaluation import let
from footfall.llm.documents import text_string, split_words, wrap_documents
from footfall.operators.lookup import join_lookup

SYMBOLS = r"[#*$%&|<>]"
_TOKEN_PATTERN = r"[^\p{Punct}\s]+|\p{Punct}+"

# Log ratios are fixed-point integers (millionths), so scores do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000
_POSITION_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document fails if it has fewer than ``min_words`` words, more than ``max_repeat_percent``
    of its words in repeated trigrams, or a score below ``min_score``.

    A score of 0 means the text is equally likely under both multinomials. The default allows for noise in short texts
    and small corpora.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.3


def fit_log_ratios(
    documents: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = 1 << 16,
    prior_count: float = 5.0,
) -> list[int]:
    """Return each bucket's log ratio of relative frequency in trusted documents to all documents, in millionths.

    ``trusted_ids`` has a ``doc_id`` column; null, duplicate and unknown ids are ignored. For smoothing,
    ``prior_count`` is added to both the observed trusted count and the count expected from the corpus, so sparse
    buckets stay near 0. Without trusted documents, every log ratio is 0.
    """
    trusted_lookup = trusted_ids.select(
        "doc_id", F.lit(True).alias("trusted")
    ).distinct()
    flagged = join_lookup(
        documents.select("doc_id", "text"), trusted_lookup, ["doc_id"], "left"
    )
    counts = (
        flagged.select("trusted", _tokenize(text_string("text")).alias("tokens"))
        .select(
            "trusted",
            F.inline(F.arrays_zip("tokens", _slice_from(F.col("tokens"), 1))).alias(
                "token", "follower"
            ),
        )
        .select(
            "trusted",
            F.stack(
                F.lit(2), *_ngram_buckets(F.hash("token"), F.hash("follower"), buckets)
            ).alias("bucket"),
        )
        .groupBy("bucket")
        .agg(F.count("trusted").alias("trusted"), F.count("*").alias("raw"))
        .collect()
    )
    trusted_fraction = sum(row.trusted for row in counts) / max(
        1, sum(row.raw for row in counts)
    )
    log_ratios = [0] * buckets
    for bucket, trusted_count, raw_count in counts:
        log_ratios[bucket] = round(
            _FIXED_POINT_SCALE
            * log(
                (trusted_count + prior_count)
                / (raw_count * trusted_fraction + prior_count)
            )
        )
    return log_ratios


def evaluate_quality(
    documents: DataFrame, log_ratios: list[int], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row as ``document``, with its quality metrics and pass/fail flags.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters matching ``SYMBOLS``)
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words in a trigram that occurs more than once in the text
    - ``score``: the mean of ``log_ratios`` over the unigrams and bigrams; null if there are no words
    - ``base_failed``: too short or too repetitive; ``kept``: passes those rules and the score threshold

    A null or empty text has all counts 0 and is not kept. Each row is evaluated only on its text, so ids and
    duplicate rows do not affect the result. A score equal to the threshold passes.
    """
    text = text_string("document.text")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_words_in_repeated_trigrams(words),
        }
        count_columns = (
            count.cast("bigint").alias(name) for name, count in counts.items()
        )
        return F.struct(
            *count_columns, _score_tokens(_tokenize(text), log_ratios).alias("score")
        )

    # The inline generator ensures the metrics are computed once, however often downstream filters reference them.
    metrics = wrap_documents(documents).select(
        "document", F.inline(F.transform(F.array(split_words(text)), compute_metrics))
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    meets_min_score = F.coalesce(F.col("score") >= rules.min_score, F.lit(False))
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & meets_min_score}
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def _slice_from(items: Column, start: int) -> Column:
    return F.slice(items, start + 1, F.size(items))


def _ngram_buckets(token_hash: Column, next_hash: Column, buckets: int) -> list[Column]:
    """Return the unigram and bigram buckets, given the hashes of a token and of the next token or end of text."""
    if buckets & (buckets - 1):
        raise ValueError("the number of buckets must be a power of two")
    return [
        feature.bitwiseAND(buckets - 1)
        for feature in (token_hash, F.shiftright(token_hash, 12).bitwiseXOR(next_hash))
    ]


def _score_tokens(tokens: Column, log_ratios: list[int]) -> Column:
    # A single string literal needs only one JVM call, and Spark constant-folds it into an array.
    ratio_lookup = F.split(F.lit(",".join(map(str, log_ratios))), ",").cast(
        "array<bigint>"
    )

    def sum_ngram_log_ratios(token_hash: Column, next_hash: Column) -> Column:
        unigram_bucket, bigram_bucket = _ngram_buckets(
            token_hash, next_hash, len(log_ratios)
        )
        return F.get(ratio_lookup, unigram_bucket) + F.get(ratio_lookup, bigram_bucket)

    def compute_mean_log_ratio(hashes: Column) -> Column:
        next_hashes = F.concat(_slice_from(hashes, 1), F.array(F.hash(F.lit(None))))
        total = F.aggregate(
            F.zip_with(hashes, next_hashes, sum_ngram_log_ratios),
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + x,
        )
        return F.try_divide(total, F.size(hashes) * (2.0 * _FIXED_POINT_SCALE))

    return let(F.transform(tokens, lambda token: F.hash(token)), compute_mean_log_ratio)


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count words in repeated trigrams: sort packed hash/position integers to find candidates, then verify by text."""

    def encode_trigram(trigram: Column, position: Column) -> Column:
        return F.shiftleft(F.xxhash64(trigram), 32).bitwiseOR(position)

    def resolve_trigram(entry: Column) -> Column:
        position = entry.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, position + 1, 3)).alias("triple"),
            position.alias("position"),
        )

    # The last two entries have fewer than three words, so they never match another entry.
    entries = F.transform(
        F.arrays_zip(words, _slice_from(words, 1), _slice_from(words, 2)),
        encode_trigram,
    )
    candidates = _collect_duplicate_values(
        entries,
        lambda left, right: F.shiftright(left.bitwiseXOR(right), 32) == 0,
        lambda entry: [entry],
    )
    repeated_positions = _collect_duplicate_values(
        F.transform(candidates, resolve_trigram),
        lambda left, right: left.triple == right.triple,
        lambda entry: [entry.position, entry.position + 1, entry.position + 2],
    )
    return F.size(repeated_positions)


def _collect_duplicate_values(
    entries: Column,
    are_equal: Callable[[Column, Column], Column],
    get_values: Callable[[Column], list[Column]],
) -> Column:
    """Sort ``entries`` and return the distinct ``get_values`` results of those that equal an adjacent entry."""

    def get_values_if_equal(left: Column, right: Column) -> Column:
        return F.when(
            are_equal(left, right), F.array(*get_values(left), *get_values(right))
        )

    pairs = let(
        F.sort_array(entries),
        lambda sorted_entries: F.zip_with(
            sorted_entries, _slice_from(sorted_entries, 1), get_values_if_equal
        ),
    )
    return F.array_distinct(F.flatten(F.array_compact(pairs)))
