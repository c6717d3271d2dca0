"""Brute-force Python reference implementations that share no code with the corpus operators under test."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tests.llm.corpora import (
    sort_by_id_and_text,
    rank,
    positions_to_spans,
    sliding_windows,
    split_words,
)


def deduplicate_byte_spans(rows, length):
    encoded_texts = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(
        data[pos : pos + length]
        for data in encoded_texts
        for pos in range(len(data) - length + 1)
    )
    for row, data in zip(rows, encoded_texts, strict=True):
        start_spans = positions_to_spans(
            {
                pos
                for pos in range(len(data))
                if ngram_counts[data[pos : pos + length]] > 1
            }
        )
        removed_positions = {
            pos
            for span in start_spans
            for pos in range(span["start"], span["end"] + length - 1)
        }
        yield *row, len(data), positions_to_spans(removed_positions), bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )


def deduplicate_word_spans(rows, length):
    first_ranks = {}
    for doc_id, text in sort_by_id_and_text(rows):
        words = split_words(text)
        duplicate_starts = [
            pos
            for pos, ngram in enumerate(sliding_windows(words, length))
            if first_ranks.setdefault(ngram, rank(doc_id)) < rank(doc_id)
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(length)
        }
        yield doc_id, text, len(words), positions_to_spans(removed_positions), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


def shingles(text, length):
    words = split_words(text, lower_case=True)
    return frozenset(sliding_windows(words, min(length, len(words))) if words else ())


def links(sets, threshold_percent):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def find_connected_components(rows, rule):
    shingle_sets = [shingles(text, rule.shingle_words) for _, text in rows]
    labels = list(range(len(rows)))
    for src, dst, _ in links(shingle_sets, rule.percent):
        min_label, max_label = sorted([labels[src], labels[dst]])
        labels = [min_label if label == max_label else label for label in labels]
    return [
        (*row, len(shingle_set), rows[label][0])
        for row, shingle_set, label in zip(rows, shingle_sets, labels, strict=True)
    ]


def compute_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeated_word_count = len(
        {
            pos + offset
            for pos, trigram in enumerate(sliding_windows(words, 3))
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * repeated_word_count > len(words)
    return (
        len(words),
        len(b"".join(words).decode()),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
        not failed,
    )


def find_boilerplate_lines(rows, min_documents):
    keys_per_doc = (
        {line.strip() for line in (text or "").encode().lower().split(b"\n")}
        for _, text in set(rows)
    )
    return {
        key
        for key, count in Counter(
            key for doc_keys in keys_per_doc for key in doc_keys
        ).items()
        if key and count >= min_documents
    }


def remove_boilerplate_lines(rows, boilerplate):
    for doc_id, text in sort_by_id_and_text(rows):
        lines = (text or "").split("\n")
        removed_positions = [
            pos
            for pos, line in enumerate(lines)
            if line.encode().lower().strip() in boilerplate
        ]
        yield doc_id, text, len(lines), removed_positions, "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed_positions
        )


def padded_ngrams(text, order):
    return sliding_windows(
        [None] * (order - 1) + split_words(text, lower_case=True) + [None], order
    )


def fit_reference_katz(texts, min_counts):
    """Fit a Katz backoff model; return P(last token | context) and unigram counts. ``None`` marks a text boundary."""
    counts_by_order = {
        n: Counter(ngram for text in texts for ngram in padded_ngrams(text, n))
        for n in range(1, len(min_counts) + 2)
    }
    discounted_counts = defaultdict(dict)
    context_totals = Counter()
    for ngram_counts, min_count in zip(
        counts_by_order.values(), [1, *min_counts], strict=True
    ):
        count_of_counts = Counter(ngram_counts.values())
        for ngram, count in ngram_counts.items():
            discount = 1
            if count <= 5 and count_of_counts[1] not in (0, 6 * count_of_counts[6]):
                cutoff_correction = 6 * count_of_counts[6] / count_of_counts[1]
                discount = (
                    (count + 1)
                    * count_of_counts[count + 1]
                    / (count * count_of_counts[count])
                    - cutoff_correction
                ) / (1 - cutoff_correction)
            context_totals[ngram[:-1]] += count
            if count >= min_count:
                discounted_counts[ngram[:-1]][ngram[-1]] = count * (
                    discount if 0 < discount < 1 else 1
                )

    @cache
    def denominator(context):
        return context_totals[context] + math.isclose(
            context_totals[context], sum(discounted_counts[context].values())
        )

    @cache
    def backoff_weight(context):
        lower_order_mass = (
            sum(
                probability((*context[1:], word)) for word in discounted_counts[context]
            )
            if context
            else 0
        )
        return (1 - sum(discounted_counts[context].values()) / denominator(context)) / (
            1 - lower_order_mass
        )

    def probability(ngram):
        if ngram[-1] in discounted_counts[ngram[:-1]]:
            return discounted_counts[ngram[:-1]][ngram[-1]] / denominator(ngram[:-1])
        return backoff_weight(ngram[:-1]) * (probability(ngram[1:]) if ngram[1:] else 1)

    return probability, counts_by_order[1]


def passes_luhn(text):
    digits = re.sub(r"\D", "", text)[::-1]
    doubled = "".join(
        str(int(digit) * (1 + pos % 2)) for pos, digit in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(re.findall(r"\d", text)) <= 15,
    ),
}


def find_pii_matches(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
