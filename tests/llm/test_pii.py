"""Test the PII patterns against their reference definitions, and the tagger on held-out passages.

All addresses, numbers and keys in this module are synthetic test data.
"""

import random

import pytest

from footfall.llm.pii import find_personal_data, train_tagger
from footfall.llm.pii_examples import generate_synthetic_examples
from footfall.llm.pii_patterns import find_pattern_spans
from tests.llm.brute_force import find_pii_matches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_by_id_and_text,
    prose,
    collect_results,
)

HEX = "0123456789abcdef" * 2 + "01234567"


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    return train_tagger(
        make_corpus_df(spark, [(doc_id, prose(rng, 40)) for doc_id in range(200)])
    )


def test_patterns_match_reference():
    rng = random.Random(0)
    fragments = [
        *"a_@@...+- ()é\n",
        "1",
        "0",
        "25",
        "256",
        "0001",
        "1.1",
        "b.c",
        "4111111111111111",
        "+1 555 010",
    ]
    for _ in range(4000):
        text = "".join(rng.choices(fragments, k=20))
        assert find_pattern_spans(text) == find_pii_matches(text)


def test_held_out_accuracy(tagger):
    texts, gold_spans = zip(
        *generate_synthetic_examples(
            [prose(random.Random(1), 500, 3000)], 1000, seed=1
        ),
        strict=True,
    )
    assert (
        sum(
            predicted == expected
            for predicted, expected in zip(
                tagger.tag(list(texts)), gold_spans, strict=True
            )
        )
        > 950
    )


def test_spans_and_masking(spark, tagger):
    cases = {
        "😀 write to jo.81@mail7.example.com, soon": "😀 write to [EMAIL], soon",
        "des +1 (826) 555-0181 192.0.2.204 du": "des [PHONE] [IP] du",
        "re 4111111111111111 5555555555554444 and": "re [CARD] [CARD] and",
        f'it token = "{HEX}" was': 'it token = "[SECRET]" was',
        f'THE!! TOKEN = "{HEX.upper()}"!! OF!!': 'THE!! TOKEN = "[SECRET]"!! OF!!',
        "ring (202) 555-0143 or\n000-12-3456": "ring [PHONE] or\n[SSN]",
        "+4111111111111111@a.example.com": "[EMAIL]",
    }
    non_pii_texts = [
        f"see commit {HEX} for",
        "in 4111111111111112 of",
        "License, Version 2.0.",
        "on 2024-03-15 at 300.1.2.3",
    ]
    cases |= {text: text or "" for text in [*non_pii_texts, *EDGE_CASE_TEXTS]}
    rows = [
        *enumerate(cases),
        (None, non_pii_texts[0]),
        (0, non_pii_texts[0]),
        (0, non_pii_texts[0]),
    ]
    actual = collect_results(
        find_personal_data(make_corpus_df(spark, rows), tagger), "text", "spans"
    )
    assert [row[:3] for row in actual] == sort_by_id_and_text(
        (*row, cases[row[1]]) for row in rows
    )
    assert next(row[-1] for row in actual if row[0] == 1) == [
        {"kind": "phone", "start": 4, "end": 21, "by_pattern": False},
        {"kind": "ip", "start": 22, "end": 33, "by_pattern": True},
    ]


def test_ibans_with_letter_groups_are_fully_masked(spark, tagger):
    # These are fictitious example accounts. The tagger is not trained on the Irish, Latvian or Qatari formats.
    ibans = [
        "GB29 NWBK 6016 1331 9268 19",
        "NL91 ABNA 0417 1643 00",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
        "SC18 SSCB 1101 0000 0000 0000 1497 USD",
        "IE29 AIBK 9311 5212 3456 78",
        "LV80 BANK 0000 4351 9500 1",
        "QA58 DOHB 0000 1234 5678 90AB CDEF G",
        "DE89 3704 0044 0532 0130 00",
    ]
    template = "please be so kind as to send the rest of it to {} and let us know when that is done"
    rows = list(enumerate(map(template.format, ibans)))
    actual = collect_results(
        find_personal_data(make_corpus_df(spark, rows), tagger), "text"
    )
    assert [row[-1] for row in actual] == [template.format("[IBAN]")] * len(ibans)


def test_long_texts_are_scanned_without_truncation(spark, tagger):
    texts = [
        "a" * 300_000 + " @ a@b.example",
        "0" * 50_000 + ".1.2.3",
        "call 202-555-0143 now " * 300,
    ]
    actual = collect_results(
        find_personal_data(make_corpus_df(spark, list(enumerate(texts))), tagger),
        "text",
    )
    assert [row[-1] for row in actual] == [
        "a" * 300_000 + " @ [EMAIL]",
        "[IP]",
        "call [PHONE] now " * 300,
    ]


def test_handles_empty_input(spark):
    assert (
        collect_results(
            find_personal_data(
                make_corpus_df(spark, []),
                train_tagger(make_corpus_df(spark, []), examples=50),
            ),
            "spans",
        )
        == []
    )
