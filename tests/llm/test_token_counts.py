"""Test chunked token counts against the tokenizer libraries run on unchunked texts."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from footfall.llm.token_counts import TokenizerFile, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_by_id_and_text,
    prose,
    collect_results,
)

# Synthetic fragments that may tokenize differently when split at a chunk boundary.
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    "'ll",
    "'",
    "re",
    "ẹ́",
    " ́",
    "ΟΔΟΣ",
    "İ",
    "😀",
    "漢字",
    "123",
    "!!",
    "<s>",
]
WHITESPACE_SEPARATORS = [" ", " ", " ", "   ", "\n", "\n\n ", " ", "\x1c", "\x0b"]


@pytest.fixture
def folder():
    return Path(
        os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    )


def count_reference_tokens(path, texts):
    if path.suffix == ".model":
        return [
            len(ids)
            for ids in sentencepiece.SentencePieceProcessor(
                model_file=str(path)
            ).encode(texts)
        ]
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_unchunked_counts(spark, folder, name):
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(
            rng.choices(
                [*EDGE_CASE_FRAGMENTS, *WHITESPACE_SEPARATORS, "word"], k=length
            )
        )
        for length in [9, 40, 300, 2000] * 12
    ]
    long_run_texts = [
        f"{prose(rng, 100)} {filler * 900} {prose(rng, 100)}"
        for filler in ("ab", " ", "!")
    ]
    texts = [*EDGE_CASE_TEXTS, *fuzzed_texts, *long_run_texts, prose(rng, 6000)]
    rows = sort_by_id_and_text(
        [*enumerate(texts), (None, "no id"), (0, texts[-1]), (0, texts[-1])]
    )

    tokenizer = TokenizerFile.read(
        folder / name, splits_at_spaces=name.startswith("word")
    )
    actual = collect_results(
        count_tokens(make_corpus_df(spark, rows), tokenizer, 300, 150),
        "n_bytes",
        "n_tokens",
        "n_chunks",
    )
    expected_counts = count_reference_tokens(
        folder / name, [text or "" for _, text in rows]
    )
    assert [row[:-1] for row in actual] == [
        (*row, len((row[1] or "").encode()), n)
        for row, n in zip(rows, expected_counts, strict=True)
    ]
    assert max(row[-1] for row in actual) > 50


def test_handles_empty_input(spark, folder):
    assert (
        collect_results(
            count_tokens(
                make_corpus_df(spark, []),
                TokenizerFile.read(folder / "word_bpe_49k.json"),
            ),
            "n_tokens",
        )
        == []
    )


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        TokenizerFile.read("ranks.tiktoken")
