"""Find and mask personal data: by fixed patterns, and by a trained tagger for what they miss.

The tagger is a semi-Markov conditional random field. It scores whole spans by their shape, checksums and
surroundings, and chooses boundaries and kinds together. So it tells a phone number from the address right behind it,
reads numbers in other layouts, and takes a hash for a secret only where the words before it say so. Tagging is one
scan without a shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.documents import text_bytes, text_string, wrapped
from footfall.llm.pii_examples import made_up_examples
from footfall.llm.pii_features import CLUE, Passage
from footfall.llm.pii_patterns import Span, pattern_spans
from footfall.llm.semi_crf import NO_FEATURE, OUTSIDE, Segments, SemiCrf, fit_semi_crf

KINDS = ("email", "ip", "card", "phone", "secret", "ssn", "iban")

# The tagger reads around clues in passages of at most this many characters, plus context on both sides. An entity
# belongs to the passage that holds its first clue.
_PASSAGE_CHARS = 512
_CONTEXT_CHARS = 80

_SPANS = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Tagger:
    """A trained field, and the numbers of its features."""

    features: dict[str, int]
    field: SemiCrf

    def tag(self, texts: list[str]) -> list[list[Span]]:
        """The entities in each text."""
        found: list[list[Span]] = [[] for _ in texts]
        places = (
            (row, *bounds)
            for row, text in enumerate(texts)
            for bounds in _around_clues(text)
        )
        for some in batched(places, 128):
            passages = [Passage(texts[row][start:end]) for row, start, end, _ in some]
            segments = [
                passage.segments(lambda name: self.features.get(name, NO_FEATURE))
                for passage in passages
            ]
            labellings = self.field.best_labellings(segments)
            for (row, offset, _, core), passage, entities in zip(
                some, passages, labellings, strict=True
            ):
                for first, end, label in entities:
                    span = Span(
                        KINDS[label - 1],
                        offset + passage.starts[first],
                        offset + passage.ends[end - 1],
                    )
                    clue = CLUE.search(texts[row], span.start, span.end)
                    if clue and clue.start() in core:
                        found[row].append(span)
        return found


def train_tagger(
    documents: DataFrame,
    examples: int = 4000,
    labelled: Iterable[tuple[str, list[Span]]] = (),
) -> Tagger:
    """Fit a tagger on ``examples`` made-up passages, and on any short passages that you have ``labelled``.

    ``examples`` bounds the sample: at most that many stretches of prose, of 120 characters at most, are drawn from
    ``documents`` by their hash, to stand around the made-up values. Without documents the values stand alone.
    """
    stretch = F.regexp_extract(text_string("text"), r"[^0-9@]{1,120}", 0).alias("prose")
    # Drawing about twice as many as needed first keeps what the tasks send from growing with their number.
    is_drawn = (
        F.pmod(F.xxhash64("prose"), F.lit(documents.count() // (2 * examples) + 1)) == 0
    )
    prose = (
        documents.select(stretch)
        .filter(is_drawn)
        .distinct()
        .orderBy(F.xxhash64("prose"))
        .take(examples)
    )

    numbers: dict[str, int] = defaultdict(count(1).__next__)
    passages, truths = [], []
    for text, spans in chain(
        made_up_examples([row.prose for row in prose], examples), labelled
    ):
        passage = Passage(text)
        segments = passage.segments(numbers.__getitem__)
        if (truth := _truth(passage, segments, spans)) is not None:
            passages.append(segments)
            truths.append(truth)
    return Tagger(
        dict(numbers), fit_semi_crf(passages, truths, len(numbers) + 1, len(KINDS) + 1)
    )


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Every row as ``document``, with its ``spans`` and the ``text`` with each of them replaced by ``[KIND]``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and says if it was found
    ``by_pattern``. Pattern matches always stay; the tagger adds spans that touch none of them. Spans are ordered by
    start and then as in ``KINDS``. A null or empty text has none, and the result depends on the text alone.
    """

    @F.arrow_udf(_SPANS)
    def find_spans(texts: pa.Array) -> pa.Array:
        found = []
        for some in batched(texts, 512):
            decoded = [text.as_py().decode(errors="replace") for text in some]
            suspects = {
                row: text for row, text in enumerate(decoded) if CLUE.search(text)
            }
            tagged = dict(
                zip(suspects, tagger.tag(list(suspects.values())), strict=True)
            )
            found += [
                _combined(text, tagged[row]) if row in tagged else []
                for row, text in enumerate(decoded)
            ]
        return pa.array(found, pa.list_(_SPAN_TYPE))

    @F.arrow_udf("string")
    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts, spans.to_pylist(), strict=True)
        return pa.array(
            [
                _masked(text.as_py().decode(errors="replace"), found)
                for text, found in pairs
            ],
            pa.string(),
        )

    text = text_bytes("document.text")
    tagged = wrapped(documents).select("document", find_spans(text).alias("spans"))
    return tagged.withColumn("text", mask(text, "spans"))


def _around_clues(text: str) -> Iterator[tuple[int, int, range]]:
    """The start and end of each passage, and the core that holds its clues. No passage crosses a line break."""
    position = 0
    while clue := CLUE.search(text, position):
        first = clue.start()
        position = (
            first
            + re.match(r"[^\n]*[0-9@]", text[first : first + _PASSAGE_CHARS]).end()
        )
        before = text[max(first - _CONTEXT_CHARS, 0) : first].rpartition("\n")[2]
        after = text[position : position + _CONTEXT_CHARS].partition("\n")[0]
        yield first - len(before), position + len(after), range(first, position)


def _truth(
    passage: Passage, segments: Segments, spans: list[Span]
) -> np.ndarray | None:
    """Each segment's true label or -1; ``None`` if one of ``spans`` is not among the candidates."""
    starts = np.array(passage.starts)[segments.start]
    ends = np.array(passage.ends)[segments.end - 1]
    truth = np.where(segments.is_entity, -1, OUTSIDE)
    for span in spans:
        is_span = segments.is_entity & (starts == span.start) & (ends == span.end)
        if not is_span.any():
            return None
        truth[(starts < span.end) & (ends > span.start)] = -1
        truth[is_span] = KINDS.index(span.kind) + 1
    return truth


def _combined(text: str, tagged: list[Span]) -> list[tuple[str, int, int, bool]]:
    matched = pattern_spans(text)
    is_taken = np.zeros(len(text), bool)
    for span in matched:
        is_taken[span.start : span.end] = True
    added = [span for span in tagged if not is_taken[span.start : span.end].any()]
    spans = [*((*span, True) for span in matched), *((*span, False) for span in added)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _masked(text: str, spans: list[dict]) -> str:
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])
