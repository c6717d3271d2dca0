"""The array code that runs inside tasks, against plain Python."""

import random
from itertools import pairwise, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import bwt, cuckoo
from footfall.llm.arrays import merge_spans, mix64
from footfall.llm.parcels import pack, unpack
from footfall.llm.segments import PostingListLengths, index_signatures, probe_signatures
from footfall.llm.semi_crf import Segments, SemiCrf
from footfall.llm.words import group_windows_by_anchor, hash_words
from tests.llm.corpora import positions_to_spans

hypothesis_settings = settings(
    max_examples=80, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300), st.just(7))
    ),
    st.booleans(),
)
def test_tables_survive_packing(records, ascending):
    table = (
        np.array(sorted(records) if ascending else records, np.int64).reshape(-1, 3).T
    )
    assert np.array_equal(unpack(pack(table)), table)


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aAZ[@é\0\x08\x0e \t\n\x0b\r", "b" * 7, "c" * 63])
        ).map("".join)
    ),
    st.booleans(),
)
def test_words_have_equal_hashes_only_if_they_are_equal(texts, lower_case):
    found = hash_words(
        pa.array([b"skipped", *(text.encode() for text in texts)])[1:], lower_case
    )
    expected = [
        (text.encode().lower() if lower_case else text.encode()).split()
        for text in texts
    ]
    assert np.diff(found.offsets).tolist() == [len(words) for words in expected]
    flat = [word for words in expected for word in words]
    assert (
        len(set(flat))
        == len(set(found.hashes))
        == len(set(zip(flat, found.hashes, strict=True)))
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 5), min_size=12, max_size=60), st.integers(1, 6))
def test_pieces_cover_the_wanted_windows_with_their_least_hash(values, choices):
    hashes = mix64(np.array(values))
    last = len(values) - choices + 1
    pieces = group_windows_by_anchor(
        hashes, choices, np.array([1, 3, 6]), np.array([3, 5, last])
    )
    anchors = [
        (at, hashes[anchor])
        for _, start, end, anchor, _ in zip(*pieces, strict=True)
        for at in range(start, end)
    ]
    assert anchors == [
        (at, hashes[at : at + choices].min()) for at in [1, 2, 3, 4, *range(6, last)]
    ]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6)), min_size=1
    )
)
def test_merged_spans_are_the_maximal_runs(spans):
    groups, starts, lengths = np.array(spans).T
    covered = [
        {at for g, start, n in spans if g == group for at in range(start, start + n)}
        for group in range(3)
    ]
    expected = [
        (group, *span.values())
        for group in range(3)
        for span in positions_to_spans(covered[group])
    ]
    assert (
        list(zip(*merge_spans(groups, starts, starts + lengths), strict=True))
        == expected
    )


@hypothesis_settings
@given(
    st.lists(st.sampled_from([b"\1", b"\2", b"\xff", b"\1\2" * 9, b"\3" * 30])).map(
        b"".join
    ),
    st.integers(1, 40),
)
def test_interval_expansion_gives_the_common_prefixes_up_to_the_limit(text, limit):
    text += b"\0"
    symbols = np.frombuffer(text, np.uint8).astype(np.uint16)
    suffixes = bwt.build_suffix_array(symbols, limit)
    prefixes = [text[start : start + limit] for start in suffixes]
    assert prefixes == sorted(prefixes)
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(prefixes))]
    assert bwt.build_lcp_array(symbols[suffixes - 1], limit).tolist() == expected


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_sets_at_the_threshold_share_a_signature_whatever_the_costs(percent):
    chance = np.random.default_rng(percent)
    for union in [*range(1, 120), 1000, 1001]:
        elements = chance.integers(2**64, size=union, dtype=np.uint64)
        differing = union * (100 - percent) // 100
        only_smaller = chance.integers(differing // 2 + 1)
        smaller = elements[: union - differing + only_smaller]
        larger = elements[only_smaller:]
        indexed = index_signatures(smaller, percent)
        avoided = np.unique(indexed.view(np.int64))
        assert np.isin(
            probe_signatures(
                larger, percent, PostingListLengths(avoided, np.ones_like(avoided))
            ),
            indexed,
        ).any()


def test_probes_avoid_long_lists():
    elements = np.random.default_rng(0).integers(2**64, size=200, dtype=np.uint64)
    crowded = np.sort(index_signatures(elements, 80)[:20].view(np.int64))
    probes = probe_signatures(
        elements, 80, PostingListLengths(crowded, np.full(20, 1000))
    )
    assert not np.isin(probes.view(np.int64), crowded).any()


def test_a_cuckoo_filter_holds_what_was_inserted_and_not_deleted():
    keys = mix64(np.arange(1, 23_001)).view(np.int64)
    table = cuckoo.build(keys[:2000])
    assert cuckoo.insert(table, keys[2000:3000])
    cuckoo.delete(table, keys[:1000])
    held = cuckoo.contains(
        table, np.zeros_like(keys), np.full_like(keys, len(table)), keys
    )
    assert held[1000:3000].all()
    assert held.sum() < 2000 + 10
    assert np.count_nonzero(table) == 2000
    assert not cuckoo.insert(table, keys[3000:])


def _enumerate_label_sequences(segments: Segments, position: int = 0):
    if position == segments.end.max():
        yield []
    for at in np.flatnonzero(segments.start == position):
        for label, rest in product(
            [1, 2] if segments.is_entity[at] else [0],
            _enumerate_label_sequences(segments, segments.end[at]),
        ):
            yield [(at, label), *rest]


@pytest.mark.parametrize("seed", range(5))
def test_the_field_agrees_with_listing_all_labellings(seed):
    chance = np.random.default_rng(seed)
    cuts = [(at, at + 1, False) for at in range(5)] + [
        (0, 2, True),
        (1, 4, True),
        (2, 3, True),
        (2, 5, True),
    ]
    segments = Segments(
        *map(np.array, zip(*cuts, strict=True)),
        chance.integers(1, 6, size=(len(cuts), 2)),
    )
    field = SemiCrf(chance.normal(size=(6, 3)), chance.normal(size=(3, 3)))

    def counts(labelling) -> np.ndarray:
        features = np.zeros((6, 3))
        transitions = np.zeros((3, 3))
        for at, label in labelling:
            np.add.at(features, (segments.features[at], label), 1)
        for (_, before), (_, after) in pairwise(labelling):
            transitions[before, after] += 1
        return np.vstack([features, transitions])

    labellings = list(_enumerate_label_sequences(segments))
    tallies = np.array([counts(labelling) for labelling in labellings])
    scores = (tallies * np.vstack([field.weights, field.transitions])).sum(axis=(1, 2))
    best = [
        (*cuts[at][:2], label) for at, label in labellings[scores.argmax()] if label
    ]
    assert field.best_labellings([segments, segments]) == [best, best]

    true = random.Random(seed).choice(labellings)
    truth = np.array([dict(true).get(at, -1) for at in range(len(cuts))])
    expected = counts(true) - np.average(tallies, axis=0, weights=np.exp(scores))
    assert np.vstack(field.gradient([segments] * 2, [truth] * 2)) == pytest.approx(
        2 * expected
    )
