"""Fixtures that run the corpus operators with default limits and with low limits that force large-scale code paths."""

import pytest

from footfall.llm import lines, mixing, parcels, repeated_bytes, similar_sets


@pytest.fixture
def tight_limits(monkeypatch, as_if_large):
    monkeypatch.setattr(parcels, "SHARD_RECORDS", 3000)
    monkeypatch.setattr(parcels, "FAN_OUT", 6)
    monkeypatch.setattr(lines, "BROADCAST_BYTES", 24)
    monkeypatch.setattr(mixing, "SOURCES_PER_TREE", 3)
    monkeypatch.setattr(repeated_bytes, "EXCERPT_WINDOWS", 700)
    monkeypatch.setattr(repeated_bytes, "RARE_PIECES", 3)
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", 2000)
    monkeypatch.setattr(similar_sets, "BLOCK_ELEMENTS", 400)
    monkeypatch.setattr(similar_sets, "LONG_LIST", 2)


@pytest.fixture(params=["usual", "tight"])
def limits(request):
    if request.param == "tight":
        request.getfixturevalue("tight_limits")
