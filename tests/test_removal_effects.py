"""Tests for Markov attribution against a NumPy reference that re-solves the chain for each removed channel."""

from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from footfall.operators.duckdb_sql import SILVER_CTES
from footfall.reports.attribution import removal_effects
from footfall.reports.queries import markov_attribution
from tests.comparison import to_sorted_tuples, run_sql
from tests.samples import purchase, make_session, make_silver_df

ORDERED_SESSIONS_SQL = f"""
    WITH {SILVER_CTES}
    SELECT fullvisitorid, channelgrouping, coalesce(transactions > 0, false) AS bought
    FROM (SELECT DISTINCT * FROM clean) ORDER BY fullvisitorid, date, received_at, record_id
"""


def compute_expected_effects(data_dir):
    rows = run_sql(ORDERED_SESSIONS_SQL, data_dir).to_pylist()
    session_counts = Counter(row["channelgrouping"] for row in rows)
    state_index = {channel: index for index, channel in enumerate(session_counts)}
    start, conversion, drop_off = range(len(state_index), len(state_index) + 3)
    transition_counts = np.zeros((start + 1, start + 3))
    for _, visitor_sessions in groupby(rows, key=lambda row: row["fullvisitorid"]):
        current_state = start
        for row in visitor_sessions:
            transition_counts[current_state, state_index[row["channelgrouping"]]] += 1
            current_state = state_index[row["channelgrouping"]]
            if row["bought"]:
                transition_counts[current_state, conversion] += 1
                current_state = start
        if current_state != start:
            transition_counts[current_state, drop_off] += 1

    def compute_conversion_prob(removed_states=()):
        transition_probs = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        )
        transition_probs[list(removed_states)] = 0
        return np.linalg.solve(
            np.identity(start + 1) - transition_probs[:, :conversion],
            transition_probs[:, conversion],
        )[start]

    effects = {
        channel: 1 - compute_conversion_prob([index]) / compute_conversion_prob()
        for channel, index in state_index.items()
    }
    conversions_per_effect = transition_counts[:, conversion].sum() / sum(
        effects.values()
    )
    return {
        channel: (session_counts[channel], effect, effect * conversions_per_effect)
        for channel, effect in effects.items()
    }


def assert_effects_match(spark, data_dir):
    actual = markov_attribution(spark, data_dir).collect()
    expected = compute_expected_effects(data_dir)
    assert len(actual) == len(expected)
    for row in actual:
        assert row[1:] == pytest.approx(expected[row.channelgrouping], abs=1e-9)


def test_effects_match_reference_on_medium_feeds(spark, medium_feeds):
    assert_effects_match(spark, medium_feeds)


@pytest.mark.usefixtures("as_if_large")
def test_effects_match_reference_on_edge_case_feeds(spark, awkward_feeds):
    assert_effects_match(spark, awkward_feeds)


def test_non_converting_channel_has_zero_removal_effect(spark):
    rows = [
        make_session(channelgrouping=None),
        make_session(totals=purchase(5)),
        make_session(channelgrouping="Email"),
    ]
    effects = to_sorted_tuples(removal_effects(make_silver_df(spark, rows)))
    assert effects == [
        (None, 1, 1.0, 0.5),
        ("Direct", 1, 1.0, 0.5),
        ("Email", 1, 0.0, 0.0),
    ]


def test_effects_are_null_without_conversions(spark):
    assert to_sorted_tuples(
        removal_effects(make_silver_df(spark, [make_session(), make_session()]))
    ) == [("Direct", 2, None, None)]
    assert to_sorted_tuples(removal_effects(make_silver_df(spark, []))) == []
