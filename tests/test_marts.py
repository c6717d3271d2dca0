"""Tests for the gold tables, using a few synthetic sessions whose metrics can be verified by hand."""

from datetime import date

import pytest

from footfall.operators.marts import (
    FACT_COLUMNS,
    daily_kpis,
    device_performance,
    session_facts,
    visitor_summary,
)
from tests.comparison import to_sorted_tuples
from tests.samples import (
    device,
    purchase,
    make_session,
    make_silver_df,
    make_totals_json,
)

DAY = date(2024, 1, 1)
BOUNCE_TOTALS = make_totals_json(pageviews=1, bounces=1)


@pytest.fixture(scope="module")
def silver(spark):
    return make_silver_df(
        spark,
        [
            make_session(fullvisitorid="buyer-1", totals=purchase(100, pageviews=7)),
            make_session(
                fullvisitorid="leaver-1",
                totals=BOUNCE_TOTALS,
                device=device("mobile", "Finch"),
            ),
            make_session(
                fullvisitorid="buyer-1", totals=purchase(0), visitstarttime="20231201"
            ),
            make_session(fullvisitorid="buyer-1", totals=purchase(900), visitid="0"),
        ],
    )


def test_daily_kpis_count_only_clean_rows(silver):
    assert to_sorted_tuples(daily_kpis(silver)) == [(DAY, 2, 2, 8, 0.5, 1, 100)]


def test_visitor_summary_sums_are_null_when_all_values_are_null(silver):
    assert to_sorted_tuples(visitor_summary(silver)) == [
        ("buyer-1", DAY, 1, 1, 100),
        ("leaver-1", DAY, 1, None, None),
    ]


def test_device_performance(silver):
    assert to_sorted_tuples(device_performance(silver)) == [
        ("desktop", "Lumen", 1, 1, 7.0, 0.0, 1, 100),
        ("mobile", "Finch", 1, 1, 1.0, 1.0, None, None),
    ]


def test_session_facts_include_all_quality_labels(silver):
    facts = session_facts(silver)
    assert tuple(facts.columns) == FACT_COLUMNS
    expected = [("CLEAN", None), ("CLEAN", 100), ("FAIL", 900), ("WARN", 0)]
    assert to_sorted_tuples(facts, "row_quality", "transactionrevenue") == expected


def test_shared_visit_id_counts_once_in_daily_kpis_and_twice_in_device_performance(
    spark,
):
    silver = make_silver_df(
        spark,
        [
            make_session(fullvisitorid=visitor_id, visitid="5")
            for visitor_id in ("visitor-1", "visitor-2")
        ],
    )
    assert to_sorted_tuples(daily_kpis(silver), "total_sessions", "total_users") == [
        (1, 2)
    ]
    assert to_sorted_tuples(
        device_performance(silver), "total_sessions", "total_users"
    ) == [(2, 2)]


@pytest.mark.parametrize(
    ("visit_ids", "rate"), [(["1", None], 2.0), ([None, None], None)]
)
def test_bounce_rate_counts_null_visit_ids_only_in_numerator(spark, visit_ids, rate):
    silver = make_silver_df(
        spark,
        [
            make_session(visitid=visit_id, totals=BOUNCE_TOTALS)
            for visit_id in visit_ids
        ],
    )
    assert to_sorted_tuples(daily_kpis(silver), "bounce_rate") == [(rate,)]
