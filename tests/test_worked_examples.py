"""Boundary tests for audits, reports and version histories, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from footfall.audits import queries as audits
from footfall.plans import queries as plans
from footfall.reports import queries as reports
from footfall.schemas import CORRECTION_SCHEMA, LOGIN_SCHEMA, SESSION_SCHEMA
from tests.comparison import to_sorted_tuples
from tests.samples import device, purchase, make_session, make_totals_json

ANN, BOB, EVE = "ann-001", "bob-002", "eve-003"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
BOUNCE_TOTALS = make_totals_json(pageviews=1, bounces=1)


def day(number):
    """Return the date ``number`` days after Monday, 1 January 2024."""
    return JANUARY + timedelta(days=number)


def noon_on_day(number, seconds=0):
    return datetime(2024, 1, 1, 12) + timedelta(days=number, seconds=seconds)


def make_visit(visitor=ANN, number=0, **overrides):
    """Build a session row with two pageviews on day ``number``, received at noon that day."""
    return make_session(
        **{
            "fullvisitorid": visitor,
            "visitstarttime": f"{day(number):%Y%m%d}",
            "received_at": noon_on_day(number),
        }
        | overrides
    )


def make_login(login_id, visitor, account_id, login_at=noon_on_day(0)):
    return {
        "login_id": login_id,
        "login_at": login_at,
        "fullvisitorid": visitor,
        "account_id": account_id,
    }


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given feed rows and returns the selected columns as sorted tuples."""

    def run_query(query, sessions, *columns, logins=(), corrections=(), **options):
        feeds = {
            "raw_sessions": (sessions, SESSION_SCHEMA),
            "visitor_logins": (logins, LOGIN_SCHEMA),
            "session_corrections": (corrections, CORRECTION_SCHEMA),
        }
        for name, (rows, schema) in feeds.items():
            pq.write_table(
                pa.Table.from_pylist(list(rows), to_arrow_schema(schema)),
                tmp_path / f"{name}.parquet",
            )
        return to_sorted_tuples(query(spark, str(tmp_path), **options), *columns)

    return run_query


def test_rule_outcomes_distinguish_single_rule_failures_and_unknowns(answer):
    rows = [
        make_visit(),
        make_visit(visitid="0"),
        make_visit(visitid="0", visitnumber="0"),
        make_visit(visitid=None),
    ]
    assert answer(audits.rule_outcome_report, rows)[-2:] == [
        (day(0), "visitid", "FAIL", 1, 2, 1, 1, 0.5),
        (day(0), "visitnumber", "FAIL", 3, 1, 0, 0, 0.25),
    ]


def test_column_profile_uses_code_points_for_length_and_tie_breaking(answer):
    rows = [
        make_visit(channelgrouping=value)
        for value in (None, "", "  ", "a", "a", "Z", "Z", "😀😀😀")
    ]
    assert answer(audits.column_profile, rows)[0] == (
        "channelgrouping",
        8,
        1,
        2,
        5,
        0,
        3,
        "Z",
        2,
    )


def test_json_key_profile_distinguishes_case_type_and_malformed_json(answer):
    payloads = ['{"a":1}', '{"a":2,"A":null}', '{"a":"1"}', '{"a":', "", None]
    rows = [
        make_visit(
            number=n, totals=payload, device=None, geonetwork=None, trafficsource=None
        )
        for n, payload in enumerate(payloads)
    ]
    assert answer(audits.json_key_profile, rows) == [
        ("totals", None, "broken", 2, day(3), day(4)),
        ("totals", "A", "null", 1, day(1), day(1)),
        ("totals", "a", "number", 2, day(0), day(1)),
        ("totals", "a", "string", 1, day(2), day(2)),
    ]


def test_revenue_reconciliation_flags_int32_overflow(answer):
    rows = [
        *(
            make_visit(totals=purchase(amount))
            for amount in (2**31 - 1, 2**31, "7", -3)
        ),
        make_visit(visitid="0", totals=purchase(5)),
    ]
    assert answer(
        audits.revenue_reconciliation, [*rows, make_visit()], "outcome", "revenue"
    ) == [
        ("fail", 5),
        ("published", 2**31 - 1),
        ("quoted", 7),
        ("too_large", 2**31),
        ("warn", -3),
    ]


def test_session_counts_distinguish_null_duplicate_and_shared_ids(answer):
    rows = [
        make_visit(visitor, visitid=visit_id)
        for visitor, visit_id in [
            (ANN, "1"),
            (ANN, "1"),
            (BOB, "1"),
            (BOB, "01"),
            (BOB, None),
        ]
    ]
    assert answer(audits.session_count_reconciliation, rows) == [
        (day(0), 5, 1, 3, 1, 2, 1)
    ]


def test_arrival_delay_is_measured_in_calendar_days(answer):
    rows = [
        make_visit(received_at=timestamp)
        for timestamp in (
            noon_on_day(-1),
            noon_on_day(0),
            noon_on_day(0, 43_199),
            noon_on_day(0, 43_200),
        )
    ]
    assert answer(audits.late_arrival_report, rows) == [
        (day(0), -1, 1, 1, 0.25),
        (day(0), 0, 2, 3, 0.75),
        (day(0), 1, 1, 4, 1.0),
    ]


def test_gaps_are_reported_only_between_observed_visit_numbers(answer):
    rows = [
        *(make_visit(visitnumber=number) for number in ("3", "4", " 6 ", "6", "10")),
        make_visit(BOB, visitnumber="5"),
    ]
    assert answer(audits.visit_number_gaps, rows) == [(ANN, 5, 5, 1), (ANN, 7, 9, 3)]


def test_period_kpis_start_weeks_on_monday_and_count_distinct_users(answer):
    rows = [
        make_visit(ANN, 0),
        make_visit(ANN, 6),
        make_visit(BOB, 7),
        make_visit(ANN, 91),
    ]
    columns = ("grain", "period_start", "active_days", "total_users", "total_pageviews")
    assert answer(reports.period_kpis, rows, *columns) == [
        ("all", None, 4, 2, 8),
        ("month", day(0), 3, 2, 6),
        ("month", day(91), 1, 1, 2),
        ("quarter", day(0), 3, 2, 6),
        ("quarter", day(91), 1, 1, 2),
        ("week", day(0), 2, 1, 4),
        ("week", day(7), 1, 1, 2),
        ("week", day(91), 1, 1, 2),
    ]


def test_device_cube_counts_multi_device_visitor_once_per_subtotal(answer):
    cube = answer(
        reports.device_cube,
        [
            make_visit(ANN),
            make_visit(ANN, device=device(None)),
            make_visit(BOB, totals=BOUNCE_TOTALS),
        ],
    )
    assert len(cube) == 12
    assert [row for row in cube if row[0] in (3, 7)] == [
        (3, None, None, None, 1, 1, 2.0, 0.0, None, None),
        (3, "desktop", None, None, 2, 2, 1.5, 0.5, None, None),
        (7, None, None, None, 3, 2, 1.67, 0.3333, None, None),
    ]


def test_unparseable_traffic_sources_are_grouped_as_null(answer):
    rows = [
        make_visit(totals=purchase(8)),
        make_visit(BOB),
        make_visit(trafficsource='{"Source":"x"}'),
        make_visit(trafficsource='{"source":'),
    ]
    assert answer(
        reports.traffic_source_performance,
        rows,
        "source",
        "total_users",
        "revenue",
        "conversion_rate",
    ) == [
        (None, 1, None, 0.0),
        ("(direct)", 2, 8, 0.5),
    ]


def test_rolling_active_user_windows_span_exactly_7_and_28_days(answer):
    rows = [
        make_visit(ANN, 0, totals=purchase(9)),
        *(make_visit(BOB, number) for number in (6, 7, 27, 28)),
    ]
    assert answer(reports.rolling_active_users, rows) == [
        (day(0), 1, 1, 1, 1.0, 9),
        (day(6), 1, 2, 2, 0.5, 9),
        (day(7), 1, 1, 2, 0.5, None),
        (day(27), 1, 1, 2, 0.5, None),
        (day(28), 1, 1, 1, 1.0, None),
    ]


def test_all_first_day_sessions_count_as_new(answer):
    rows = [
        make_visit(ANN, 1),
        make_visit(ANN, 0, visitnumber="9"),
        make_visit(ANN, 0),
        make_visit(BOB, 1),
    ]
    assert answer(
        reports.new_vs_returning,
        rows,
        "date",
        "visitor_type",
        "total_sessions",
        "total_users",
    ) == [
        (day(0), "new", 2, 1),
        (day(1), "new", 1, 1),
        (day(1), "returning", 1, 1),
    ]


def test_traffic_at_exactly_twice_or_half_baseline_is_normal(answer):
    baseline_rows = [
        make_visit(number=7 * week + weekday)
        for week in range(3)
        for weekday in range(4)
        for _ in range(2)
    ]
    latest_rows = [
        make_visit(number=21 + weekday)
        for weekday, count in enumerate([5, 4, 1, 0])
        for _ in range(count)
    ]
    results_by_date = {
        row[0]: row[1:]
        for row in answer(reports.traffic_anomalies, baseline_rows + latest_rows)
    }
    assert [results_by_date[day(number)] for number in (14, 21, 22, 23, 24)] == [
        (2, 1.0, "no_baseline"),
        (5, 2.0, "spike"),
        (4, 2.0, "normal"),
        (1, 2.0, "normal"),
        (0, 2.0, "drop"),
    ]


def test_drift_compares_only_consecutive_months(answer):
    browsers_by_day = {0: ["a", "a", "b", None], 31: ["a", "c", "c", "c"], 91: ["a"]}
    rows = [
        make_visit(number=number, device=device(browser=name))
        for number, names in browsers_by_day.items()
        for name in names
    ]
    assert answer(reports.device_mix_drift, rows) == [
        ("browser", FEBRUARY, 0.75, 1, 2),
        ("devicecategory", FEBRUARY, 0.0, 0, 0),
        ("operatingsystem", FEBRUARY, 0.0, 0, 0),
    ]


def test_percentiles_use_nearest_rank(answer):
    rows = [
        make_visit(
            totals=make_totals_json(pageviews=count, transactionRevenue=count - 9)
        )
        for count in range(1, 11)
    ]
    assert answer(reports.engagement_percentiles, rows) == [
        (JANUARY, "desktop", "pageviews", 10, 5, 9, 10, 10),
        (JANUARY, "desktop", "revenue", 1, 1, 1, 1, 1),
    ]


def test_cohorts_run_from_monday_to_sunday(answer):
    rows = [
        make_visit(ANN, 0, totals=purchase(4)),
        make_visit(BOB, 6),
        make_visit(BOB, 7),
        make_visit(ANN, 21, totals=purchase(6)),
    ]
    assert answer(reports.cohort_retention, [*rows, make_visit(EVE, 7)]) == [
        (day(0), 0, 2, 2, 1.0, 4, 2.0),
        (day(0), 1, 2, 1, 0.5, 0, 2.0),
        (day(0), 3, 2, 1, 0.5, 6, 5.0),
        (day(7), 0, 1, 1, 1.0, 0, 0.0),
    ]


def test_funnel_excludes_purchase_before_browsing(answer):
    totals_by_visitor = {
        ANN: [purchase(5, 1), purchase(5, 2)],
        BOB: [purchase(5, 2), purchase(5, 1)],
        EVE: [purchase(5, 1)],
    }
    rows = [
        make_visit(visitor, number, totals=totals)
        for visitor, visitor_totals in totals_by_visitor.items()
        for number, totals in enumerate(visitor_totals)
    ]
    assert answer(reports.conversion_funnel, [*rows, rows[1]]) == [
        ("Direct", 3, 2, 2, 1, 2 / 3)
    ]


def test_attribution_lookback_includes_day_30_and_excludes_day_31(answer):
    rows = [
        make_visit(ANN, 0, channelgrouping="Old"),
        make_visit(ANN, 1, channelgrouping=None),
        make_visit(ANN, 31, totals=purchase(10)),
    ]
    assert answer(reports.channel_attribution, [*rows, rows[1]]) == [
        (None, 10, 0, 5.0),
        ("Direct", 0, 10, 5.0),
    ]


def test_running_totals_are_ordered_by_date_then_received_at(answer):
    rows = [
        make_visit(ANN, 3),
        make_visit(ANN, 0, received_at=noon_on_day(9)),
        make_visit(ANN, 0, totals=purchase(7)),
    ]
    assert [
        row[2:] for row in answer(reports.session_running_totals, [*rows, rows[2]])
    ] == [
        (day(3), 3, 3, 3, 1, 7),
        (day(0), 2, 0, 0, 1, 7),
        (day(0), 1, None, None, 1, 7),
    ]


def test_first_purchase_lag(answer):
    rows = [
        make_visit(ANN, 0),
        make_visit(ANN, 1, totals=None),
        make_visit(ANN, 4, totals=purchase(7)),
        make_visit(ANN, 5, totals=purchase(9)),
    ]
    assert answer(
        reports.first_purchase_lag,
        [
            *rows,
            make_visit(BOB, 2, totals=make_totals_json(transactions=1)),
            make_visit(EVE),
        ],
    ) == [
        (ANN, day(0), day(4), 4, 2, 2, 7),
        (BOB, day(2), day(2), 0, 0, 0, None),
    ]


def test_rfm_scores_ties_equally_and_ignores_purchases_after_report_date(answer):
    purchases = [
        (ANN, 120, 5),
        (ANN, 121, 99),
        (BOB, 110, 5),
        (EVE, 100, 4),
        (EVE, 110, 4),
    ]
    rows = [
        make_visit(visitor, number, totals=purchase(amount))
        for visitor, number, amount in purchases
    ]
    assert answer(reports.visitor_rfm, rows) == [
        (ANN, 0, 1, 5, 4, 1, 1),
        (BOB, 10, 1, 5, 1, 1, 1),
        (EVE, 10, 2, 8, 1, 4, 4),
    ]


def test_revenue_rank_breaks_ties_by_visitor_id(answer):
    rows = [
        make_visit(visitor, totals=purchase(amount))
        for visitor, amount in [(BOB, 25), (EVE, 50), (ANN, 25)]
    ]
    expected = [(ANN, 25, 2, 75, 0.75), (BOB, 25, 3, 100, 1.0), (EVE, 50, 1, 50, 0.5)]
    assert (
        answer(reports.revenue_concentration, [*rows, make_visit("no-sale")])
        == expected
    )


def test_visitor_outside_top_ten_counts_only_in_share_denominator(answer):
    rows = [
        make_visit(f"visitor-{number:02d}", totals=purchase(5), geonetwork=None)
        for number in range(11, 0, -1)
    ]
    expected = [
        (JANUARY, None, rank, f"visitor-{rank:02d}", 5, 1 / 11) for rank in range(1, 11)
    ]
    assert answer(reports.top_visitors_by_country, rows) == expected


def test_device_switches_include_null_category_and_exclude_first_visit(answer):
    rows = [
        make_visit(ANN, 0),
        make_visit(ANN, 1),
        make_visit(ANN, 2, device=None),
        make_visit(ANN, 3, totals=purchase(5)),
        make_visit(BOB),
    ]
    assert answer(reports.device_switches, rows) == [
        (None, "desktop", 1, 1, 1, 1.0),
        ("desktop", None, 1, 1, 0, 0.5),
        ("desktop", "desktop", 1, 1, 0, 0.5),
    ]


def test_bot_threshold_is_twenty_distinct_records_per_day(answer):
    bot_rows = [
        make_visit(ANN, number, totals=totals)
        for number, totals in ((1, BOUNCE_TOTALS), (2, None))
        for _ in range(20)
    ]
    human_rows = [make_visit(BOB) for _ in range(19)]
    assert answer(reports.robot_visitors, [*bot_rows, *human_rows, human_rows[0]]) == [
        (ANN, day(1), 20, 40, 2, 0.5, 0, 40 / 59)
    ]


def test_account_lookup_matches_from_login_time_through_thirty_days(answer):
    rows = [
        make_visit(received_at=timestamp)
        for timestamp in (
            noon_on_day(0, -1),
            noon_on_day(0),
            noon_on_day(30),
            noon_on_day(30, 1),
        )
    ]
    logins = [
        make_login(1, ANN, 70),
        make_login(2, ANN, 80),
        make_login(3, ANN, None, noon_on_day(1)),
    ]
    assert [
        row[-1] for row in answer(reports.session_account_lookup, rows, logins=logins)
    ] == [None, 80, 80, None]


def test_device_with_six_accounts_is_treated_as_public(answer):
    accounts_by_visitor = {ANN: [1], BOB: range(1, 6), EVE: range(1, 7)}
    links = [
        (visitor, account_id)
        for visitor, account_ids in accounts_by_visitor.items()
        for account_id in account_ids
    ]
    rows = [make_visit(ANN, 2), make_visit(BOB, 1, totals=purchase(5)), make_visit(EVE)]
    persons = answer(
        reports.person_summary,
        rows,
        logins=[make_login(number, *link) for number, link in enumerate(links)],
    )
    assert persons == [(ANN, 2, day(1), 2, 1, 5), (EVE, 1, day(0), 1, None, None)]


@pytest.fixture
def corrected_visit():
    session = make_visit(record_id=9)
    changes = [
        (1, noon_on_day(0), "upsert"),
        (2, noon_on_day(1), "review"),
        (3, noon_on_day(2), "delete"),
    ]
    return [session, session], [
        session
        | {"change_id": change_id, "changed_at": changed_at, "change_type": change_type}
        for change_id, changed_at, change_type in changes
    ]


def test_correction_is_ordered_after_original_record_on_timestamp_tie(
    answer, corrected_visit
):
    sessions, corrections = corrected_visit
    columns = (
        "version",
        "record_id",
        "change_id",
        "valid_from",
        "valid_to",
        "is_current",
    )
    assert answer(
        plans.session_version_history, sessions, *columns, corrections=corrections
    ) == [
        (1, 9, None, noon_on_day(0), noon_on_day(0), False),
        (2, None, 1, noon_on_day(0), noon_on_day(2), False),
    ]


@pytest.mark.parametrize(
    ("moment", "versions"),
    [
        (noon_on_day(0, -1), []),
        (noon_on_day(0), [(2,)]),
        (noon_on_day(2, -1), [(2,)]),
        (noon_on_day(2), []),
    ],
)
def test_valid_from_is_inclusive_and_valid_to_is_exclusive(
    answer, corrected_visit, moment, versions
):
    sessions, corrections = corrected_visit
    assert (
        answer(
            plans.visits_as_of,
            sessions,
            "version",
            corrections=corrections,
            moment=moment,
        )
        == versions
    )


def test_quarantine_recovers_only_rows_clean_under_lenient_parsing(answer):
    rows = [
        make_visit(),
        make_visit(visitstarttime="2024-01-02"),
        make_visit(visitstarttime="2024-01-02", visitid="0"),
    ]
    columns = ("former_quality", "broken_rules", "visitstarttime_ts", "row_quality")
    assert answer(plans.quarantine_recovery, rows, *columns) == [
        ("FAIL", "timestamp", datetime(2024, 1, 2), "CLEAN")
    ]


def test_revenue_bridge_reconciles_month_over_month_change(answer):
    january_rows = [
        make_visit(totals=purchase(100)),
        make_visit(),
        make_visit(channelgrouping=None),
    ]
    february_rows = [
        *(make_visit(number=31, totals=purchase(40)) for _ in range(3)),
        make_visit(number=31, channelgrouping="Email"),
    ]
    assert answer(
        reports.revenue_bridge, [*january_rows, *february_rows, make_visit(number=91)]
    ) == [
        (FEBRUARY, None, 1, 0, 0, 0, 0, 0.0, None, 0),
        (FEBRUARY, "Direct", 2, 3, 1, 3, 100, 150.0, 300.0, 120),
        (FEBRUARY, "Email", 0, 1, 0, 0, 0, None, None, 0),
    ]


def test_conversion_paths_collapse_consecutive_channels_and_reset_after_purchase(
    answer,
):
    touchpoints_by_visitor = {
        ANN: [
            (None, None),
            ("(none)", None),
            ("Email", None),
            ("Email", purchase(5)),
            ("Email", purchase(7)),
        ],
        BOB: [(None, None), ("Email", None)],
        EVE: [("Direct", None), ("Email", None), ("Direct", None)],
    }
    rows = [
        make_visit(visitor, n, channelgrouping=channel, totals=totals)
        for visitor, touchpoints in touchpoints_by_visitor.items()
        for n, (channel, totals) in enumerate(touchpoints)
    ]
    assert answer(reports.conversion_paths, rows) == [
        ("(none) > Email", 2, 1, 1, 5, 0.5),
        ("Email", 1, 1, 1, 7, 1.0),
    ]
