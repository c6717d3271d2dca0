"""Tests for quality labels and rule flags under each policy, using synthetic sessions with one injected fault each."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from footfall.operators.validation import (
    CLEAN,
    FAIL,
    LENIENT_POLICY,
    STRICT_POLICY,
    WARN,
    Policy,
    Rule,
    flatten,
    validate,
)
from footfall.schemas import EXPORT_HEADER, SESSION_SCHEMA
from tests.comparison import to_sorted_tuples
from tests.samples import (
    purchase,
    make_session,
    make_silver_df,
    table,
    make_totals_json,
)

LABELS_BY_FAULT = [
    ({"totals": purchase(1000)}, CLEAN, CLEAN),
    ({"fullvisitorid": "123456"}, CLEAN, CLEAN),
    ({"fullvisitorid": "12345"}, FAIL, FAIL),
    ({"fullvisitorid": None}, FAIL, FAIL),
    ({"visitid": "0"}, FAIL, FAIL),
    ({"visitid": "-1"}, FAIL, FAIL),
    ({"visitid": None}, CLEAN, FAIL),
    ({"visitid": "1.5"}, CLEAN, FAIL),
    ({"visitnumber": "0"}, FAIL, FAIL),
    ({"visitnumber": "abc"}, CLEAN, FAIL),
    ({"visitstarttime": None}, FAIL, FAIL),
    ({"visitstarttime": "20170230"}, FAIL, FAIL),
    ({"visitstarttime": "1704067200"}, FAIL, FAIL),
    ({"totals": purchase(0)}, WARN, WARN),
    ({"totals": purchase(None)}, CLEAN, WARN),
    ({"totals": purchase(3_000_000_000)}, CLEAN, WARN),
    ({"totals": make_totals_json(bounces=1, pageviews=4)}, WARN, WARN),
    ({"totals": make_totals_json(bounces=1)}, CLEAN, WARN),
    ({"totals": make_totals_json(bounces="1", pageviews="4")}, CLEAN, CLEAN),
    ({"totals": '{"bounces":1,"pageviews":4', "device": "not json"}, CLEAN, CLEAN),
    ({"visitid": "0", "totals": purchase(0)}, FAIL, FAIL),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_quality_labels_under_default_and_strict_policies(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    faults, default_labels, strict_labels = zip(*LABELS_BY_FAULT, strict=True)
    rows = [
        make_session(**fault, record_id=record_id)
        for record_id, fault in enumerate(faults)
    ]
    assert to_sorted_tuples(
        make_silver_df(spark, rows), "record_id", "row_quality"
    ) == list(enumerate(default_labels))
    assert to_sorted_tuples(
        make_silver_df(spark, rows, STRICT_POLICY), "record_id", "row_quality"
    ) == list(enumerate(strict_labels))


def test_silver_adds_ten_columns_and_preserves_source_columns(spark):
    row = make_session(fullvisitorid=" 007 ")
    silver_df = make_silver_df(spark, [row])
    assert silver_df.columns == [
        *SESSION_SCHEMA.names,
        *("device_parsed", "totals_parsed", "visitstarttime_ts"),
        *(
            "is_valid_fullvisitorid",
            "is_valid_visitid",
            "is_valid_visitnumber",
            "is_valid_timestamp",
        ),
        *("is_valid_transactions", "is_valid_bounces", "row_quality"),
    ]
    assert silver_df.select(*SESSION_SCHEMA.names).first().asDict() == row


def test_accepts_export_header_column_names(spark):
    export_df = (
        table(spark, [make_session()])
        .select(*EXPORT_HEADER)
        .toDF(*EXPORT_HEADER)
        .withColumn("date", F.lit("x"))
    )
    assert to_sorted_tuples(flatten(validate(export_df)), "row_quality", "date") == [
        (CLEAN, datetime(2024, 1, 1).date())
    ]


def test_lenient_parsing_recovers_timestamps_and_revenue(spark):
    row = make_session(
        visitstarttime="1704067261",
        totals=make_totals_json(transactions="1", transactionRevenue=3_000_000_000),
    )
    silver_df = flatten(make_silver_df(spark, [row], LENIENT_POLICY))
    actual = to_sorted_tuples(
        silver_df, "visitstarttime_ts", "transactions", "transactionrevenue"
    )
    assert actual == [(datetime(2024, 1, 1, 0, 1, 1), 1, 3_000_000_000)]


def test_extra_rules_accept_sql_and_never_lower_severity(spark):
    rows = [
        make_session(),
        make_session(channelgrouping="Spam"),
        make_session(channelgrouping=None),
        make_session(visitid="0"),
    ]
    policy = Policy(extra_rules=[Rule("channel", WARN, "channelgrouping <> 'Spam'")])
    actual = [
        row[1:]
        for row in to_sorted_tuples(
            make_silver_df(spark, rows, policy),
            "record_id",
            "is_valid_channel",
            "row_quality",
        )
    ]
    assert actual == [(True, CLEAN), (False, WARN), (None, CLEAN), (True, FAIL)]


def test_invalid_rules_and_missing_columns_are_rejected(spark):
    with pytest.raises(ValueError, match="severity"):
        Rule("channel", "NOTE", "true")
    with pytest.raises(ValueError, match="must differ"):
        make_silver_df(spark, [], Policy(extra_rules=[Rule("Bounces", WARN, "true")]))
    with pytest.raises(ValueError, match="totals"):
        validate(table(spark, []).drop("totals"))
