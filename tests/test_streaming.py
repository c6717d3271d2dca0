"""Streaming results match their batch equivalents across micro-batch splits, restarts and replays."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from footfall.feeds import FeedReader
from footfall.operators import marts
from footfall.operators.validation import validate
from footfall.schemas import CORRECTION_SCHEMA, LOGIN_SCHEMA, SESSION_SCHEMA
from footfall.sources.keyed import read_stored
from footfall.sources.tables import read_table
from footfall.sources.versions import VersionedTable
from footfall.streaming import aggregates, layers, monitors
from footfall.streaming.readers import stream_feed
from footfall.streaming.sinks import Run
from footfall.streaming.timeline import EventStore
from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.samples import HEADER, csv_line, purchase, make_session, table, write_files
from tests.stops import copy_checkpoint_without_last_commit

NOON = datetime(2024, 1, 1, 12)


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that runs a stream once per input batch, replays the last batch and returns the table path."""

    def run_stream(start_stream, *batches):
        location = str(tmp_path / "table")
        checkpoint = tmp_path / "checkpoint"
        for batch in batches:
            inputs = {
                str(tmp_path / f"in{n}"): df
                for n, df in enumerate(batch if type(batch) is tuple else [batch])
            }
            for input_dir, df in inputs.items():
                df.coalesce(1).write.parquet(input_dir, mode="append")
            streams = [
                stream_feed(spark, input_dir, df.schema)
                for input_dir, df in inputs.items()
            ]
            start_stream(*streams, location, Run(str(checkpoint))).awaitTermination()
        replay_query = start_stream(
            *streams,
            location,
            copy_checkpoint_without_last_commit(checkpoint, tmp_path / "crashed"),
        )
        replay_query.awaitTermination()
        assert replay_query.lastProgress.batchId == len(batches) - 1
        return location

    return run_stream


@pytest.fixture(scope="module")
def sessions(spark, awkward_feeds):
    return FeedReader(spark, awkward_feeds).sessions()


@pytest.fixture(scope="module")
def halves(sessions):
    return [
        sessions.filter(F.col("_metadata.row_index") % 2 == parity)
        for parity in range(2)
    ]


def test_each_export_is_ingested_exactly_once(spark, tmp_path):
    bronze_path = str(tmp_path / "bronze")
    config = Run(str(tmp_path / "checkpoint"))
    line = csv_line(make_session(visitid="007"))
    for batch in (
        {"a b.csv": [HEADER, line, line]},
        {"c.csv": ["", HEADER, line], "d.csv": [HEADER]},
        {},
    ):
        layers.ingest_stream(
            spark, write_files(tmp_path / "raw", batch), bronze_path, config
        ).awaitTermination()
    assert to_sorted_tuples(read_table(spark, bronze_path), "file_name", "visitid") == [
        ("a b.csv", "007")
    ] * 2 + [("c.csv", "007")]


def test_running_stream_ingests_new_files(spark, tmp_path):
    bronze_path = str(tmp_path / "bronze")
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    query = layers.ingest_stream(
        spark,
        str(raw_dir),
        bronze_path,
        Run(str(tmp_path / "checkpoint"), every="100 milliseconds"),
    )
    try:
        for expected_count, name in enumerate(("a.csv", "b.csv"), start=1):
            write_files(tmp_path, {name: [HEADER, csv_line(make_session())]})
            (tmp_path / name).rename(raw_dir / name)
            # The first call may return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert read_table(spark, bronze_path).count() == expected_count
    finally:
        query.stop()


def test_silver_stream_matches_batch(spark, feed, sessions, halves):
    assert_same_rows(
        read_table(spark, feed(layers.refine_stream, *halves)), validate(sessions)
    )


def test_deduplication_stream_matches_batch(spark, feed, sessions, halves):
    assert_same_rows(
        read_table(spark, feed(layers.deduplicate_stream, *halves)), sessions.distinct()
    )


def test_daily_kpis_stream_matches_batch(spark, feed, sessions, halves):
    location = feed(aggregates.daily_kpis_stream, *halves)
    assert_same_rows(
        read_stored(spark, location, 0), marts.daily_kpis(validate(halves[0]))
    )
    assert_same_rows(read_stored(spark, location), marts.daily_kpis(validate(sessions)))


def test_visitor_summary_stream_matches_batch(spark, feed, sessions, halves):
    summary_table = aggregates.get_stream_summary_table(
        spark, feed(aggregates.visitor_summary_stream, *halves)
    )
    assert_same_rows(
        summary_table.read(),
        marts.visitor_summary(validate(sessions), last_seen_date=F.max("date")),
    )


def test_late_sessions_are_routed_to_side_table(spark, feed, tmp_path):
    def start_stream(stream_df, location, config):
        return aggregates.closed_day_kpis_stream(
            stream_df, location, str(tmp_path / "late"), config
        )

    on_time_session = make_session(
        received_at=datetime(2024, 1, 4, 23, 59), totals=purchase(10)
    )
    late_session = make_session(received_at=datetime(2024, 1, 5), totals=purchase(7))
    location = feed(
        start_stream,
        table(spark, [on_time_session]),
        table(spark, [late_session, on_time_session]),
    )
    assert to_sorted_tuples(VersionedTable(spark, location).read()) == [
        (date(2024, 1, 1), 2, 6, 2, 20, 1, 7)
    ]
    assert_same_rows(
        read_table(spark, str(tmp_path / "late")).drop("batch_id"),
        table(spark, [late_session]),
    )


def test_stale_upsert_does_not_restore_deleted_visit(spark, feed, tmp_path):
    def make_corrections_df(*changes):
        rows = [
            make_session(
                change_id=n,
                changed_at=minutes_after_noon(n),
                change_type=change_type,
                visitid=visit_id,
            )
            for n, change_type, visit_id in changes
        ]
        return table(spark, rows, CORRECTION_SCHEMA)

    def start_stream(stream_df, location, config):
        return layers.merge_corrections_stream(
            stream_df, location, str(tmp_path / "rejects"), config
        )

    first_batch = make_corrections_df(
        (5, "delete", "1"), (2, "delete", "2"), (6, "upsert", "0")
    )
    second_batch = make_corrections_df(
        (4, "upsert", "1"), (3, "upsert", "2"), (1, "upsert", "0"), (9, "DELETE", "2")
    )
    current_df = layers.read_current_corrections(
        spark, feed(start_stream, first_batch, second_batch)
    )
    assert to_sorted_tuples(current_df, "change_id", "visitid", "row_quality") == [
        (3, "2", "CLEAN"),
        (6, "0", "FAIL"),
    ]
    assert to_sorted_tuples(
        read_table(spark, str(tmp_path / "rejects")), "change_id"
    ) == [(9,)]


@pytest.mark.usefixtures("unusual_session")
def test_late_valid_rows_clear_quality_alert(spark, feed):
    first_batch = table(
        spark,
        [make_session(visitid="0"), make_session(received_at=datetime(2031, 1, 1))],
    )
    second_batch = table(spark, [make_session(received_at=minutes_after_noon(-1))] * 4)
    windows_df = monitors.alert_table(
        spark, feed(monitors.quality_alerts_stream, first_batch, second_batch)
    ).read()
    assert to_sorted_tuples(
        windows_df.filter("year(window_start) < 2030"),
        "window_start",
        "row_count",
        "alert",
    ) == [
        (minutes_after_noon(-24 * 60), 4, False),
        *((minutes_after_noon(-hours * 60), 5, False) for hours in (18, 12, 6)),
        (NOON, 1, True),
    ]


def test_later_batches_extend_complete_and_merge_bursts(spark, feed):
    def make_sessions_df(*minutes):
        return table(
            spark,
            [
                make_session(received_at=minutes_after_noon(minute))
                for minute in minutes
            ],
        )

    full_day_minutes = range(0, 1441, 30)
    first_batch = make_sessions_df(
        *full_day_minutes,
        *[1500] * 5,
        4210,
        4240,
        4270,
        4300,
        *[7000] * 5,
        9000,
        9001,
        9002,
        9003,
    )
    location = feed(
        monitors.visitor_bursts_stream,
        first_batch,
        make_sessions_df(1470, 1440, 4330),
        make_sessions_df(6970, 9034),
    )
    assert to_sorted_tuples(monitors.read_current_bursts(spark, location)) == [
        ("visitor-1", minutes_after_noon(0), minutes_after_noon(1500), 56, 112),
        ("visitor-1", minutes_after_noon(4210), minutes_after_noon(4330), 5, 10),
        ("visitor-1", minutes_after_noon(6970), minutes_after_noon(7000), 6, 12),
    ]


def test_logins_match_sessions_regardless_of_arrival_order(spark, feed):
    def make_batch(login_events, session_events):
        login_rows = [
            make_session(
                login_id=n, login_at=minutes_after_noon(minute), account_id=None
            )
            for n, minute in login_events
        ]
        session_rows = [
            make_session(record_id=n, received_at=minutes_after_noon(minute))
            for n, minute in session_events
        ]
        return table(spark, login_rows, LOGIN_SCHEMA), table(spark, session_rows)

    first_batch = make_batch(
        login_events=[(1, -1), (2, 5000)], session_events=[(11, 300), (12, 2360)]
    )
    second_batch = make_batch(
        login_events=[(3, 2000), (3, 2000), (4, 1999)],
        session_events=[(10, 300), (13, 4999)],
    )
    matches_df = monitors.match_table(
        spark, feed(monitors.login_match_stream, first_batch, second_batch)
    ).read()
    assert to_sorted_tuples(matches_df, "login_id", "record_id") == [
        (1, 10),
        (2, None),
        (3, 12),
        (4, None),
    ]


def test_batch_from_unrelated_visitor_does_not_rewrite_matches(spark, feed):
    logins_df = table(
        spark,
        [
            make_session(login_id=n, login_at=minutes_after_noon(n), account_id=1)
            for n in range(50)
        ],
        LOGIN_SCHEMA,
    )
    first_batch = logins_df, table(
        spark, [make_session(received_at=minutes_after_noon(60))]
    )
    second_batch = logins_df, table(
        spark,
        [
            make_session(fullvisitorid="visitor-2", received_at=minutes_after_noon(30)),
            make_session(received_at=minutes_after_noon(90)),
        ],
    )
    match_table = monitors.match_table(
        spark, feed(monitors.login_match_stream, first_batch, second_batch)
    )
    assert [
        match_table.written_in(version).count()
        for version in match_table.history.versions()
    ] == [50, 0]


def test_event_store_reads_only_batch_visitors_and_time_range(spark, tmp_path):
    def make_events_df(*events):
        rows = [
            report_of(visitor, minutes_after_noon(minute)) for visitor, minute in events
        ]
        return table(spark, rows).select("fullvisitorid", "received_at")

    event_store = EventStore(spark, str(tmp_path), "received_at", fold=lambda df: df)
    event_store.add(
        make_events_df(("a", -300), ("a", 5000), ("b", 0)), 0, timedelta(hours=6)
    )
    assert to_sorted_tuples(
        event_store.add(
            make_events_df(("a", 0), ("b", 5000)), 1, timedelta(hours=6)
        ).earlier
    ) == [("a", minutes_after_noon(-300))]


def write_out_of_order_batches(
    spark, input_dir, num_batches, make_row, schema=SESSION_SCHEMA
):
    """Write files covering a few random hours each within three days; return the rows and a one-file-per-batch stream."""
    rng, rows = random.Random(num_batches), []
    for _ in range(num_batches):
        start_minute = rng.randrange(0, 3 * 24 * 60, 10)
        minutes = [start_minute + rng.randrange(0, 500, 10) for _ in range(25)]
        batch = [
            make_row(rng.choice(["visitor-1", "visitor-2"]), minutes_after_noon(minute))
            for minute in minutes
        ]
        table(spark, batch, schema).coalesce(1).write.parquet(
            str(input_dir), mode="append"
        )
        rows += batch
    return rows, stream_feed(spark, str(input_dir), schema, files_per_batch=1)


def report_of(visitor, time):
    return make_session(fullvisitorid=visitor, received_at=time)


def test_bursts_over_out_of_order_batches_match_brute_force(spark, tmp_path):
    rows, stream_df = write_out_of_order_batches(spark, tmp_path / "in", 19, report_of)
    monitors.visitor_bursts_stream(
        stream_df, str(tmp_path / "table"), Run(str(tmp_path / "run"))
    ).awaitTermination()

    windows = []
    for visitor, time in sorted(
        (row["fullvisitorid"], row["received_at"]) for row in rows
    ):
        if (
            not windows
            or windows[-1][0] != visitor
            or time - windows[-1][-1] > timedelta(minutes=30)
        ):
            windows.append([visitor])
        windows[-1].append(time)
    expected = [
        (visitor_id, times[0], times[-1], len(times), 2 * len(times))
        for visitor_id, *times in windows
        if len(times) >= 5
    ]
    assert (
        to_sorted_tuples(monitors.read_current_bursts(spark, str(tmp_path / "table")))
        == expected
    )


def test_login_matches_over_out_of_order_batches_match_brute_force(spark, tmp_path):
    def make_login(visitor, time):
        row = make_session(fullvisitorid=visitor, login_at=time, account_id=1)
        return row | {"login_id": row["record_id"]}

    def find_expected_match(login):
        delays = [
            (session["received_at"] - login["login_at"], session)
            for session in session_rows
        ]
        candidates = [
            (delay, session["record_id"])
            for delay, session in delays
            if session["fullvisitorid"] == login["fullvisitorid"]
            and timedelta() <= delay <= timedelta(hours=6)
        ]
        return login["login_id"], min(candidates, default=(None, None))[1]

    login_rows, login_stream = write_out_of_order_batches(
        spark, tmp_path / "logins", 6, make_login, LOGIN_SCHEMA
    )
    session_rows, session_stream = write_out_of_order_batches(
        spark, tmp_path / "reports", 8, report_of
    )
    location = str(tmp_path / "table")
    monitors.login_match_stream(
        login_stream, session_stream, location, Run(str(tmp_path / "run"))
    ).awaitTermination()
    assert to_sorted_tuples(
        monitors.match_table(spark, location).read(), "login_id", "record_id"
    ) == list(map(find_expected_match, login_rows))


def test_stream_uses_rocksdb_state_store_and_preserves_spark_conf(spark, tmp_path):
    table(spark, [make_session()]).write.parquet(str(tmp_path / "in"))
    original_conf = spark.conf.getAll
    config = Run(str(tmp_path / "checkpoint"), partitions=3)
    query = aggregates.visitor_summary_stream(
        stream_feed(spark, str(tmp_path / "in")), str(tmp_path / "table"), config
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == 3
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert spark.conf.getAll == original_conf


def test_table_rejects_stream_with_different_checkpoint(spark, feed, tmp_path):
    location = feed(
        aggregates.visitor_summary_stream,
        table(spark, [make_session()]),
        table(spark, [make_session()]),
    )
    stream_df = stream_feed(spark, str(tmp_path / "in0"))
    with pytest.raises(StreamingQueryException, match="checkpoint"):
        aggregates.visitor_summary_stream(
            stream_df, location, Run(str(tmp_path / "other"))
        ).awaitTermination()
