"""Check that incrementally updated tables match a full refresh, minimize writes and recover from crashes."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.dataset as ds
import pytest

from footfall.feeds import FeedReader
from footfall.operators import marts
from footfall.operators.validation import validate
from footfall.plans import corrections, following, incremental, running
from footfall.plans.lake import Lake, get_gold_locations, read_tables
from footfall.plans.refresh import refresh
from footfall.schemas import CORRECTION_SCHEMA, EXPORT_COLUMNS
from footfall.sources.keyed import KeyedTable, Ledger, read_stored
from footfall.sources.tables import create_small_dataframe
from footfall.sources.versions import VersionedTable
from footfall.streaming.layers import start_medallion_stream
from footfall.streaming.sinks import Run
from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.samples import (
    HEADER,
    csv_line,
    device,
    purchase,
    make_session,
    table,
    make_totals_json,
    write_files,
)
from tests.stops import (
    SimulatedCrash,
    fail_on_calls,
    copy_checkpoint_without_last_commit,
)


@pytest.fixture
def lake(tmp_path):
    return Lake.under(str(tmp_path / "lake"))


def count_last_written_rows(spark, location):
    versioned_table = VersionedTable(spark, location)
    return ds.dataset(versioned_table.paths(versioned_table.latest())[-1]).count_rows()


def make_corrections_df(spark, *rows):
    change_records = [
        {
            "change_id": row["record_id"],
            "changed_at": datetime(2024, 2, 1),
            "change_type": "upsert",
        }
        | row
        for row in rows
    ]
    return table(spark, change_records, CORRECTION_SCHEMA)


def test_single_row_load_writes_one_row_and_matches_batch_tables(
    spark, awkward_feeds, lake, monkeypatch
):
    sessions_df = FeedReader(spark, awkward_feeds).sessions()
    late_df = table(spark, [make_session(totals=purchase(9))])
    jobs = {
        "visitor_summary": incremental.add_load_to_summary,
        "device_performance": incremental.add_load_to_devices,
    }
    for name, add_load in jobs.items():
        location = lake.tables()[name]
        add_load(sessions_df, 1, location)
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(KeyedTable, "upsert", fail_on_calls({1}))
            add_load(late_df, 2, location)
        for _ in range(2):
            add_load(late_df, 2, location)
        assert count_last_written_rows(spark, location) == 1
        stored_df = read_stored(spark, location).drop("first_load", "last_load")
        assert_same_rows(
            stored_df, marts.GOLD_TABLES[name](validate(sessions_df.union(late_df)))
        )


def test_corrections_retract_previous_visit_contributions(
    spark, lake, tmp_path, monkeypatch
):
    first = make_session(
        visitid="1",
        visitstarttime="20240101",
        totals=purchase(50),
        device=device("tablet"),
    )
    second = make_session(
        visitid="2", visitstarttime="20240102", totals=make_totals_json()
    )
    unaffected_sessions = [
        make_session(
            fullvisitorid="visitor-2", visitid=visit_id, visitstarttime="20240103"
        )
        for visit_id in (None, None, "3")
    ]
    visit_table = corrections.get_visit_table(spark, lake.silver)
    rejects_path = str(tmp_path / "rejects")
    corrections.initialize_visits(
        visit_table, table(spark, [first, second, *unaffected_sessions])
    )
    corrections_df = make_corrections_df(
        spark,
        first | {"change_type": "delete"},
        second | {"visitstarttime": "20240103"},
    )
    corrections.merge_corrections(visit_table, corrections_df, rejects_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            running, "restate_visitors", fail_on_calls({2}, running.restate_visitors)
        )
        corrections.publish_changes(visit_table, lake.gold)
    corrections.merge_corrections(visit_table, corrections_df, rejects_path)
    corrections.publish_changes(visit_table, lake.gold)

    gold = read_tables(spark, get_gold_locations(lake.gold))
    assert to_sorted_tuples(gold["daily_kpis"]) == [
        (date(2024, 1, 3), 2, 2, 6, 0.0, None, None)
    ]
    assert to_sorted_tuples(gold["visitor_summary"])[0] == (
        "visitor-1",
        date(2024, 1, 3),
        1,
        None,
        None,
    )
    assert to_sorted_tuples(gold["device_performance"]) == [
        ("desktop", "Lumen", 2, 2, 2.0, 0.0, None, None)
    ]
    assert_same_rows(gold["session_facts"], marts.session_facts(visit_table.read()))
    rows_written = [
        count_last_written_rows(spark, lake.tables()[name])
        for name in ("silver", "session_facts", "visitor_summary")
    ]
    assert rows_written == [2, 2, 1]


def assert_equals_full_refresh(spark, raw_dir, lake, rebuild_dir):
    refresh(
        spark, raw_dir, rebuilt_lake := Lake.under(str(rebuild_dir)), by_header=True
    )
    actual_tables = following.read_lake(spark, lake)
    for name, expected_df in read_tables(spark, rebuilt_lake.tables()).items():
        assert_same_rows(actual_tables[name], expected_df)


def export(*days):
    return [
        HEADER,
        *(
            csv_line(make_session(visitstarttime=f"2024010{day}", totals=purchase(day)))
            for day in days
        ),
    ]


def test_incremental_refresh_handles_added_replaced_and_removed_exports(
    spark, lake, tmp_path, monkeypatch
):
    raw_dir = write_files(
        tmp_path / "raw",
        {"a[1].csv": export(1, 2), "b/part-0": export(2, 0), "c.csv": export(3)},
    )
    assert following.refresh_incrementally(spark, raw_dir, lake) == 3
    write_files(tmp_path / "raw", {"a[1].csv": export(2, 4, 4), "d.csv": export()})
    Path(raw_dir, "c.csv").rename(tmp_path / "withdrawn.csv")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(running, "restate_days", fail_on_calls({1}))
        following.refresh_incrementally(spark, raw_dir, lake)
    assert to_sorted_tuples(
        following.read_lake(spark, lake)["visitor_summary"], "total_revenue"
    ) == [(8,)]
    assert [
        following.refresh_incrementally(spark, raw_dir, lake) for _ in range(2)
    ] == [2, 0]
    assert count_last_written_rows(spark, lake.silver) == 3
    assert_equals_full_refresh(spark, raw_dir, lake, tmp_path / "rebuilt")


def test_medallion_stream_maps_columns_by_header_and_replays_idempotently(
    spark, lake, tmp_path, caplog
):
    reversed_columns = EXPORT_COLUMNS[::-1]
    for batch in (
        {"a.csv": export(1, 2)},
        {
            "b c.csv": [
                ",".join(reversed_columns),
                csv_line(make_session(), reversed_columns),
            ]
        },
    ):
        raw_dir = write_files(tmp_path / "raw", batch)
        start_medallion_stream(
            spark, raw_dir, lake, Run(str(tmp_path / "run"))
        ).awaitTermination()
    start_medallion_stream(
        spark,
        raw_dir,
        lake,
        copy_checkpoint_without_last_commit(tmp_path / "run", tmp_path / "crashed"),
    ).awaitTermination()
    assert "c.csv has the order ['trafficsource'" in caplog.text
    assert_equals_full_refresh(spark, raw_dir, lake, tmp_path / "rebuilt")


def test_ledger_compaction_preserves_all_entries(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), fold=lambda df: df)
    added = []
    rng = random.Random(0)
    for step in range(18):
        entry = (rng.randrange(3), step)
        for _ in range(1 + (step % 8 == 0)):
            new_df, previous_df = ledger.add(
                create_small_dataframe(spark, [entry], "shelf int, step int"), step
            )
        assert (to_sorted_tuples(new_df), to_sorted_tuples(previous_df)) == (
            [entry],
            [row for row in added if row[0] == entry[0]],
        )
        added.append(entry)
    assert len(ledger.history.latest().folders) == 4
