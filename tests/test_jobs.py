"""End-to-end tests for the batch jobs: stored output, idempotency and failure recovery."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footfall.audits.loads import audit_files
from footfall.audits.reconciliation import restatement_impact
from footfall.audits.totals import lake_consistency, load_totals
from footfall.feeds import FeedReader
from footfall.operators import marts
from footfall.operators.validation import validate
from footfall.plans import (
    bronze,
    corrections,
    delivery,
    gold,
    incremental,
    maintenance,
    refresh,
    silver,
    snapshots,
)
from footfall.plans.lake import Lake, read_tables
from footfall.schemas import CORRECTION_SCHEMA
from footfall.sources import files
from footfall.sources.exports import read_lines
from footfall.sources.json_lines import flatten_visits
from footfall.sources.keyed import KeyedTable
from footfall.sources.tables import read_table, write_table
from footfall.sources.versions import VersionedTable
from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.samples import (
    HEADER,
    csv_line,
    purchase,
    make_session,
    make_silver_df,
    table,
    make_totals_json,
    write_files,
)
from tests.stops import SimulatedCrash, fail_on_calls


def sizes(spark, lake):
    return {
        name: (df.count(), len(df.columns))
        for name, df in read_tables(spark, lake.tables()).items()
    }


@pytest.fixture
def lake(tmp_path):
    return Lake.under(str(tmp_path / "lake"))


@pytest.fixture
def raw(tmp_path):
    # The repeated header and the short line are deliberately malformed test data.
    return write_files(
        tmp_path / "raw",
        {
            "a[1].csv": [
                "",
                HEADER,
                csv_line(make_session(totals=purchase(50))),
                " ",
                HEADER,
                "short,1",
            ],
            "a1.csv": [HEADER],
            "big.csv/part-0": [HEADER, csv_line(make_session(totals=purchase(0)))],
            "big.csv/part-1": [HEADER, csv_line(make_session(fullvisitorid="0000007"))],
            "empty.csv": [],
        },
    )


@pytest.fixture
def loads(spark, awkward_feeds):
    sessions = FeedReader(spark, awkward_feeds).sessions()
    return [
        sessions.filter(F.col("record_id") % 2 == remainder) for remainder in range(2)
    ]


def test_bronze_infers_columns_from_header(spark, tmp_path, lake):
    raw_dir = write_files(tmp_path / "raw", {"pets.csv": ["tag,pet", "01,Newt", "02,"]})
    report = bronze.ingest(spark, raw_dir, lake.bronze, columns=None)
    assert (report.read.rows, report.read.columns) == (2, 2)
    assert to_sorted_tuples(read_table(spark, lake.bronze), "tag", "pet") == [
        ("01", "Newt"),
        ("02", None),
    ]


def test_ingest_matches_exact_file_name_and_rejects_missing_file_or_unknown_format(
    spark, raw, lake
):
    assert bronze.ingest(spark, raw, lake.bronze, file_name="a[1].csv").read.rows == 3
    with pytest.raises(FileNotFoundError):
        bronze.ingest(spark, raw, lake.bronze, file_name="a*")
    with pytest.raises(ValueError, match="xml"):
        bronze.ingest(spark, raw, lake.bronze, file_format="xml")
    assert read_table(spark, lake.bronze).count() == 3


def test_file_audit_covers_every_export(spark, raw):
    assert to_sorted_tuples(audit_files(spark, raw)) == [
        ("a1.csv", 0, 9, 0, 0, 0),
        ("a[1].csv", 3, 9, 1, 0, 2),
        ("big.csv", 2, 9, 1, 1, 0),
        ("empty.csv", 0, 0, 0, 0, 0),
    ]


def test_every_data_line_is_loaded_or_quarantined(spark, raw, lake, tmp_path):
    loaded, quarantined = bronze.ingest_with_quarantine(
        read_lines(spark, raw), lake.bronze, str(tmp_path / "damaged")
    )
    assert (
        to_sorted_tuples(read_table(spark, loaded.location), "fullvisitorid")
        == [("0000007",)] + [("visitor-1",)] * 2
    )
    actual = to_sorted_tuples(
        read_table(spark, quarantined.location), "file_name", "line_no", "reason"
    )
    assert actual == [
        ("a[1].csv", 5, "repeated_header"),
        ("a[1].csv", 6, "too_few_fields"),
    ]


def test_refresh_reports_each_layer_and_overwrites_previous_run(spark, raw, lake):
    reports = refresh.refresh(spark, raw, lake)
    assert [(report.read.rows, report.read.columns) for report in reports.values()] == [
        (5, 9),
        (5, 9),
        (5, 19),
    ]
    assert list(sizes(spark, lake).values()) == [
        (5, 9),
        (5, 19),
        (1, 7),
        (2, 5),
        (1, 8),
        (5, 12),
    ]
    assert {"row_quality=CLEAN", "row_quality=WARN", "row_quality=FAIL"} <= set(
        os.listdir(lake.silver)
    )

    refresh.refresh(spark, raw, lake, file_name="a1.csv")
    assert list(sizes(spark, lake).values()) == [
        (0, 9),
        (0, 19),
        (0, 7),
        (0, 5),
        (0, 8),
        (0, 12),
    ]


def test_refresh_retries_only_failed_layer_and_overwrites_partial_output(
    spark, raw, lake, monkeypatch
):
    summary_path = Path(lake.tables()["visitor_summary"])

    def crash_after_partial_write(_):
        if not summary_path.exists():
            write_files(
                summary_path, {"part-0.parquet": ["a torn file, made up for the test"]}
            )
            raise SimulatedCrash

    monkeypatch.setattr(refresh, "refine", fail_on_calls((), silver.refine))
    refresh.refresh(
        spark,
        raw,
        lake,
        retries=1,
        retry_delay=0,
        parallel=False,
        on_gold_written=crash_after_partial_write,
    )
    assert len(refresh.refine.calls) == 1
    assert [row_count for row_count, _ in sizes(spark, lake).values()] == [
        5,
        5,
        1,
        2,
        1,
        5,
    ]


def test_refresh_fails_when_retries_are_exhausted(spark, raw, lake, monkeypatch):
    monkeypatch.setattr(refresh, "refine", fail_on_calls({1, 2}, silver.refine))
    with pytest.raises(SimulatedCrash):
        refresh.refresh(spark, raw, lake, retries=1, retry_delay=0)
    assert not os.path.exists(lake.gold)


def test_publish_release_is_atomic(spark, lake):
    def read_release_state():
        release_id, tables = gold.read_release(spark, lake.gold)
        return (
            release_id,
            tables["daily_kpis"].first().revenue,
            tables["session_facts"].first().transactionrevenue,
        )

    first_df, second_df = (
        make_silver_df(spark, [make_session(totals=purchase(revenue))])
        for revenue in (10, 20)
    )
    gold.publish_release(first_df, lake.gold, 9)
    with pytest.raises(SimulatedCrash):
        gold.publish_release(
            second_df, lake.gold, 10, parallel=False, on_written=fail_on_calls({2})
        )
    assert read_release_state() == (9, 10, 10)
    gold.publish_release(second_df, lake.gold, 10)
    assert read_release_state() == (10, 20, 20)


def test_quality_gate_allows_20_percent_failures_and_holds_entire_load_above_threshold(
    spark, lake, tmp_path
):
    def make_daily_load(day, valid_count):
        return [
            make_session(received_at=datetime(2024, 1, day), visitid=id_)
            for id_ in ["0", *["1"] * valid_count]
        ]

    held_path = str(tmp_path / "held")
    gate_results = silver.apply_quality_gate(
        make_silver_df(
            spark, make_daily_load(1, valid_count=4) + make_daily_load(2, valid_count=3)
        ),
        lake.silver,
        held_path,
    )
    assert to_sorted_tuples(gate_results, "load_date", "held") == [
        (date(2024, 1, 1), False),
        (date(2024, 1, 2), True),
    ]
    assert (
        read_table(spark, lake.silver).count(),
        read_table(spark, held_path).count(),
    ) == (5, 4)


def test_clean_and_quarantine_row_counts_sum_to_input(spark, loads, tmp_path):
    audits = silver.quarantine_sessions(
        validate(loads[0]), str(tmp_path / "clean"), str(tmp_path / "quarantine")
    )
    assert sum(audit.rows for audit in audits) == loads[0].count()


def test_incremental_kpis_recover_from_crash_and_write_only_affected_dates(
    spark, loads, lake, monkeypatch
):
    incremental.add_load_to_kpis(loads[0], 1, lake.silver, lake.gold)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "upsert", fail_on_calls({1}))
        incremental.add_load_to_kpis(loads[1], 2, lake.silver, lake.gold)
    late_load = table(spark, [make_session(visitstarttime="20240201")])
    for load_id, load in [(2, loads[1]), (3, late_load), (2, loads[1])]:
        incremental.add_load_to_kpis(load, load_id, lake.silver, lake.gold)

    kpi_table = incremental.get_kpi_table(spark, lake.gold)
    assert_same_rows(
        kpi_table.read().drop("last_load"),
        marts.daily_kpis(validate(loads[0].union(loads[1]).union(late_load))),
    )
    last_written_df = read_table(
        spark, kpi_table.history.paths(kpi_table.history.latest())[-1]
    )
    assert to_sorted_tuples(last_written_df, "date", "last_load") == [
        (date(2024, 2, 1), 3)
    ]


def test_incremental_summary_is_order_independent_and_idempotent(spark, loads, lake):
    for load_id in (1, 0, 1):
        incremental.add_load_to_summary(loads[load_id], load_id, lake.gold)
    summary_table = incremental.get_summary_table(spark, lake.gold)
    expected = marts.visitor_summary(validate(loads[0].union(loads[1])))
    assert_same_rows(summary_table.read().drop("first_load", "last_load"), expected)
    assert {
        row.change_type
        for row in snapshots.diff_summary_versions(summary_table, 2, 1).collect()
    } == {"update", "delete"}


def test_kpis_as_of_earlier_loads(spark, lake):
    silver_table = VersionedTable(spark, lake.silver)
    for load_id in (10, 20):
        silver_table.write(
            make_silver_df(spark, [make_session(totals=purchase(load_id))]), load_id
        )
    actual = to_sorted_tuples(
        snapshots.compute_kpis_as_of(silver_table, [5, 10, 15, 99]),
        "as_of",
        "load_id",
        "revenue",
    )
    assert actual == [(10, 10, 10), (15, 10, 10), (99, 20, 20)]
    assert snapshots.compute_kpis_as_of(silver_table, [5]).count() == 0


def test_describe_versions_after_restore_and_expiry(spark, lake):
    fact_table = VersionedTable(spark, lake.gold)
    for revenue in (5, 7, 0):
        fact_table.write(
            marts.session_facts(
                make_silver_df(spark, [make_session(totals=purchase(revenue))])
            )
        )
    fact_table.restore(2)
    fact_table.expire(keep=2)
    assert to_sorted_tuples(snapshots.describe_versions(fact_table, [2, 3, 4])) == [
        (2, False, False, None, None, None),
        (3, True, False, 1, 0, 0),
        (4, True, True, 1, 1, 7),
    ]


def test_only_skewed_date_partition_is_split_across_write_tasks(spark, lake, settings):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    day = F.when(F.col("id") % 1000 == 0, "20240102").otherwise("20240101")
    columns = {name: F.lit(value) for name, value in make_session().items()}
    sessions = spark.range(0, 40_000, 1, 8).withColumns(
        columns | {"visitid": F.hex("id"), "visitstarttime": day}
    )
    assert delivery.write_facts_by_day(validate(sessions), lake.gold).count() == 40_000
    skewed_partition_files, small_partition_files = (
        files.get_storage_usage(spark, f"{lake.gold}/visit_date=2024-01-0{number}")[0]
        for number in (1, 2)
    )
    assert skewed_partition_files >= 4 and small_partition_files == 1


def test_merge_corrections_is_idempotent(spark, awkward_feeds, lake, tmp_path):
    feeds = FeedReader(spark, awkward_feeds)
    rejects_path = str(tmp_path / "rejects")
    visit_table = corrections.get_visit_table(spark, lake.silver)
    corrections.initialize_visits(visit_table, feeds.sessions())
    for _ in range(2):
        corrections.merge_corrections(
            visit_table, feeds.read("session_corrections"), rejects_path
        )
    assert_same_rows(visit_table.read(3), visit_table.read(2))
    assert {row.reject_reason for row in read_table(spark, rejects_path).collect()} == {
        "missing_id",
        "unknown_change_type",
    }


def test_backfill_inserts_and_deletes_only_within_date_range(spark, lake):
    start_times = ["20240101", "2024-01-01", "2024-01-02"]
    inconsistent_session = make_session(
        visitstarttime="20240103", totals='{"bounces":"1","pageviews":"2"}'
    )
    sessions = table(
        spark,
        [
            *(make_session(visitstarttime=time) for time in start_times),
            inconsistent_session,
        ],
    )
    location = gold.write_gold_table(
        validate(sessions), lake.gold, "daily_kpis"
    ).location
    for _ in range(2):
        maintenance.backfill_kpis(
            sessions, location, date(2024, 1, 2), date(2024, 1, 3)
        )
        actual = to_sorted_tuples(
            read_table(spark, location), "date", "total_sessions", "backfilled"
        )
        assert actual == [(date(2024, 1, 1), 1, False), (date(2024, 1, 2), 1, True)]


def test_compaction_preserves_rows_schema_and_load_ids(spark, loads, lake):
    silver_table = VersionedTable(spark, lake.silver, silver.SILVER_PARTITIONS)
    for load_id, load in enumerate(loads):
        fragmented = silver_table.append(validate(load.repartition(12)), load_id)
    stats_before = maintenance.get_file_stats_by_label(silver_table, fragmented)
    for target_bytes, expected_files in [
        (stats_before["CLEAN"].bytes // 8, 8),
        (maintenance.TARGET_FILE_BYTES, 1),
    ]:
        compacted = maintenance.compact_silver(silver_table, target_bytes)
        assert (
            maintenance.get_file_stats_by_label(silver_table, compacted)["CLEAN"].files
            == expected_files
        )
        assert compacted.loads == [0, 1]
        assert (
            silver_table.read(compacted).schema == silver_table.read(fragmented).schema
        )
        assert_same_rows(silver_table.read(compacted), silver_table.read(fragmented))

    report = maintenance.build_compaction_report(silver_table, stats_before).collect()
    assert all(row.files_before > row.files_after == 1 for row in report)
    expected_totals = load_totals(loads[0].union(loads[1])).first()
    assert [
        sum(row[name] for row in report) for name in ("row_count", "record_count")
    ] == list(expected_totals[:2])


def test_incremental_loads_continue_after_silver_compaction(spark, loads, lake):
    incremental.add_load_to_kpis(loads[0].repartition(4), 1, lake.silver, lake.gold)
    silver_table = VersionedTable(spark, lake.silver)
    stats_before = maintenance.get_file_stats_by_label(
        silver_table, silver_table.latest()
    )["CLEAN"]
    stats_after = maintenance.get_file_stats_by_label(
        silver_table, maintenance.compact_silver(silver_table, stats_before.bytes // 3)
    )["CLEAN"]
    assert (
        stats_after.files
        <= silver_table.read()
        .filter("row_quality = 'CLEAN'")
        .select("visit_month")
        .distinct()
        .count()
        + 2
    )
    assert stats_after.files < stats_before.files

    incremental.add_load_to_kpis(loads[1], 2, lake.silver, lake.gold)
    kpis = incremental.get_kpi_table(spark, lake.gold).read()
    assert_same_rows(
        kpis.drop("last_load"), marts.daily_kpis(validate(loads[0].union(loads[1])))
    )


def test_json_exports_are_fully_ingested_and_flattened_on_read(spark, tmp_path, lake):
    lines = [
        '{"visitId":7,"visitNumber":"2","totals":{"pageviews":2.5},"experiment":"b"}',
        "made-up noise",
    ]
    report = bronze.ingest(
        spark,
        write_files(tmp_path / "raw", {"a.jsonl": lines}),
        lake.bronze,
        file_format="json",
    )
    assert (report.read.rows, report.read.columns) == (2, 5)
    flattened_df = flatten_visits(read_table(spark, lake.bronze))
    assert to_sorted_tuples(
        flattened_df,
        "visitid",
        "visitnumber",
        "pageviews",
        "browser",
        "experiment",
        "corrupt_line",
    ) == [
        (None, None, None, None, None, "made-up noise"),
        ("7", 2, None, None, "b", None),
    ]


def test_lake_consistency_detects_missing_rows_without_revenue_and_unreadable_tables(
    spark, lake
):
    def get_mismatches():
        return to_sorted_tuples(
            lake_consistency(spark, lake).filter("NOT agrees"),
            "table_name",
            "measure",
            "expected",
            "found",
        )

    rows = [
        make_session(totals=purchase(5)),
        make_session(fullvisitorid="visitor-2", visitstarttime="20240102", totals=None),
    ]
    write_table(table(spark, rows), lake.bronze)
    silver.refine(spark, lake.bronze, lake.silver)
    gold.write_gold_table(read_table(spark, lake.silver), lake.gold, "session_facts")
    for name in ("daily_kpis", "device_performance"):
        gold.write_gold_table(make_silver_df(spark, rows[:1]), lake.gold, name)
    files.make_folder(spark, lake.tables()["visitor_summary"])
    assert get_mismatches()[:5] == [
        ("daily_kpis", "row_count", 2, 1),
        ("daily_kpis", "visits", 2, 1),
        ("device_performance", "visits", 2, 1),
        ("visitor_summary", "readable", 1, 0),
        ("visitor_summary", "revenue", 5, None),
    ]


def test_restatement_impact_includes_bounce_only_correction(spark):
    session = make_session(totals=make_totals_json(pageviews=1, bounces=1))
    change = session | {
        "change_id": 1,
        "changed_at": datetime(2024, 2, 1),
        "change_type": "upsert",
    }
    corrections_df = table(
        spark, [change | {"totals": make_totals_json(pageviews=1)}], CORRECTION_SCHEMA
    )
    assert to_sorted_tuples(
        restatement_impact(table(spark, [session]), corrections_df),
        "old_bounce_rate",
        "new_bounce_rate",
    ) == [(1.0, 0.0)]
