"""Check that erasure removes the requested visitors from every file, even after an earlier crash."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from footfall.operators.marts import session_facts
from footfall.plans import erasure, gold, maintenance, silver
from footfall.plans.lake import Lake
from footfall.sources import files, tables
from footfall.sources.tables import read_table, write_table
from footfall.sources.versions import VersionedTable
from tests.comparison import to_sorted_tuples
from tests.samples import purchase, make_session, make_silver_df, table, write_files
from tests.stops import SimulatedCrash, fail_on_calls


def read_visitor_ids(directory):
    rows = (
        row
        for file in directory.rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    )
    return {row["fullvisitorid"] for row in rows if "fullvisitorid" in row}


def requests(spark, *visitor_ids):
    return table(
        spark, [make_session(fullvisitorid=visitor_id) for visitor_id in visitor_ids]
    )


def make_lake(spark, directory, rows):
    lake = Lake.under(str(directory))
    write_table(table(spark, rows), lake.bronze)
    silver.refine(spark, lake.bronze, lake.silver)
    gold.publish(spark, lake.silver, lake.gold)
    return lake


@pytest.fixture
def new_process(monkeypatch):
    """Return a function that simulates a restart by clearing the library's record of directories it created."""
    return lambda: monkeypatch.setattr(files, "_own_paths", set())


def test_erasure_removes_copies_left_by_crashed_erasure(
    spark, tmp_path, monkeypatch, new_process
):
    def fail_on_bronze_write(df, location, **options):
        if location == lake.bronze:
            raise SimulatedCrash
        return write_table(df, location, **options)

    visitor_ids = ["forget-me", "forget-me ", "me-later", None]
    lake = make_lake(
        spark,
        tmp_path,
        [
            make_session(fullvisitorid=visitor_id, visitid=n)
            for visitor_id in visitor_ids
            for n in "01"
        ],
    )
    monkeypatch.setattr(erasure, "validate", fail_on_calls(range(9)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(tables, "write_table", fail_on_bronze_write)
        erasure.erase_visitors(spark, lake, requests(spark, "forget-me"))
    new_process()
    for _ in range(2):
        erasure.erase_visitors(
            spark, lake, requests(spark, "forget-me", "forget-me", "me-later", None)
        )
    assert read_visitor_ids(tmp_path) == {"forget-me ", None}
    assert [
        read_table(spark, location).count() for location in lake.tables().values()
    ] == [4, 4, 1, 1, 1, 4]
    assert to_sorted_tuples(
        read_table(spark, lake.tables()["daily_kpis"]), "total_users"
    ) == [(1,)]


def test_erasure_preserves_backfilled_days(spark, tmp_path):
    times = ("20240101", "2024-01-02")
    rows = [
        make_session(
            fullvisitorid=f"visitor-{n}", visitstarttime=time, totals=purchase(n)
        )
        for n in (1, 2)
        for time in times
    ]
    lake = make_lake(spark, tmp_path, rows)
    kpis_path = lake.tables()["daily_kpis"]
    maintenance.backfill_kpis(
        read_table(spark, lake.bronze), kpis_path, date(2024, 1, 2), date(2024, 1, 2)
    )
    erasure.erase_visitors(spark, lake, requests(spark, "visitor-1"))
    assert to_sorted_tuples(read_table(spark, kpis_path), "backfilled", "revenue") == [
        (False, 2),
        (True, 2),
    ]


def test_erasure_covers_all_versions_and_orphan_files_after_crash(
    spark, tmp_path, monkeypatch, new_process
):
    versioned_table = VersionedTable(spark, str(tmp_path), ["row_quality"])
    for visitor_ids in (
        ["forget-me"],
        ["forget-me", "visitor-1"],
        ["visitor-2"],
        ["forget-me"],
    ):
        versioned_table.write(
            session_facts(
                make_silver_df(
                    spark,
                    [
                        make_session(fullvisitorid=visitor_id)
                        for visitor_id in visitor_ids
                    ],
                )
            )
        )
    versioned_table.restore(2)
    new_process()
    versioned_table.expire(keep=4)
    unaffected_version = versioned_table.resolve(3)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "create_text", fail_on_calls({1}))
        erasure.erase_from_versions(versioned_table, requests(spark, "visitor-1"))
    assert versioned_table.read().count() == 2

    new_process()
    erasure.erase_from_versions(versioned_table, requests(spark, "forget-me"))
    assert read_visitor_ids(tmp_path) == {"visitor-1", "visitor-2"}
    assert {
        version.number: versioned_table.read(version).count()
        for version in versioned_table.versions()
    } == {2: 1, 3: 1, 4: 0, 5: 1}
    assert versioned_table.resolve(3) == unaffected_version


def test_partial_write_from_another_run_is_reported_and_not_deleted(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.write(requests(spark, "forget-me"))
    write_files(
        tmp_path / "data",
        {"write_id=w0/_temporary/part-0": ["a torn file, made up for the test"]},
    )
    with pytest.raises(erasure.IncompleteErasureError, match="write_id=w0"):
        erasure.erase_from_versions(versioned_table, requests(spark, "forget-me"))
    assert versioned_table.read().count() == 0
    assert (tmp_path / "data/write_id=w0/_temporary/part-0").exists()
