"""Tests for versioned tables: time travel, restore, expiry, idempotent loads and failure recovery."""

import os

import pytest
from pyspark.sql import functions as F

from footfall.sources import files
from footfall.sources.enforcement import SchemaMismatchError
from footfall.sources.keyed import KeyedTable
from footfall.sources.tables import create_small_dataframe
from footfall.sources.versions import ExpiredVersionError, VersionedTable
from tests.comparison import to_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), partition_by=["key"])


@pytest.fixture
def rows(spark):
    return lambda **values: create_small_dataframe(
        spark, values.items(), "key string, value int"
    )


def test_time_travel_reads_latest_version_at_or_before_requested(table, rows):
    table.write(rows(a=1), 10)
    table.write(rows(a=2, b=2), 20)
    table.write(rows(c=3), 10)
    assert table.as_of(5) is None
    assert [
        to_sorted_tuples(table.read(version_number)) for version_number in (10, 19)
    ] == [[("c", 3)]] * 2
    assert (
        to_sorted_tuples(table.read(99))
        == to_sorted_tuples(table.read())
        == [("a", 2), ("b", 2)]
    )


def test_expiry_retains_data_dirs_of_restored_version(table, rows):
    data_dirs = [table.paths(table.write(rows(a=value)))[0] for value in (1, 2, 3)]
    assert table.restore(2).number == 4
    assert table.expire(keep=2) == []
    assert [os.path.exists(data_dir) for data_dir in data_dirs] == [False, True, True]
    assert to_sorted_tuples(table.read()) == [("a", 2)]
    with pytest.raises(ExpiredVersionError):
        table.read(2)
    assert table.as_of(0) is None


def test_expiry_reports_but_does_not_delete_data_dirs_from_previous_runs(
    table, rows, monkeypatch
):
    previous_run_paths = table.paths(table.write(rows(a=1)))
    monkeypatch.setattr(files, "_own_paths", set())
    table.write(rows(a=2))
    assert table.expire(keep=1) == previous_run_paths
    assert os.path.exists(previous_run_paths[0])


def test_append_is_idempotent_per_load_id_and_enforces_schema(table, rows):
    for load_id in (1, 2, 1):
        table.append(rows(a=load_id), load_id)
    with pytest.raises(SchemaMismatchError):
        table.append(rows(a=3).withColumn("extra", F.lit(1)), 3)
    assert to_sorted_tuples(table.read()) == [("a", 1), ("a", 2)]
    assert [table.has_load(load_id) for load_id in (1, 2, 3)] == [True, True, False]


def test_failure_before_commit_preserves_previous_version(table, rows, monkeypatch):
    def fail_rename(*_):
        raise OSError("stop")

    table.write(rows(a=1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "rename", fail_rename)
        table.append(rows(a=2), 7)
    assert to_sorted_tuples(table.read()) == [("a", 1)]
    table.append(rows(a=2), 7)
    assert to_sorted_tuples(table.read()) == [("a", 1), ("a", 2)]


def test_upserts_keep_latest_row_across_compactions_and_retries(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_folders=2)
    expected = {}
    for version_number, update in [
        (0, {"a": 1, "b": 1}),
        (1, {"a": None}),
        (2, {"c": 3}),
        (2, {"c": 3}),
        (3, {"b": 0}),
    ]:
        version = table.upsert(rows(**update), version_number)
        expected |= update
        assert len(version.folders) <= 2
        assert dict(to_sorted_tuples(table.read())) == expected
