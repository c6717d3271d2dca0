"""Tests for unversioned tables, raw file readers and scratch storage against the real filesystem."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footfall.sources import files, scratch, tables
from footfall.sources.enforcement import (
    SchemaDifference,
    SchemaMismatchError,
    append_with_schema_check,
)
from footfall.sources.exports import read_lines
from footfall.sources.json_lines import json_value, read_json_lines
from footfall.sources.tables import (
    TableAudit,
    audit_table,
    read_table,
    rewrite_table,
    create_small_dataframe,
    write_table,
)
from tests.comparison import to_sorted_tuples
from tests.samples import write_files

ROWS = [("007", ' {"a":"b, \\"c\\""} '), ("008", "Émile 😀"), ("009", None)]


@pytest.fixture
def rows(spark):
    return create_small_dataframe(spark, ROWS, "id string, note string")


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "table")


@pytest.mark.parametrize("file_format", tables.READ_FORMATS)
def test_every_format_round_trips(spark, rows, location, file_format):
    assert write_table(rows, location, file_format) == TableAudit(location, 3, 2)
    assert to_sorted_tuples(read_table(spark, location, file_format)) == ROWS
    assert audit_table(spark, location, file_format) == TableAudit(location, 3, 2)


def test_save_modes(spark, rows, location):
    def write_and_count(mode):
        write_table(rows, location, mode=mode)
        return read_table(spark, location).count()

    assert [write_and_count(mode) for mode in ("error", "append", "ignore")] == [
        3,
        6,
        6,
    ]
    with pytest.raises(FileExistsError):
        write_and_count("error")
    assert [write_and_count(mode) for mode in ("ignore", "overwrite")] == [6, 3]


def test_invalid_arguments_are_rejected_before_writing(spark, rows, location):
    with pytest.raises(ValueError, match="avro"):
        read_table(spark, location, "avro")
    with pytest.raises(ValueError, match="merge"):
        write_table(rows, location, mode="merge")
    with pytest.raises(ValueError, match="day"):
        write_table(rows, location, partition_by=["day"])
    assert not os.path.exists(location)


def test_overwrite_drops_stale_partitions_and_empty_table_keeps_schema(
    spark, rows, location, settings
):
    settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for row_count in (3, 1, 0):
        write_table(rows.limit(row_count), location, partition_by=["id"])
        stored_df = read_table(spark, location)
        assert (stored_df.count(), sorted(stored_df.columns)) == (
            row_count,
            ["id", "note"],
        )


def test_single_file_option_writes_one_data_file(spark, rows, location):
    write_table(rows.repartition(3), location, single_file=True)
    assert len(files.list_data_names(spark, location)) == 1


def test_rejected_append_reports_all_schema_differences(spark, rows, location):
    write_table(rows, location)
    with pytest.raises(SchemaMismatchError) as exc_info:
        append_with_schema_check(
            rows.select(F.col("id").cast("int"), F.lit(1.5).alias("extra")), location
        )
    assert exc_info.value.differences == [
        SchemaDifference("id", "string", "int"),
        SchemaDifference("note", "string", None),
        SchemaDifference("extra", None, "double"),
    ]
    append_with_schema_check(rows.select("note", "id"), location)
    assert to_sorted_tuples(read_table(spark, location)) == [
        row for row in ROWS for _ in range(2)
    ]


@pytest.mark.parametrize("same_run", [True, False])
def test_rewrite_recovers_after_failed_overwrite_empties_table(
    spark, rows, location, monkeypatch, same_run
):
    def drop_first_row(df):
        return df.filter("id > '007'")

    def fail_during_overwrite(df, target_path, **options):
        failing_df = df.withColumn("id", F.raise_error("stop").cast("string"))
        return write_table(
            failing_df if target_path == location else df, target_path, **options
        )

    write_table(rows, location)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stop"):
        patch.setattr(tables, "write_table", fail_during_overwrite)
        rewrite_table(spark, location, drop_first_row)
    assert files.list_data_names(spark, location) == []

    if not same_run:
        monkeypatch.setattr(files, "_own_paths", set())
    rewrite_table(spark, location, drop_first_row)
    assert to_sorted_tuples(read_table(spark, location)) == ROWS[1:]
    staging_paths = Path(location).parent.glob("table.*")
    assert [
        to_sorted_tuples(read_table(spark, str(path))) for path in staging_paths
    ] == ([] if same_run else [ROWS[1:]])


def test_rewrite_rejects_streaming_sink_table(spark, location):
    files.make_folder(spark, f"{location}/_spark_metadata")
    with pytest.raises(ValueError, match="stream"):
        rewrite_table(spark, location, lambda df: df)


def test_only_paths_created_by_current_run_are_removed(spark, tmp_path):
    unowned_path = str(tmp_path / "foreign")
    owned_path = files.make_unique_path(str(tmp_path), "own-")
    for path in (unowned_path, owned_path):
        files.make_folder(spark, path)
    assert [
        files.remove_if_owned(spark, path) for path in (unowned_path, owned_path)
    ] == [False, True]
    assert os.listdir(tmp_path) == ["foreign"]


def test_scratch_uses_shared_dir_and_cluster_requires_checkpoint_dir(spark):
    shared_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or scratch._get_local_fallback_dir("local[2]")
    assert scratch.new_scratch_path(spark, "step").startswith(shared_dir)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._get_local_fallback_dir("yarn")


def test_scratch_scope_removes_only_tables_created_inside_it(spark, rows):
    outer_file = scratch.materialize(rows).inputFiles()[0]
    with scratch.scratch_scope(spark):
        scoped_file = scratch.materialize(rows).inputFiles()[0]
    assert [files.exists(spark, path) for path in (outer_file, scoped_file)] == [
        True,
        False,
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "500")
    contents = {
        "long + 100%.csv": [f"line {n}" * (n % 4) for n in range(400)],
        "parts/b.csv": ["x", "", "y"],
    }
    expected = [
        (name, n, text)
        for name, lines in contents.items()
        for n, text in enumerate(lines, start=1)
    ]
    lines = read_lines(spark, write_files(tmp_path, contents))
    assert to_sorted_tuples(lines, "file_name", "line_no", "line_text") == expected


def test_json_lines_preserve_new_keys_nested_fields_and_corrupt_records(
    spark, tmp_path
):
    # The truncated line is synthetic test data.
    contents = {
        "a.jsonl": ['{"id":1,"device":{"os":"x"}}', "", '{"id":2'],
        "b.jsonl": ['{"id":"n/a","ID":0,"device":"","late":true}'],
    }
    df = read_json_lines(spark, write_files(tmp_path, contents))
    assert dict(df.dtypes)["device"] == "struct<os:string>"
    field_paths = [("id",), ("ID",), ("device", "os"), ("late",), ("never",)]
    assert to_sorted_tuples(
        df.select(*(json_value(df, *path) for path in field_paths), "corrupt_line")
    ) == [
        (None, None, None, None, None, '{"id":2'),
        ("1", None, "x", None, None, None),
        ("n/a", "0", None, "true", None, None),
    ]
