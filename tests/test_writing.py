"""Tests that tables with few partitions are written without a sort and that the session config is restored."""

import pyarrow.parquet as pq
import pytest

from footfall.plans import queries, snapshots
from footfall.sources.tables import read_table, write_table
from footfall.sources.versions import VersionedTable
from footfall.sources.writing import MAX_WRITERS_SETTING, unsorted_writes
from tests.comparison import assert_same_rows
from tests.samples import make_session, make_silver_df


def read_compression_codecs(table_dir):
    return {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in table_dir.rglob("*.parquet")
    }


@pytest.mark.parametrize("folders", [3, 20])
def test_task_writes_one_file_per_partition(spark, tmp_path, folders, open_file_limits):
    df = spark.range(100, numPartitions=1).selectExpr(
        "id", f"int(id % {folders}) AS folder"
    )
    table = VersionedTable(spark, str(tmp_path), ["folder"])
    table.write(df)
    assert min(open_file_limits) > 3
    assert len(list(tmp_path.rglob("*.parquet"))) == folders
    assert_same_rows(table.read(), df)
    assert spark.conf.get(MAX_WRITERS_SETTING, None) is None


def test_max_writers_is_unset_after_last_overlapping_write_exits(spark):
    first_context = unsorted_writes(spark)
    first_context.__enter__()
    with pytest.raises(ZeroDivisionError), unsorted_writes(spark):
        first_context.__exit__(None, None, None)
        assert int(spark.conf.get(MAX_WRITERS_SETTING)) > 3
        raise ZeroDivisionError
    assert spark.conf.get(MAX_WRITERS_SETTING, None) is None


def test_existing_max_writers_setting_is_preserved(spark, settings):
    settings(MAX_WRITERS_SETTING, "0")
    with unsorted_writes(spark):
        assert spark.conf.get(MAX_WRITERS_SETTING) == "0"
    assert spark.conf.get(MAX_WRITERS_SETTING, None) == "0"


def test_parquet_compression_defaults_to_zstd_unless_overridden(
    spark, tmp_path, settings
):
    df = spark.range(10, numPartitions=1)
    write_table(df, str(tmp_path / "plain"))
    VersionedTable(spark, str(tmp_path / "versioned")).write(df)
    write_table(df, str(tmp_path / "option"), compression="gzip")
    settings("spark.sql.parquet.compression.codec", "snappy")
    write_table(df, str(tmp_path / "session"))
    codecs_by_table = {
        table_dir.name: read_compression_codecs(table_dir)
        for table_dir in tmp_path.iterdir()
    }
    assert codecs_by_table == {
        "plain": {"ZSTD"},
        "versioned": {"ZSTD"},
        "option": {"GZIP"},
        "session": {"SNAPPY"},
    }
    assert_same_rows(read_table(spark, str(tmp_path / "plain")), df)


@pytest.mark.parametrize(
    "job",
    [
        queries.silver_refine,
        queries.visitor_erasure,
        queries.time_travel_publish,
        queries.snapshot_as_of,
        queries.load_quality_gate,
        queries.silver_refine_strict,
        queries.silver_refine_lenient,
    ],
)
def test_silver_writes_skip_sort_by_label(spark, awkward_feeds, open_file_limits, job):
    job(spark, awkward_feeds)
    assert min(open_file_limits) > 3
    assert spark.conf.get(MAX_WRITERS_SETTING, None) is None


def test_snapshot_export_is_gzipped_and_matches_uncompressed_export(spark, tmp_path):
    def export_snapshot(output_dir, **options):
        df = snapshots.publish_as_of(
            spark, silver.location, str(output_dir), None, **options
        )["clean_csv_export"]
        return df, sum(
            file.stat().st_size for file in output_dir.glob("clean_csv_export/part-*")
        )

    silver = VersionedTable(spark, str(tmp_path / "silver"))
    silver.write(
        make_silver_df(
            spark, [make_session(fullvisitorid=f' "visité", {i}') for i in range(200)]
        )
    )
    (gzipped_df, gzipped_bytes), (plain_df, plain_bytes) = export_snapshot(
        tmp_path / "default"
    ), export_snapshot(tmp_path / "plain", gzipped=False)
    assert gzipped_bytes < plain_bytes / 4
    assert gzipped_df.count() == 200
    assert_same_rows(gzipped_df, plain_df)
