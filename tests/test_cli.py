"""CLI tests, run in the shared test SparkSession."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from footfall.cli import main
from footfall.feeds import FeedReader
from footfall.plans.duckdb_sql import CORRECTIONS_MERGE
from footfall.plans.gold import read_release
from footfall.plans.incremental import get_kpi_table
from footfall.reports.duckdb_sql import IDENTITY_STITCHING, PERIOD_KPIS, VISITOR_RFM
from footfall.sources.keyed import read_stored
from footfall.sources.tables import read_table, write_table
from footfall.sources.versions import VersionedTable
from tests.comparison import assert_same_rows, to_sorted_tuples, run_sql
from tests.samples import HEADER, csv_line, purchase, make_session, table, write_files


@pytest.fixture
def run(spark, tmp_path):
    """Write sample inputs and return a CLI runner that expands ``@name`` to a file URI under ``tmp_path``."""
    rows = [
        make_session(totals=purchase(40)),
        make_session(fullvisitorid="visitor-2", visitstarttime="2024-01-02"),
    ]
    write_files(tmp_path / "raw", {"visits.csv": [HEADER, *map(csv_line, rows)]})
    write_table(table(spark, rows), str(tmp_path / "load"))
    return lambda command, *extra_args: main(
        [arg.replace("@", f"file://{tmp_path}/") for arg in command.split()]
        + list(extra_args)
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, *columns: to_sorted_tuples(
        read_table(spark, str(tmp_path / name)), *columns
    )


def test_each_layer_runs_independently_and_logs_input_counts(run, stored, caplog):
    run("bronze @raw @bronze")
    run(
        "silver @bronze @silver --lenient --rule first WARN",
        "fullvisitorid <> 'visitor-1'",
    )
    run("gold @silver @gold")
    assert stored("gold/daily_kpis", "date") == [(date(2024, 1, 2),)]
    assert (
        "read 2 rows and 9 columns" in caplog.text
        and "read 2 rows and 20 columns" in caplog.text
    )


def test_time_format_options_override_default(run, stored):
    run("silver @load @silver --time-format epoch --time-format yyyy-MM-dd")
    assert stored("silver", "fullvisitorid", "row_quality") == [
        ("visitor-1", "FAIL"),
        ("visitor-2", "CLEAN"),
    ]


def test_missing_input_raises_analysis_exception(run):
    with pytest.raises(AnalysisException):
        run("silver @nowhere @silver")


def test_refresh_backfill_erase_and_release(spark, run, stored, tmp_path):
    run("refresh @raw @bronze @silver @gold --names-from-header")
    run(
        "backfill @bronze @gold/daily_kpis --first 2024-01-02 --last 2024-01-02 --lenient"
    )
    assert stored("gold/daily_kpis", "backfilled", "revenue") == [
        (False, 40),
        (True, None),
    ]
    run("gold @silver @releases --release 3")
    assert read_release(spark, str(tmp_path / "releases"))[0] == 3
    run("erase @bronze @silver @gold @load")
    assert stored("gold/session_facts") == []


def test_check_detects_stale_gold_tables(run):
    run("refresh @raw @bronze @silver @gold")
    run("check @bronze @silver @gold")
    run("silver @bronze @silver --rule nothing FAIL false")
    with pytest.raises(SystemExit, match="daily_kpis: revenue is 40, not None"):
        run("check @bronze @silver @gold")


def test_validated_loads_and_exports(run, stored):
    run("gate @load @silver @held @verdicts --lenient")
    run("export csv @silver @export")
    for command in (
        "well-formed @export @bronze @damaged",
        "matching @export @bronze @verdicts",
        "widening @raw @bronze",
    ):
        run(f"bronze-{command}")
        assert stored("bronze", "fullvisitorid") == [("visitor-1",), ("visitor-2",)]
    run("audit-files @raw @audit")
    assert stored("audit") == [("visits.csv", 2, 9, 1, 0, 1)]


def test_incremental_loads_and_chained_streams(spark, run, stored, tmp_path):
    run("add-load @load @versions @kpis @summary --id 1")
    assert to_sorted_tuples(
        get_kpi_table(spark, str(tmp_path / "kpis")).read(), "revenue"
    ) == [(40,)]
    run("stream bronze @raw @bronze @first")
    run("stream silver @bronze @silver @second")
    assert stored("silver", "row_quality") == [("CLEAN",), ("FAIL",)]


def test_versioned_silver_is_compacted_restored_and_published(
    spark, run, stored, tmp_path
):
    for load_id in (1, 2):
        run(f"add-load @load @silver @kpis @summary --id {load_id}")
    run("compact @silver")
    run("gold @silver @gold")
    run("snapshot @gold/daily_kpis @kept --id 7")
    run("restore @silver --id 1")
    run("expire @silver --keep 1")
    run("gold @silver @gold")
    assert stored("gold/daily_kpis", "revenue") == [(40,)]
    assert to_sorted_tuples(
        VersionedTable(spark, str(tmp_path / "kept")).read(7), "revenue"
    ) == [(80,)]


def test_gold_reports_and_exports_support_time_travel(spark, run, stored, tmp_path):
    for load_id, option in ((10, ""), (20, "--lenient")):
        run(f"silver @load @plain {option}")
        run(f"snapshot @plain @silver --id {load_id}")
    run("gold @silver @gold --as-of 15")
    run("report device_performance @silver @report --as-of 15")
    run("export by-day @silver @export --as-of 15")
    assert stored("gold/visitor_summary", "fullvisitorid") == [("visitor-1",)]
    assert stored("report", "total_users") == [(1,)]
    assert stored("export", "row_quality") == [("CLEAN",), ("FAIL",)]
    with pytest.raises(LookupError):
        run("gold @silver @refused --as-of 5")
    assert not (tmp_path / "refused").exists()
    assert [
        version.number
        for version in VersionedTable(spark, str(tmp_path / "silver")).versions()
    ] == [10, 20]


def test_incremental_refresh_passes_check_and_versions_are_clustered_and_erased(
    spark, run, tmp_path
):
    run("refresh-changes @raw @bronze @silver @gold --by-header")
    run("check @bronze @silver @gold")
    run("star @load @star --id 1")
    run("cluster @star/visitor --by fullvisitorid visitor_key --files 4")
    run("erase-versions @star/visitor @load")
    assert read_stored(spark, str(tmp_path / "star/visitor"), as_of=1).count() == 0


def test_corrections_and_identity_stitching_match_duckdb(
    spark, run, small_feeds, tmp_path
):
    feed_path = FeedReader(spark, small_feeds).location
    run(
        f"correct {feed_path('raw_sessions')} {feed_path('session_corrections')} @visits @rejects"
    )
    expected = run_sql(CORRECTIONS_MERGE, small_feeds)
    assert_same_rows(
        read_stored(spark, str(tmp_path / "visits")).select(*expected.column_names),
        expected,
    )
    run(f"persons {feed_path('visitor_logins')} @persons")
    assert_same_rows(
        read_table(spark, str(tmp_path / "persons")),
        run_sql(IDENTITY_STITCHING, small_feeds),
    )


def test_reports_run_on_stored_silver(spark, run, small_feeds, tmp_path):
    run(f"silver {FeedReader(spark, small_feeds).location('raw_sessions')} @silver")
    for name, statement in {
        "period_kpis": PERIOD_KPIS,
        "visitor_rfm": VISITOR_RFM,
    }.items():
        run(f"report {name} @silver @report --date 2024-04-30")
        assert_same_rows(
            read_table(spark, str(tmp_path / "report")), run_sql(statement, small_feeds)
        )


def test_stream_allows_concurrent_writer_per_quality_label_until_termination(
    spark, run, monkeypatch
):
    writer_limits = []
    original_await_termination = StreamingQuery.awaitTermination

    def await_and_record_limit(query):
        original_await_termination(query)
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )

    monkeypatch.setattr(StreamingQuery, "awaitTermination", await_and_record_limit)
    run("stream silver @load @silver @checkpoint")
    assert min(writer_limits) > 3
