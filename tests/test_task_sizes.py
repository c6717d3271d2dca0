"""The amount of data each task sorts or aggregates stays bounded as the input grows."""

import re
from datetime import date

import pytest

from footfall.feeds import FeedReader
from footfall.models import visitors
from footfall.operators import marts, skew
from footfall.plans import maintenance, queries, running
from footfall.plans.silver import SILVER_PARTITIONS
from footfall.sources.keyed import read_stored
from footfall.sources.versions import VersionedTable
from tests.comparison import assert_same_rows
from tests.samples import make_session, make_silver_df


def test_small_files_are_compacted_without_shuffle_or_sort(
    spark, tmp_path, written_plans
):
    silver_table = VersionedTable(spark, str(tmp_path), SILVER_PARTITIONS)
    for _ in range(3):
        fragmented_version = silver_table.append(
            make_silver_df(spark, [make_session(), make_session(visitid="0")])
        )
    compacted_version = maintenance.compact_silver(silver_table)
    assert not re.search("Exchange|Sort", written_plans[-1])
    assert [
        stats.files
        for stats in maintenance.get_file_stats_by_label(
            silver_table, compacted_version
        ).values()
    ] == [1, 1]
    assert_same_rows(
        silver_table.read(compacted_version), silver_table.read(fragmented_version)
    )


def task_counts(plans, first_partition_key):
    return {
        int(count)
        for count in re.findall(
            rf"hashpartitioning\({first_partition_key}#[^)]*, (\d+)\)", "".join(plans)
        )
    }


@pytest.mark.parametrize(
    "predict",
    [
        visitors.predict_returns,
        visitors.predict_revenue,
    ],
)
def test_visitor_histories_are_built_in_bounded_tasks(
    spark, monkeypatch, written_plans, predict
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    silver_df = make_silver_df(
        spark, [make_session(fullvisitorid=f"visitor-{i % 30}") for i in range(90)]
    )
    assert predict(silver_df, date(2024, 4, 1)).count() == 30
    assert task_counts(written_plans, "record_id") == {9}


def test_session_dedup_sorts_only_in_bounded_tasks(
    spark, awkward_feeds, monkeypatch, capsys
):
    monkeypatch.setattr(
        skew,
        "ROWS_PER_TASK",
        FeedReader(spark, awkward_feeds).sessions().count() // 9 + 1,
    )
    queries.session_dedup(spark, awkward_feeds).explain()
    plan = capsys.readouterr().out
    assert task_counts([plan], "fullvisitorid") == {9}
    assert "Sort" not in plan[plan.index("Exchange") :]


@pytest.mark.parametrize(
    "job",
    [
        queries.corrections_merge,
        queries.corrections_to_gold,
    ],
)
def test_initial_visit_load_is_written_in_bounded_tasks(
    spark, awkward_feeds, monkeypatch, written_plans, job
):
    monkeypatch.setattr(
        skew,
        "ROWS_PER_TASK",
        FeedReader(spark, awkward_feeds).sessions().count() // 9 + 1,
    )
    job(spark, awkward_feeds)
    assert task_counts(written_plans[:1], "fullvisitorid") == {9}


@pytest.mark.parametrize(
    ("restate", "mart", "tasks"),
    [
        (running.restate_days, marts.daily_kpis, 18),
        (running.restate_visitors, marts.visitor_summary, 9),
    ],
)
def test_daily_state_tables_are_written_in_bounded_tasks(
    spark, tmp_path, monkeypatch, written_plans, restate, mart, tasks
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    silver_df = make_silver_df(
        spark, [make_session(fullvisitorid=f"visitor-{i % 30}") for i in range(90)]
    )
    restate(running.with_sign(marts.session_facts(silver_df), 1), str(tmp_path), 1)
    assert task_counts(written_plans[:1], "shelf") == {tasks}
    assert_same_rows(read_stored(spark, str(tmp_path)), mart(silver_df))
