"""Results and row counts stay correct when tasks fail midway and are retried, as happens on executor loss."""

import pytest
from pyspark import TaskContext

from footfall.feeds import FeedReader
from footfall.operators.validation import validate
from footfall.plans.erasure import exclude_visitors
from footfall.plans.silver import write_silver
from footfall.reports.duckdb_sql import SESSION_RUNNING_TOTALS
from footfall.reports.journeys import running_totals
from footfall.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def feeds(spark, awkward_feeds):
    return FeedReader(spark, awkward_feeds)


@pytest.fixture
def unreliable_sessions(feeds):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    sessions_df = feeds.sessions()
    return sessions_df.repartition(2).mapInArrow(fail_first_attempt, sessions_df.schema)


def test_write_counts_and_stores_each_row_exactly_once(
    spark, feeds, unreliable_sessions, tmp_path
):
    audit = write_silver(validate(unreliable_sessions), str(tmp_path))
    assert (
        audit.rows
        == read_table(spark, str(tmp_path)).count()
        == feeds.sessions().count()
    )


def test_running_totals_over_split_histories_are_correct_after_retry(
    feeds, unreliable_sessions
):
    assert_same_rows(
        running_totals(validate(unreliable_sessions)),
        run_sql(SESSION_RUNNING_TOTALS, feeds.folder),
    )


def test_salted_rows_are_neither_lost_nor_duplicated(feeds, unreliable_sessions):
    requests_df = feeds.read("erasure_requests")
    assert_same_rows(
        exclude_visitors(unreliable_sessions, requests_df),
        exclude_visitors(feeds.sessions(), requests_df),
    )
