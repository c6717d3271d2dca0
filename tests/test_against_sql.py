"""Check that every query with a DuckDB reference statement returns the same rows as that statement."""

import pytest

from footfall.audits import duckdb_sql as audit_sql
from footfall.audits import queries as audits
from footfall.plans import duckdb_sql as plan_sql
from footfall.plans import queries as plans
from footfall.reports import duckdb_sql as report_sql
from footfall.reports import queries as reports
from tests.comparison import assert_same_rows, run_sql

SQL_REFERENCE_CASES = [
    pytest.param(getattr(queries, name.lower()), statement, id=name.lower())
    for queries, statements in (
        (plans, plan_sql),
        (audits, audit_sql),
        (reports, report_sql),
    )
    for name, statement in vars(statements).items()
    if name.isupper() and callable(getattr(queries, name.lower(), None))
]

pytestmark = pytest.mark.parametrize(("query", "statement"), SQL_REFERENCE_CASES)


def test_matches_duckdb_on_small_feeds(spark, small_feeds, query, statement):
    assert_same_rows(query(spark, small_feeds), run_sql(statement, small_feeds))


@pytest.mark.usefixtures("as_if_large", "unusual_session")
def test_matches_duckdb_on_edge_cases_using_large_scale_paths(
    spark, awkward_feeds, query, statement
):
    assert_same_rows(query(spark, awkward_feeds), run_sql(statement, awkward_feeds))


def test_matches_duckdb_on_empty_feeds(spark, empty_feeds, query, statement):
    assert_same_rows(query(spark, empty_feeds), run_sql(statement, empty_feeds))
