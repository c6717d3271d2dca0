"""Check that corpus queries return the same rows as their DuckDB reference SQL."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.llm import duckdb_sql, queries
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import generate_rows_with_duplicates


@pytest.fixture(scope="module")
def tangled_feeds(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tangled")
    pq.write_table(
        pa.table(
            list(zip(*generate_rows_with_duplicates(1), strict=True)),
            ["doc_id", "text"],
        ),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.line_dedup, duckdb_sql.LINE_DEDUP, id="line_dedup"),
        pytest.param(
            queries.substring_dedup, duckdb_sql.SUBSTRING_DEDUP, id="substring_dedup"
        ),
        pytest.param(
            queries.jaccard_groups, duckdb_sql.JACCARD_GROUPS, id="jaccard_groups"
        ),
    ],
)
def test_matches_duckdb_on_duplicates_and_edge_cases(
    spark, tangled_feeds, query, statement
):
    assert_same_rows(query(spark, tangled_feeds), run_sql(statement, tangled_feeds))
