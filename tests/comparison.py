"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run ``statement`` in an in-process DuckDB with each feed in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for feed in Path(data_dir).glob("*.parquet"):
            source = feed / "*.parquet" if feed.is_dir() else feed
            connection.execute(
                f"CREATE VIEW {feed.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sort_rows_ignoring_floats(actual),
        _sort_rows_ignoring_floats(expected),
        strict=True,
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=_nulls_first_key)


def _normalize_type(data_type: pa.DataType) -> str:
    return "nested" if pa.types.is_nested(data_type) else str(data_type)


def _sort_rows_ignoring_floats(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
