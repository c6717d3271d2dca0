"""Ingest raw exports into the bronze layer as Parquet, leaving values unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.csv_text import parse_line
from footfall.operators.csv_lines import (
    extract_file_headers,
    validate_lines,
    collect_column_names,
    parse_rows_by_header,
)
from footfall.plans.lake import JobReport, run_concurrently
from footfall.schemas import EXPORT_COLUMNS
from footfall.sources.exports import read_exports
from footfall.sources.json_lines import read_json_lines
from footfall.sources.scratch import materialize
from footfall.sources.tables import TableAudit, read_table, log_read_audit, write_table


def ingest(
    spark: SparkSession,
    raw_path: str,
    bronze: str,
    *,
    file_name: str = "",
    file_format: str = "csv",
    columns: Sequence[str] | None = EXPORT_COLUMNS,
    by_header: bool = False,
    mode: str = "overwrite",
) -> JobReport:
    """Load the ``raw_path`` directory, or only ``file_name`` in it, into bronze with no trimming, casting or filtering.

    ``columns`` and ``by_header`` control CSV column naming, as in ``read_exports``. JSON Lines, Parquet and ORC
    supply their own columns. A missing file or unsupported format raises before anything is written.
    """
    if file_format == "csv":
        rows = read_exports(spark, raw_path, file_name, columns, by_header)
    elif file_format == "json":
        rows = read_json_lines(spark, raw_path, file_name)
    else:
        rows = read_table(spark, raw_path, file_format, file_name=file_name)
    write_audit = write_table(rows, bronze, mode=mode)
    return JobReport(
        log_read_audit(raw_path, write_audit.rows, len(rows.columns)), (write_audit,)
    )


def ingest_with_quarantine(
    lines: DataFrame,
    bronze: str,
    quarantine_path: str,
    columns: Sequence[str] = EXPORT_COLUMNS,
) -> list[TableAudit]:
    """Load well-formed lines into bronze and quarantine malformed ones with their position and rejection reason.

    A line is malformed if it repeats its file's header, has an unclosed quote or has the wrong number of fields.
    Invalid values in a well-formed line are handled by downstream validation.
    """
    validated = validate_lines(lines, len(columns))
    is_malformed = F.col("reason").isNotNull()
    parsed = (
        validated.filter(~is_malformed)
        .select(parse_line(F.col("line_text"), columns).alias("row"))
        .select("row.*")
    )
    quarantined = validated.filter(is_malformed).select(
        "file_name", "line_no", "line_text", "field_count", "reason"
    )
    return run_concurrently(
        lines.sparkSession,
        [
            lambda: write_table(parsed, bronze),
            lambda: write_table(quarantined, quarantine_path),
        ],
    )


def ingest_with_schema_enforcement(
    lines: DataFrame, bronze: str, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Load only the files whose header matches ``columns`` exactly, ignoring order and case.

    Bronze also records each row's ``file_name``. Returns a per-file report with ``accepted``,
    ``missing_columns``, ``unexpected_columns`` and the input row count as ``rows_offered``.
    """
    expected = F.lit(list(columns))
    actual = F.array_compact("header_names")
    missing = F.array_except(expected, actual)
    unexpected = F.array_except(actual, expected)
    headers = materialize(extract_file_headers(lines)).withColumn(
        "accepted", F.size(F.concat(missing, unexpected)) == 0
    )
    write_table(
        parse_rows_by_header(lines, headers.filter("accepted"), columns), bronze
    )
    return headers.select(
        "file_name",
        "accepted",
        F.array_join(F.sort_array(missing), ",").alias("missing_columns"),
        F.array_join(F.sort_array(unexpected), ",").alias("unexpected_columns"),
        F.col("data_lines").alias("rows_offered"),
    )


def ingest_with_schema_evolution(
    lines: DataFrame, bronze: str, max_columns: int | None = None
) -> TableAudit:
    """Load files with different headers into one table with ``file_name`` and the union of their columns.

    A headerless file would add a column for each value in its first line. Set ``max_columns`` to reject such loads.
    """
    headers = materialize(extract_file_headers(lines))
    return write_table(
        parse_rows_by_header(
            lines, headers, sorted(collect_column_names(headers, max_columns))
        ),
        bronze,
    )
