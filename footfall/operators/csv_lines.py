"""Parse CSV files represented as a table of ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

Only the headers are aggregated per file. Data lines are processed by the task that read them, without a shuffle,
regardless of file size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.csv_text import (
    field_value,
    has_unclosed_quote,
    is_blank,
    parse_line,
    split_raw_fields,
)
from footfall.functions.evaluation import with_column_once
from footfall.operators.lookup import join_lookup
from footfall.schemas import make_unique_name

_LINE_ORDER = ("line_no", "line_id")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank line as ``header_text`` and the number of ``data_lines`` after it.

    ``header_names`` holds the lowercased header fields, with null for empty fields.
    """
    is_non_blank = ~is_blank(F.col("line_text"))
    first_line = F.min(F.when(is_non_blank, F.struct(*_LINE_ORDER, "line_text")))
    return (
        lines.groupBy("file_name")
        .agg(first_line.alias("header"), F.count_if(is_non_blank).alias("filled_lines"))
        .select(
            "file_name",
            F.col("header.line_id").alias("header_id"),
            F.col("header.line_text").alias("header_text"),
            parse_header_names(F.col("header.line_text")).alias("header_names"),
            F.greatest(F.col("filled_lines") - 1, F.lit(0)).alias("data_lines"),
        )
    )


def parse_header_names(line: Column) -> Column:
    """Parse a header line into lowercase column names, with null for empty fields."""
    return F.coalesce(
        F.transform(split_raw_fields(line), lambda field: F.lower(field_value(field))),
        F.array(),
    )


def collect_column_names(
    headers: DataFrame, max_columns: int | None = None
) -> list[str]:
    """Return the distinct ``header_names`` ordered by earliest position. Raise if there are over ``max_columns``."""
    name_positions = (
        headers.select(F.posexplode("header_names")).dropna().groupBy("col").min("pos")
    )
    rows = (
        name_positions.collect()
        if max_columns is None
        else name_positions.take(max_columns + 1)
    )
    if max_columns is not None and len(rows) > max_columns:
        raise ValueError(
            f"the files' first lines name more than {max_columns} columns; are they headers?"
        )
    return [name for name, _ in sorted(rows, key=lambda row: row[::-1])]


def validate_lines(lines: DataFrame, expected_field_count: int) -> DataFrame:
    """Return each data line with its ``field_count`` and the ``reason`` it is malformed, or null if it is valid."""
    field_count = F.size("fields")
    reason = (
        F.when(F.col("line_text") == F.col("header_text"), "repeated_header")
        .when(has_unclosed_quote(F.col("fields")), "open_quote")
        .when(field_count < expected_field_count, "too_few_fields")
        .when(field_count > expected_field_count, "too_many_fields")
    )
    headers = extract_file_headers(lines).select(
        "file_name", "header_id", "header_text"
    )
    split_lines = with_column_once(
        _get_data_lines(lines, headers), "fields", split_raw_fields(F.col("line_text"))
    )
    return split_lines.withColumns({"field_count": field_count, "reason": reason}).drop(
        "fields"
    )


def parse_rows_by_header(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse the data lines of the files in ``headers`` into ``file_name`` and ``columns``, using each file's header.

    Columns missing from a file are null. If a header has duplicate names, the first occurrence is used.
    """
    positions = F.array(
        *(
            F.array_position("header_names", name.lower()).cast("int") - 1
            for name in columns
        )
    )
    header_positions = headers.select(
        "file_name", "header_id", positions.cast("array<int>").alias("places")
    )
    max_position = header_positions.agg(F.max(F.array_max("places"))).first()[0] or 0
    field_names = [f"field{position}" for position in range(max(max_position, 0) + 1)]
    return (
        _get_data_lines(lines, header_positions)
        .withColumn("row", parse_line(F.col("line_text"), field_names))
        .select("file_name", "places", F.array("row.*").alias("fields"))
        .select(
            "file_name",
            *(F.get("fields", F.col("places")[index]) for index in range(len(columns))),
        )
        .toDF(
            "file_name",
            *(
                make_unique_name(name, columns) if name == "file_name" else name
                for name in columns
            ),
        )
    )


def _get_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    non_blank_lines = lines.filter(~is_blank(F.col("line_text")))
    return join_lookup(non_blank_lines, headers, ["file_name"]).filter(
        F.col("line_id") != F.col("header_id")
    )
