"""Read CSV exports from the raw directory.

An export is either a top-level file or, for very large exports, a subdirectory of part files that each start
with a header. In both cases Spark splits large files across tasks.

Spark cannot read a file whose name starts with ``_`` or ``.`` or contains a colon. Deliver such an export under its
``stored_name``; it is reported under its original name.
"""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.csv_text import (
    is_blank,
    is_unprintable,
    parse_line,
    strip_carriage_return,
)
from footfall.operators.csv_lines import (
    parse_header_names,
    collect_column_names,
    parse_rows_by_header,
)
from footfall.operators.lookup import join_lookup
from footfall.schemas import EXPORT_COLUMNS, quoted, build_uniform_schema
from footfall.sources import files
from footfall.sources.scratch import materialize
from footfall.sources.tables import resolve_read_path

log = logging.getLogger(__name__)

# Treat only LF as a line terminator.
TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# With a delimiter that cannot occur in a line, Spark's CSV reader returns whole lines while still skipping
# unprintable lines and each file's first printable line.
LINE_SCHEMA = build_uniform_schema(["value"])
DATA_LINE_READ_OPTIONS = {
    **TEXT_READ_OPTIONS,
    "header": "true",
    "sep": "\n\n",
    "quote": "\n",
}

_UNSAFE_NAME_CHAR_PATTERN = r"^[_.]|[%:/]"
_LITERAL_PERCENT_PATTERN = "%(?!25|2E|2F|3A|5F)"


def read_exports(
    spark: SparkSession,
    raw_dir: str,
    file_name: str = "",
    columns: Sequence[str] | None = EXPORT_COLUMNS,
    by_header: bool = False,
) -> DataFrame:
    """Parse each non-blank line after a file's header into a row of strings. Missing and empty fields are null.

    Fields map to ``columns`` by position or, with ``by_header``, by their file's header names (case-insensitive).
    Extra fields are dropped. If ``columns`` is None, the union of all header names is used. Headers that do not
    match ``columns`` are logged.
    """
    if not file_name:
        warn_about_hidden_files(spark, raw_dir)
    return scan_exports(
        spark, [resolve_read_path(spark, raw_dir, file_name)], columns, by_header
    ).select("fields.*")


def scan_exports(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str] | None,
    by_header: bool,
) -> DataFrame:
    """Parse ``paths`` like ``read_exports``, returning each row as a ``fields`` struct with its ``file_uri``."""
    skipped_lines = _find_skipped_lines(spark, paths)
    headers = skipped_lines.filter("is_header").select(
        "file_name", parse_header_names(F.col("line_text")).alias("header_names")
    )
    repeats = F.array_repeat(
        F.lit(True), (F.col("copies") - F.col("is_header").cast("int")).cast("int")
    )
    lines = (
        spark.read.load(list(paths), "csv", LINE_SCHEMA, **DATA_LINE_READ_OPTIONS)
        .select("_metadata.file_path", strip_carriage_return(F.col("value")))
        .union(
            skipped_lines.select("file_name", "line_text", F.explode(repeats)).drop(
                "col"
            )
        )
        .toDF("file_name", "line_text")
    )
    if columns is None:
        columns, by_header = collect_column_names(headers) or EXPORT_COLUMNS, True
    else:
        _log_header_mismatches(headers, columns)
    if not by_header:
        return lines.select("file_name", parse_line(F.col("line_text"), columns)).toDF(
            "file_uri", "fields"
        )
    parsed = parse_rows_by_header(
        lines.withColumn("line_id", F.lit(1)),
        headers.withColumn("header_id", F.lit(0)),
        columns,
    )
    fields = (
        F.col(quoted(parsed_name)).alias(name)
        for parsed_name, name in zip(parsed.columns[1:], columns, strict=True)
    )
    return parsed.select("file_name", F.struct(*fields)).toDF("file_uri", "fields")


def list_exports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List each non-empty export's ``stored_name`` with a ``fingerprint`` of its file paths, sizes and mtimes."""
    file_listing = spark.read.load(raw_dir, "binaryFile", recursiveFileLookup="true")
    part_path = relative_path(spark, raw_dir, F.col("_metadata.file_path"))
    fingerprint = F.bit_xor(F.xxhash64(part_path, "length", "modificationTime")).alias(
        "fingerprint"
    )
    return file_listing.groupBy(
        F.substring_index(part_path, "/", 1).alias("stored_name")
    ).agg(fingerprint)


def stored_name(export: str) -> str:
    """Percent-encode unsafe characters in an export name so that Spark can read the file."""
    return re.sub(
        _UNSAFE_NAME_CHAR_PATTERN, lambda match: f"%{ord(match[0]):02X}", export
    )


def decode_stored_name(encoded_name: Column) -> Column:
    """Decode a name produced by ``stored_name`` back to the original export name."""
    return _percent_decode(
        F.regexp_replace(encoded_name, _LITERAL_PERCENT_PATTERN, "%25")
    )


def warn_about_hidden_files(spark: SparkSession, raw_dir: str) -> list[str]:
    """Log and return the names of hidden files in ``raw_dir``, which Spark's readers skip."""
    hidden_names = files.list_hidden_names(spark, raw_dir)
    for name in hidden_names:
        log.warning(
            "%s in %s is not read; rename it to %s if it is an export",
            name,
            raw_dir,
            stored_name(name),
        )
    return hidden_names


def relative_path(spark: SparkSession, raw_dir: str, uri: Column) -> Column:
    """Return the percent-decoded path of ``uri`` relative to ``raw_dir``."""
    return _percent_decode(
        F.regexp_replace(
            uri,
            rf"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{files.get_path_depth(spark, raw_dir)}}}/",
            "",
        )
    )


def export_name(spark: SparkSession, raw_dir: str, uri: Column) -> Column:
    """Return the name of the export in ``raw_dir`` that the file at ``uri`` belongs to."""
    return decode_stored_name(
        F.substring_index(relative_path(spark, raw_dir, uri), "/", 1)
    )


def scan_text(spark: SparkSession, *paths: str) -> DataFrame:
    """Read all lines from ``paths``. Within a ``file_uri``, ``(block_start, line_id)`` gives the line order."""
    return spark.read.load(list(paths), "text", **TEXT_READ_OPTIONS).select(
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_id"),
        strip_carriage_return(F.col("value")).alias("line_text"),
    )


def read_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read ``raw_dir`` into rows of ``line_id``, ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Each task numbers the lines in its own file block, and offsets come from a cumulative sum of the block line
    counts, so no task has to process a whole file.
    """
    lines = materialize(scan_text(spark, raw_dir))
    block_key = ["file_uri", "block_start"]
    preceding_blocks = (
        Window.partitionBy("file_uri")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        lines.groupBy(*block_key)
        .agg(F.count("*").alias("lines"), F.min("line_id").alias("first_id"))
        .select(
            *block_key,
            decode_stored_name(relative_path(spark, raw_dir, F.col("file_uri"))).alias(
                "file_name"
            ),
            (
                F.coalesce(F.sum("lines").over(preceding_blocks), F.lit(0))
                + 1
                - F.col("first_id")
            ).alias("shift"),
        )
    )
    return join_lookup(lines, block_offsets, block_key).select(
        "line_id",
        "file_name",
        (F.col("line_id") + F.col("shift")).alias("line_no"),
        "line_text",
    )


def _find_skipped_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the non-blank lines skipped when reading with ``DATA_LINE_READ_OPTIONS``.

    ``copies`` is the occurrence count, and ``is_header`` flags the first such line in each file. Only a file's first
    printable line and its control-character lines are skipped, so the result is small.
    """
    unprintable_line = F.when(is_unprintable(F.col("line_text")), F.col("line_text"))
    # Including collect_set makes Spark use hash-based instead of sort-based aggregation.
    occurrences = F.when(F.size(F.collect_set("control")) > 0, F.count("*")).otherwise(
        1
    )
    return materialize(
        scan_text(spark, *paths)
        .filter(~is_blank(F.col("line_text")))
        .withColumn("control", unprintable_line)
        .groupBy(F.col("file_uri").alias("file_name"), "control")
        .agg(
            F.min(F.struct("block_start", "line_id", "line_text")).alias("first"),
            occurrences.alias("copies"),
        )
        .withColumn(
            "is_header",
            F.row_number().over(Window.partitionBy("file_name").orderBy("first")) == 1,
        )
        .select("file_name", "first.line_text", "copies", "is_header")
    )


def _log_header_mismatches(headers: DataFrame, columns: Sequence[str]) -> None:
    expected = [column.lower() for column in columns]
    for uri, names in headers.filter(
        F.col("header_names") != F.lit(expected)
    ).toLocalIterator():
        missing = [name for name in expected if name not in names]
        extra = [n for n in names if n not in expected]
        difference = (
            f"lacks {missing} and adds {extra}"
            if missing or extra
            else f"has the order {names}"
        )
        log.warning("the header of %s %s", uri, difference)


def _percent_decode(text: Column) -> Column:
    return F.when(
        text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)
