"""Streaming file sources for landing directories that receive complete files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from footfall.functions.csv_text import (
    is_blank,
    is_unprintable,
    parse_line,
    strip_carriage_return,
)
from footfall.schemas import EXPORT_COLUMNS, SESSION_SCHEMA
from footfall.sources.exports import (
    DATA_LINE_READ_OPTIONS,
    LINE_SCHEMA,
    TEXT_READ_OPTIONS,
    export_name,
    warn_about_hidden_files,
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def stream_exports(
    spark: SparkSession, raw_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the CSV exports in ``raw_dir`` as ``file_name`` plus the nine string columns, mapped by position.

    A file's header is its first line with a printable character.
    """
    warn_about_hidden_files(spark, raw_dir)
    line = F.col("value")
    file_name = export_name(spark, raw_dir, F.col("_metadata.file_path")).alias(
        "file_name"
    )
    printable_lines = (
        _build_stream_reader(spark, LINE_SCHEMA, files_per_batch)
        .load(raw_dir, "csv", **DATA_LINE_READ_OPTIONS)
        .select(file_name, line)
    )
    all_lines = (
        _build_stream_reader(spark, LINE_SCHEMA, files_per_batch)
        .load(raw_dir, "text", **TEXT_READ_OPTIONS)
        .select(file_name, line)
    )
    data_lines = printable_lines.union(
        all_lines.filter(is_unprintable(line) & ~is_blank(line))
    )
    fields = parse_line(strip_carriage_return(line), EXPORT_COLUMNS)
    return data_lines.withColumn("fields", fields).select("file_name", "fields.*")


def stream_paths(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each new file in ``input_dir``, for jobs that read a batch's files themselves."""
    warn_about_hidden_files(spark, input_dir)
    return (
        _build_stream_reader(spark, _FILE_SCHEMA, files_per_batch)
        .load(input_dir, "binaryFile")
        .select("path")
    )


def stream_feed(
    spark: SparkSession,
    input_dir: str,
    schema: StructType = SESSION_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files in ``input_dir``."""
    return _build_stream_reader(spark, schema, files_per_batch).parquet(input_dir)


def _build_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    # Raise maxFileAge: by default Spark ignores files modified over a week before the newest file it has seen.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
