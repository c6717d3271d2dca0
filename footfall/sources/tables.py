"""Read and write unversioned tables stored as folders of files."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.functions.csv_text import CSV_DIALECT
from footfall.sources import files
from footfall.sources.writing import save

log = logging.getLogger(__name__)

READ_FORMATS = ("csv", "parquet", "orc", "json")
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")
STAGING_SUFFIX = ".rewrite"

# The reader and writer share these options so that CSV tables round-trip.
_CSV_OPTIONS = {"header": "true", **CSV_DIALECT}
_WRITE_DEFAULTS = {"csv": _CSV_OPTIONS, "json": {"ignoreNullFields": "false"}}
_SUCCESS_MARKER = "_SUCCESS"
_STREAM_LOG = "_spark_metadata"


@dataclass(frozen=True)
class TableAudit:
    """Row and column counts for a job's read from, or write to, one location."""

    location: str
    rows: int
    columns: int


def resolve_read_path(spark: SparkSession, folder: str, file_name: str = "") -> str:
    """Return the path to ``file_name`` in ``folder`` with the name glob-escaped, or ``folder`` if the name is empty."""
    if not file_name:
        return folder
    if not files.exists(spark, files.join(folder, file_name)):
        raise FileNotFoundError(f"{folder} has no file named {file_name!r}")
    return files.join(folder, files.escape_glob(file_name))


def read_table(
    spark: SparkSession,
    location: str,
    file_format: str = "parquet",
    *,
    file_name: str = "",
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read a folder, or a single named file in it.

    CSV columns are read as strings and named from the header, or mapped by position if ``schema`` is given.
    ``options`` are passed to Spark's reader and override the defaults.
    """
    if file_format not in READ_FORMATS:
        raise ValueError(
            f"cannot read {file_format!r}; choose one of {', '.join(READ_FORMATS)}"
        )
    defaults = _CSV_OPTIONS if file_format == "csv" else {}
    return spark.read.load(
        resolve_read_path(spark, location, file_name),
        file_format,
        schema,
        **{**defaults, **options},
    )


def audit_table(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> TableAudit:
    """Count a stored table's rows and columns. For Parquet and ORC this reads no column data."""
    df = read_table(spark, location, file_format)
    return log_read_audit(location, df.count(), len(df.columns))


def log_read_audit(location: str, rows: int, columns: int) -> TableAudit:
    """Log and return the row and column counts of a table that a job has read."""
    log.info("read %d rows and %d columns from %s", rows, columns, location)
    return TableAudit(location, rows, columns)


def write_table(
    rows: DataFrame,
    location: str,
    file_format: str = "parquet",
    *,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    single_file: bool = False,
    **options: str,
) -> TableAudit:
    """Write ``rows`` and count them in the same pass.

    ``overwrite`` replaces the whole table, including partitions that are absent from ``rows``. If the table
    exists, ``ignore`` writes nothing and ``error`` raises ``FileExistsError``. ``single_file`` writes all rows
    in one task and is intended for small reports.
    """
    spark = rows.sparkSession
    if mode not in SAVE_MODES:
        raise ValueError(
            f"unknown save mode {mode!r}; choose one of {', '.join(SAVE_MODES)}"
        )
    require_columns(rows, partition_by)
    if mode not in ("overwrite", "append") and files.exists(spark, location):
        if mode != "ignore":
            raise FileExistsError(f"{location} already holds a table")
        log.info("left the existing table at %s as it is", location)
        return TableAudit(location, 0, len(rows.columns))

    # Unlike coalesce(1), repartition(1) preserves upstream parallelism.
    output_df = rows.repartition(1) if single_file else rows
    observation = Observation()
    write_options = {
        **_WRITE_DEFAULTS.get(file_format, {}),
        "partitionOverwriteMode": "static",
        **options,
    }
    observed_df = output_df.observe(observation, F.count("*").alias("rows"))
    save(observed_df, location, file_format, mode, partition_by, **write_options)
    row_count = observation.get.get("rows", 0)

    if partition_by and not row_count and not files.list_data_names(spark, location):
        # An empty partitioned write produces no data files, so write an empty one to give readers the schema.
        save(rows.limit(0), location, file_format, "append", **write_options)
    log.info(
        "wrote %d rows and %d columns to %s", row_count, len(rows.columns), location
    )
    return TableAudit(location, row_count, len(rows.columns))


def rewrite_table(
    spark: SparkSession,
    location: str,
    change: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = (),
) -> TableAudit:
    """Rewrite a Parquet table in place by applying ``change``, without data loss if the job is interrupted.

    The result is fully written to an adjacent staging folder before the table is overwritten. Every rewrite
    overwrites the same staging folder, so no stale copies of a row remain. After an interruption the next call may
    recover from the staged data, so ``change`` must be idempotent.
    """
    if files.exists(spark, files.join(location, _STREAM_LOG)):
        raise ValueError(
            f"{location} is written by a stream, whose log a rewrite would destroy"
        )
    recover_table(spark, location, partition_by)
    staging_path = location.rstrip("/") + STAGING_SUFFIX
    files.mark_owned_if_new(spark, staging_path)
    updated_df = change(read_table(spark, location))
    write_table(updated_df, staging_path)
    audit = write_table(
        read_table(spark, staging_path, schema=updated_df.schema),
        location,
        partition_by=partition_by,
    )
    if not files.remove_if_owned(spark, staging_path):
        log.warning(
            "%s was begun by a stopped run; it now equals the table and can be removed",
            staging_path,
        )
    return audit


def recover_table(
    spark: SparkSession, location: str, partition_by: Sequence[str] = ()
) -> None:
    """Recover the table from its staging folder if ``rewrite_table`` was interrupted while overwriting it."""
    staging_path = location.rstrip("/") + STAGING_SUFFIX
    if is_write_complete(spark, staging_path) and not is_write_complete(
        spark, location
    ):
        write_table(
            read_table(spark, staging_path), location, partition_by=partition_by
        )


def is_write_complete(spark: SparkSession, location: str) -> bool:
    """Return whether the last write to ``location`` completed, based on its ``_SUCCESS`` marker."""
    return files.exists(spark, files.join(location, _SUCCESS_MARKER))


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``rows`` is missing any of the named columns (case-insensitive)."""
    existing_columns = {column.lower() for column in rows.columns}
    missing_columns = [name for name in names if name.lower() not in existing_columns]
    if missing_columns:
        raise ValueError(
            f"the table lacks the columns {missing_columns}; it has {rows.columns}"
        )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few Python tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
