"""Streaming jobs that load the medallion layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.changes import (
    CHANGE_ORDER,
    UPSERT,
    get_latest_changes,
    get_rejected_changes,
)
from footfall.operators.validation import DEFAULT_POLICY, Policy, validate
from footfall.plans.following import apply_export_changes
from footfall.plans.lake import Lake
from footfall.plans.silver import SILVER_PARTITIONS
from footfall.schemas import VISIT_KEY
from footfall.sources.keyed import KeyedTable
from footfall.sources.versions import VersionedTable
from footfall.streaming.readers import stream_exports, stream_paths
from footfall.streaming.sinks import Run, append_batch, upsert_batch, get_base_version


def ingest_stream(
    spark: SparkSession,
    raw_path: str,
    bronze: str,
    run: Run,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each CSV export that lands in ``raw_path`` to bronze exactly once, recording each row's ``file_name``."""
    return run.append_to(stream_exports(spark, raw_path, files_per_batch), bronze)


def refine_stream(
    sessions: DataFrame, silver: str, run: Run, policy: Policy = DEFAULT_POLICY
) -> StreamingQuery:
    """Validate sessions as they arrive and append them to silver, partitioned by quality label.

    Spark's file sink reads the caller's session config for every micro-batch. To avoid sorting each batch by label,
    start and await the stream inside ``sources.writing.unsorted_writes``, as the CLI does.
    """
    return run.append_to(validate(sessions, policy), silver, SILVER_PARTITIONS)


def deduplicate_stream(sessions: DataFrame, bronze: str, run: Run) -> StreamingQuery:
    """Deduplicate an at-least-once feed by ``record_id``, appending only the first occurrence to bronze."""
    return run.append_to(sessions.dropDuplicates(["record_id"]), bronze)


def start_medallion_stream(
    spark: SparkSession,
    raw_path: str,
    lake: Lake,
    run: Run,
    files_per_batch: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Process each CSV export that lands in ``raw_path`` through bronze and silver into all four gold tables.

    Columns are matched by each file's header, and headers that differ from the nine export columns are logged. Each
    micro-batch writes only its own rows and the groups they affect. Read the tables with ``read_stored``.
    """

    def process_batch(paths_df: DataFrame, batch_id: int) -> None:
        get_base_version(VersionedTable(spark, lake.bronze), batch_id)
        paths = [row.path for row in paths_df.collect()]
        apply_export_changes(
            spark,
            raw_path,
            lake,
            batch_id,
            paths,
            gone=(),
            by_header=True,
            policy=policy,
        )

    return run.for_each_batch(
        stream_paths(spark, raw_path, files_per_batch), process_batch
    )


def merge_corrections_stream(
    corrections_df: DataFrame,
    location: str,
    rejects_path: str,
    run: Run,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Upsert each visit's latest correction regardless of arrival order, and append invalid ones to ``rejects_path``.

    Deletes are stored as tombstones, so an older upsert that arrives late cannot restore a deleted visit.
    """
    table = _correction_table(corrections_df.sparkSession, location)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(rejects_path, get_rejected_changes(batch_df), batch_id)
        upsert_batch(
            table,
            validate(get_latest_changes(batch_df), policy).select(
                *batch_df.columns, "row_quality"
            ),
            batch_id,
        )

    return run.for_each_batch(corrections_df, process_batch)


def read_current_corrections(spark: SparkSession, location: str) -> DataFrame:
    """Read the visits whose latest correction is an upsert from the table written by ``merge_corrections_stream``."""
    return (
        _correction_table(spark, location)
        .read()
        .filter(F.col("change_type") == UPSERT)
        .drop("change_type")
    )


def _correction_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(spark, location, VISIT_KEY, newest_by=CHANGE_ORDER)
