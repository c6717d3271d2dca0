"""Publish the gold tables, in place or as numbered releases."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.marts import GOLD_TABLES
from footfall.plans.lake import (
    JobReport,
    get_gold_locations,
    read_tables,
    run_concurrently,
)
from footfall.sources import files
from footfall.sources.keyed import read_stored
from footfall.sources.tables import TableAudit, log_read_audit, write_table

ProgressCallback = Callable[[TableAudit], None]

_PUBLISHED_MARKER = "_published"


def publish(
    spark: SparkSession,
    silver: str,
    gold: str,
    *,
    as_of: int | None = None,
    parallel: bool = True,
    on_written: ProgressCallback | None = None,
) -> JobReport:
    """Rebuild the four gold tables from silver: unversioned, at its latest version, or ``as_of`` an earlier one.

    Silver is scanned once per table and not cached: each scan reads a few narrow columns, and the aggregates
    read only the CLEAN partition.
    """
    silver_df = read_stored(spark, silver, as_of)
    audits = write_gold(silver_df, gold, parallel=parallel, on_written=on_written)
    return JobReport(
        log_read_audit(silver, audits["session_facts"].rows, len(silver_df.columns)),
        tuple(audits.values()),
    )


def write_gold(
    silver: DataFrame,
    gold: str,
    *,
    parallel: bool = True,
    on_written: ProgressCallback | None = None,
) -> dict[str, TableAudit]:
    """Write all gold tables, concurrently or sequentially, and call ``on_written`` after each write."""

    def write_and_notify(name: str) -> TableAudit:
        audit = write_gold_table(silver, gold, name)
        if on_written:
            on_written(audit)
        return audit

    writes = [partial(write_and_notify, name) for name in GOLD_TABLES]
    audits = (
        run_concurrently(silver.sparkSession, writes)
        if parallel
        else [write() for write in writes]
    )
    return dict(zip(GOLD_TABLES, audits, strict=True))


def write_gold_table(silver: DataFrame, gold: str, table_name: str) -> TableAudit:
    """Overwrite the gold table ``table_name``."""
    return write_table(
        GOLD_TABLES[table_name](silver), get_gold_locations(gold)[table_name]
    )


def publish_release(
    silver: DataFrame,
    releases_dir: str,
    release_id: int,
    *,
    parallel: bool = True,
    on_written: ProgressCallback | None = None,
) -> None:
    """Publish the gold tables atomically, so readers never see a mix of old and new tables.

    Each release has its own directory and becomes visible through a commit marker written last. After an
    interruption, retry with the same ID. A release that is already published is left unchanged.
    """
    spark = silver.sparkSession
    marker_path = files.join(releases_dir, _PUBLISHED_MARKER, str(release_id))
    if not files.exists(spark, marker_path):
        write_gold(
            silver,
            _get_release_path(releases_dir, release_id),
            parallel=parallel,
            on_written=on_written,
        )
        files.create_text(spark, marker_path, "\n".join(GOLD_TABLES))


def read_release(
    spark: SparkSession, releases_dir: str
) -> tuple[int, dict[str, DataFrame]]:
    """Return the ID and tables of the latest published release."""
    published_ids = [
        int(name)
        for name in files.list_data_names(
            spark, files.join(releases_dir, _PUBLISHED_MARKER)
        )
    ]
    if not published_ids:
        raise LookupError(f"{releases_dir} has no complete release")
    return max(published_ids), read_tables(
        spark, get_gold_locations(_get_release_path(releases_dir, max(published_ids)))
    )


def _get_release_path(releases_dir: str, release_id: int) -> str:
    return files.join(releases_dir, f"release-{release_id}")
