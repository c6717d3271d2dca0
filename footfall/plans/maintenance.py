"""Backfill and compact published tables."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.audits.totals import label_totals
from footfall.functions.scalars import day_of
from footfall.operators.marts import daily_kpis
from footfall.operators.validation import (
    QUALITY_LABELS,
    LENIENT_POLICY,
    Policy,
    has_label,
    validate,
)
from footfall.plans.silver import SILVER_PARTITIONS
from footfall.sources import files
from footfall.sources.tables import TableAudit, rewrite_table, create_small_dataframe
from footfall.sources.versions import Version, VersionedTable

TARGET_FILE_BYTES = 128 * 1024 * 1024


class FileStats(NamedTuple):
    """The number and total size of the data files for one quality label."""

    files: int
    bytes: int


def backfill_kpis(
    bronze: DataFrame,
    kpi_location: str,
    start_date: date,
    end_date: date,
    policy: Policy = LENIENT_POLICY,
) -> TableAudit:
    """Recompute the stored daily KPIs for an inclusive date range under ``policy`` and mark them ``backfilled``.

    Days in the range may be added or removed; all other days keep their values. JSON is parsed only for sessions
    in the range.
    """
    sessions_in_range = validate(bronze, policy).filter(
        day_of("visitstarttime_ts").between(start_date, end_date)
    )
    backfilled_kpis = daily_kpis(sessions_in_range).withColumn(
        "backfilled", F.lit(True)
    )

    def replace_range(existing_df: DataFrame) -> DataFrame:
        unaffected_df = existing_df.filter(~F.col("date").between(start_date, end_date))
        return unaffected_df.unionByName(
            backfilled_kpis, allowMissingColumns=True
        ).fillna(False, "backfilled")

    return rewrite_table(bronze.sparkSession, kpi_location, replace_range)


def compact_silver(
    silver: VersionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> Version:
    """Compact a silver table partitioned by quality label into files of about ``target_bytes``.

    Small files are coalesced without a shuffle or sort, so rows from the same append stay together. A table with
    additional partition columns is clustered by visit time. Readers switch to the new files atomically; the old
    files are retained until their version expires.
    """
    current_version = silver.latest()
    silver_df = silver.read(current_version)
    if current_version.partition_by[:1] != list(SILVER_PARTITIONS):
        raise ValueError(f"{silver.location} is not stored in one folder per label")

    def compact_partition(label: str, stats: FileStats) -> DataFrame:
        label_df = silver_df.filter(has_label(label))
        num_partitions = max(1, round(stats.bytes / target_bytes))
        if len(current_version.partition_by) > 1:
            return _repartition_by_range(
                label_df, num_partitions, current_version.partition_by
            )
        # Coalescing cannot produce more files than there are input partitions.
        can_coalesce = num_partitions <= min(
            stats.files, label_df.rdd.getNumPartitions()
        )
        return (
            label_df.coalesce(num_partitions)
            if can_coalesce
            else label_df.repartition(num_partitions)
        )

    label_dfs = [
        compact_partition(label, stats)
        for label, stats in get_file_stats_by_label(silver, current_version).items()
    ]
    if not label_dfs:
        return current_version
    compacted_df = reduce(DataFrame.unionByName, label_dfs)
    if len(current_version.partition_by) > 1:
        compacted_df = compacted_df.sortWithinPartitions(
            *current_version.partition_by, "visitstarttime_ts"
        )
    return silver.write(compacted_df, loads=current_version.loads)


def build_compaction_report(
    silver: VersionedTable, stats_before: Mapping[str, FileStats]
) -> DataFrame:
    """Return silver's current control totals per quality label, with file counts before and after compaction."""
    stats_after = get_file_stats_by_label(silver, silver.latest())
    file_counts = [
        (label, stats.files, stats_after[label].files)
        for label, stats in stats_before.items()
    ]
    file_counts_df = create_small_dataframe(
        silver.spark,
        file_counts,
        "row_quality string, files_before bigint, files_after bigint",
    )
    return label_totals(silver.read()).join(file_counts_df, "row_quality")


def get_file_stats_by_label(
    silver: VersionedTable, version: Version
) -> dict[str, FileStats]:
    """Return the data file count and total size per quality label in ``version``, omitting labels with no files."""
    stats_by_label = {}
    for label in QUALITY_LABELS:
        folders = [
            files.join(path, f"row_quality={label}") for path in silver.paths(version)
        ]
        counts, sizes = zip(
            *(files.get_storage_usage(silver.spark, folder) for folder in folders),
            strict=True,
        )
        if any(counts):
            stats_by_label[label] = FileStats(sum(counts), sum(sizes))
    return stats_by_label


def _repartition_by_range(
    df: DataFrame, num_partitions: int, partition_by: list[str]
) -> DataFrame:
    """Range-partition ``df`` so each task covers few table partitions and days. Skewed days are split across tasks."""
    salted_df = df.withColumn("_source", F.spark_partition_id())
    return salted_df.repartitionByRange(
        num_partitions, *partition_by, "visitstarttime_ts", "_source"
    ).drop("_source")
