"""Time travel queries over versioned tables."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.changes import diff_tables
from footfall.operators.marts import daily_kpis, device_performance
from footfall.operators.validation import CLEAN, flatten, label_count_aggs
from footfall.plans.delivery import export_clean_csv, write_json_report
from footfall.plans.gold import write_gold
from footfall.plans.lake import get_gold_locations, read_tables, run_concurrently
from footfall.sources import files
from footfall.sources.exports import read_exports
from footfall.sources.keyed import KeyedTable, read_stored
from footfall.sources.versions import Version, VersionedTable

_SUMMARY_COLUMNS = {
    "first_seen_date": "first_seen_date",
    "totals_visits": "visits",
    "total_transactions": "transactions",
    "total_revenue": "revenue",
}


def compute_kpis_as_of(silver: VersionedTable, load_ids: Sequence[int]) -> DataFrame:
    """Return the daily KPIs at each requested ID (``as_of``), with the ``load_id`` of the resolved silver version.

    An ID that predates the first load yields no rows. A version that several IDs resolve to is aggregated once.
    """
    requests_by_version: dict[int, list[int]] = {}
    for load_id in load_ids:
        if version := silver.as_of(load_id):
            requests_by_version.setdefault(version.number, []).append(load_id)

    def compute_kpis(version_number: int, requested_ids: list[int]) -> DataFrame:
        return daily_kpis(silver.read(version_number)).select(
            F.explode(F.lit(requested_ids).cast("array<bigint>")).alias("as_of"),
            F.lit(version_number).cast("bigint").alias("load_id"),
            "*",
        )

    if not requests_by_version:
        return compute_kpis(silver.latest().number, []).limit(0)
    return reduce(
        DataFrame.unionByName,
        [compute_kpis(number, ids) for number, ids in requests_by_version.items()],
    )


def diff_summary_versions(
    summary_table: VersionedTable | KeyedTable, old_version: int, new_version: int
) -> DataFrame:
    """Return the visitors inserted, updated and deleted between two versions of the visitor summary."""
    return diff_tables(
        summary_table.read(old_version),
        summary_table.read(new_version),
        "fullvisitorid",
        _SUMMARY_COLUMNS,
    )


def describe_versions(
    fact_table: VersionedTable, version_numbers: Sequence[int]
) -> DataFrame:
    """Return the totals of each requested session facts version, and whether it is readable and current.

    Use this to choose a load to roll back to. Expired versions have null totals.
    """
    retained_versions = {version.number: version for version in fact_table.versions()}

    def describe_version(version_number: int) -> DataFrame:
        status_columns = [
            F.lit(version_number).cast("bigint").alias("version"),
            F.lit(version_number in retained_versions).alias("readable"),
            F.lit(version_number == max(retained_versions)).alias("is_current"),
        ]
        if version_number not in retained_versions:
            return fact_table.spark.range(1).select(*status_columns)
        total_aggs = [
            F.count("*").alias("row_count"),
            *label_count_aggs([CLEAN]),
            F.sum("transactionrevenue").alias("revenue"),
        ]
        return fact_table.read(retained_versions[version_number]).agg(
            *status_columns, *total_aggs
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(describe_version, version_numbers),
    )


def compute_version_totals(table: VersionedTable) -> DataFrame:
    """Return ``rows``, distinct ``visitors`` and ``revenue`` for each retained version of silver or session facts."""
    versions = table.versions()

    def compute_totals(version: Version) -> DataFrame:
        df = table.read(version)
        return (flatten(df) if "totals_parsed" in df.columns else df).agg(
            F.lit(version.number).cast("bigint").alias("version"),
            F.lit(version is versions[-1]).alias("is_current"),
            F.count("*").alias("rows"),
            F.count_distinct("fullvisitorid").alias("visitors"),
            F.sum("transactionrevenue").alias("revenue"),
        )

    return reduce(DataFrame.unionByName, map(compute_totals, versions))


def publish_as_of(
    spark: SparkSession,
    silver: str,
    output_dir: str,
    as_of: int | None,
    gzipped: bool = True,
) -> dict[str, DataFrame]:
    """Write the gold tables, the device report and the CSV export from the version of ``silver`` at ``as_of``.

    Returns the six outputs as read back. Raises ``LookupError`` and writes nothing if no such version exists.
    Each call exports a full snapshot, which as plain CSV is larger than all other outputs, so it is ``gzipped`` by default.
    """
    silver_df = read_stored(spark, silver, as_of)
    report_dir = files.join(output_dir, "single_file_report")
    export_dir = files.join(output_dir, "clean_csv_export")
    _, _, report_df = run_concurrently(
        spark,
        [
            partial(write_gold, silver_df, output_dir),
            partial(export_clean_csv, silver_df, export_dir, gzipped),
            partial(write_json_report, device_performance(silver_df), report_dir),
        ],
    )
    export_dfs = {
        "single_file_report": report_df,
        "clean_csv_export": read_exports(spark, export_dir),
    }
    return read_tables(spark, get_gold_locations(output_dir)) | export_dfs
