"""Apply visitor erasure requests to stored tables. IDs are compared as exact strings, and nulls never match.

Tables and folders with no matching visitor are only read. After an interruption, rerun the same erasure.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.scalars import day_of
from footfall.operators.lookup import join_lookup
from footfall.operators.marts import daily_kpis, device_performance
from footfall.operators.validation import (
    LENIENT_POLICY,
    Policy,
    clean_sessions,
    validate,
)
from footfall.plans.lake import Lake, run_concurrently
from footfall.plans.silver import SILVER_PARTITIONS
from footfall.sources import files
from footfall.sources.keyed import filter_by_keys
from footfall.sources.scratch import materialize
from footfall.sources.tables import (
    STAGING_SUFFIX,
    read_table,
    recover_table,
    rewrite_table,
)
from footfall.sources.versions import VersionedTable

_TEMPORARY_DIR = "_temporary"


class IncompleteErasureError(RuntimeError):
    """Erasure succeeded for every version, but partial writes from an earlier run cannot be read or verified."""


def exclude_visitors(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``rows`` without the visitors whose ``fullvisitorid`` is in ``requests``."""
    return join_lookup(
        rows,
        requests.select("fullvisitorid").dropna().distinct(),
        ["fullvisitorid"],
        "left_anti",
    )


def erase_visitors(
    spark: SparkSession,
    lake: Lake,
    requests: DataFrame,
    backfill_policy: Policy = LENIENT_POLICY,
) -> None:
    """Erase the requested visitors from a lake's six unversioned tables. The raw directory is not modified.

    Silver is not reparsed, and only the days and devices that lose a session are recomputed. Backfilled days are
    recomputed under ``backfill_policy`` to preserve the backfill.
    """
    locations = lake.tables()
    for name, location in locations.items():
        recover_table(spark, location, _get_partition_columns(name))
    requests = materialize(requests.select("fullvisitorid").distinct())
    sessions = clean_sessions(read_table(spark, lake.silver)).withColumn(
        "device_category", F.col("devicecategory")
    )
    affected_groups = materialize(
        _filter_requested_visitors(sessions, requests)
        .select("date", "device_category", "browser")
        .distinct()
    )
    remaining_sessions = exclude_visitors(sessions, requests)

    def recompute_groups(
        existing_df: DataFrame, keys: list[str], mart: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        affected_keys = affected_groups.select(keys).distinct()
        unaffected_df = filter_by_keys(existing_df, affected_keys, keys, "left_anti")
        return unaffected_df.unionByName(
            mart(filter_by_keys(remaining_sessions, affected_keys, keys)),
            allowMissingColumns=True,
        )

    def recompute_daily_kpis(existing_df: DataFrame) -> DataFrame:
        kpis = recompute_groups(existing_df, ["date"], daily_kpis)
        if "backfilled" not in existing_df.columns:
            return kpis
        backfilled_days = existing_df.filter("backfilled")
        validated_df = validate(
            exclude_visitors(read_table(spark, lake.bronze), requests), backfill_policy
        )
        backfilled_kpis = daily_kpis(
            filter_by_keys(
                validated_df.withColumn("date", day_of("visitstarttime_ts")),
                backfilled_days,
                ["date"],
            )
        )
        kpis = filter_by_keys(kpis, backfilled_days, ["date"], "left_anti").fillna(
            False, "backfilled"
        )
        return kpis.unionByName(backfilled_kpis.withColumn("backfilled", F.lit(True)))

    def erase_from_table(name: str) -> None:
        _erase_in_place(spark, locations[name], requests, _get_partition_columns(name))

    # Update the aggregates first: their affected groups can only be identified from the silver rows being erased.
    recompute_devices = partial(
        recompute_groups, keys=["device_category", "browser"], mart=device_performance
    )
    transforms = {
        "daily_kpis": recompute_daily_kpis,
        "device_performance": recompute_devices,
    }
    run_concurrently(
        spark,
        [
            partial(rewrite_table, spark, locations[name], transform)
            for name, transform in transforms.items()
        ],
    )
    run_concurrently(
        spark,
        [
            partial(erase_from_table, name)
            for name in locations
            if name not in transforms
        ],
    )


def erase_from_versions(table: VersionedTable, requests: DataFrame) -> None:
    """Erase visitors from every version of ``table`` and from data orphaned by expired versions or interrupted runs.

    Each affected folder is copied without those visitors, and the copies are swapped into all versions atomically.
    Every version keeps its number and stays readable throughout, and a restore cannot bring back an erased row.
    """
    spark = table.spark
    requests = materialize(requests.select("fullvisitorid").distinct())
    table.replace_folders(
        lambda rows: (
            exclude_visitors(rows, requests)
            if _has_requested_visitors(rows, requests)
            else None
        )
    )

    unverified_folders = []
    for folder in table.unlisted_folders():
        if not folder.endswith(STAGING_SUFFIX) and not files.remove_if_owned(
            spark, folder
        ):
            recover_table(spark, folder)
            if files.exists(spark, files.join(folder, _TEMPORARY_DIR)):
                unverified_folders.append(folder)
            else:
                _erase_in_place(spark, folder, requests)
    if unverified_folders:
        raise IncompleteErasureError(
            f"no version needs these half-written folders; remove them: {', '.join(unverified_folders)}"
        )


def _erase_in_place(
    spark: SparkSession, location: str, requests: DataFrame, partition_by: tuple = ()
) -> None:
    # Staging data from an interrupted rewrite may contain rows no longer in the table. Rewriting replaces it.
    has_staging_dir = files.exists(spark, location.rstrip("/") + STAGING_SUFFIX)
    if (
        has_staging_dir
        or files.list_data_names(spark, location)
        and _has_requested_visitors(read_table(spark, location), requests)
    ):
        rewrite_table(
            spark, location, lambda rows: exclude_visitors(rows, requests), partition_by
        )


def _filter_requested_visitors(rows: DataFrame, requests: DataFrame) -> DataFrame:
    return join_lookup(rows, requests, ["fullvisitorid"], "left_semi")


def _has_requested_visitors(rows: DataFrame, requests: DataFrame) -> bool:
    return not _filter_requested_visitors(
        rows.select("fullvisitorid"), requests
    ).isEmpty()


def _get_partition_columns(table_name: str) -> tuple[str, ...]:
    return SILVER_PARTITIONS if table_name == "silver" else ()
