"""Incrementally sync a lake with a raw directory, processing only the exports that changed.

Bronze, silver and the facts are versioned tables partitioned by export. Removing an export drops its partition from
the version's folder list without rewriting any rows. Its facts are then retracted from the aggregates.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.marts import session_facts
from footfall.operators.validation import DEFAULT_POLICY, Policy, validate
from footfall.plans.lake import Lake
from footfall.plans.running import update_aggregates, with_sign
from footfall.plans.silver import SILVER_PARTITIONS
from footfall.schemas import EXPORT_COLUMNS, EXPORT_SCHEMA
from footfall.sources import files
from footfall.sources.exports import (
    list_exports,
    relative_path,
    scan_exports,
    warn_about_hidden_files,
)
from footfall.sources.keyed import KEPT_VERSIONS, STATE, read_stored
from footfall.sources.scratch import materialize, scratch_scope
from footfall.sources.tables import create_small_dataframe
from footfall.sources.versions import VersionedTable


def refresh_incrementally(
    spark: SparkSession,
    raw_dir: str,
    lake: Lake,
    *,
    by_header: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> int:
    """Update the lake to match a full refresh from ``raw_dir`` and return the number of exports read.

    An export counts as changed if the size or modification time of any of its files has changed. The list of loaded
    exports is committed last, so the next run retries the same step after an interruption.
    """
    warn_about_hidden_files(spark, raw_dir)
    exports_table = _get_loaded_exports_table(spark, lake)
    step = exports_table.next_number()
    with scratch_scope(spark):
        current_exports = materialize(list_exports(spark, raw_dir))
        loaded_exports = (
            exports_table.read() if step > 1 else current_exports.limit(0)
        ).withColumnRenamed("fingerprint", "known")
        changed_exports = (
            current_exports.join(loaded_exports, "stored_name", "full")
            .filter("fingerprint IS DISTINCT FROM known")
            .collect()
        )
        paths_to_load = [
            files.join(raw_dir, row.stored_name)
            for row in changed_exports
            if row.fingerprint is not None
        ]
        if changed_exports or step == 1:
            stale_exports = [
                row.stored_name for row in changed_exports if row.known is not None
            ]
            apply_export_changes(
                spark,
                raw_dir,
                lake,
                step,
                paths_to_load,
                stale_exports,
                by_header,
                policy,
            )
            exports_table.write(current_exports, step)
            exports_table.expire(KEPT_VERSIONS)
    return len(paths_to_load)


def read_lake(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Read all six tables, as of the last completed ``refresh_incrementally`` run if there is one."""
    last_refresh = _get_loaded_exports_table(spark, lake).latest()
    return {
        name: read_stored(spark, location, last_refresh and last_refresh.number)
        for name, location in lake.tables().items()
    }


def apply_export_changes(
    spark: SparkSession,
    raw_dir: str,
    lake: Lake,
    step: int,
    paths_to_load: Collection[str],
    gone: Collection[str],
    by_header: bool,
    policy: Policy,
) -> None:
    """Apply one refresh step to all six tables: ingest ``paths_to_load`` and drop the exports named in ``gone``."""
    exports_df = create_small_dataframe(
        spark, [], f"file_uri string, fields {EXPORT_SCHEMA.simpleString()}"
    )
    if paths_to_load:
        exports_df = scan_exports(
            spark,
            [files.escape_glob(path) for path in paths_to_load],
            EXPORT_COLUMNS,
            by_header,
        )
    export_name = F.substring_index(
        relative_path(spark, raw_dir, F.col("file_uri")), "/", 1
    )
    exports_df = exports_df.select(
        "fields.*", F.concat(F.lit("export-"), F.sha1(export_name)).alias(STATE)
    )
    partitions_to_drop = {f"{STATE}=export-{files.digest(name)}" for name in gone}

    bronze, _ = _replace_partitions(
        VersionedTable(spark, lake.bronze, [STATE]),
        exports_df,
        partitions_to_drop,
        step,
    )
    silver_table = VersionedTable(spark, lake.silver, [STATE, *SILVER_PARTITIONS])
    silver, _ = _replace_partitions(
        silver_table, validate(bronze, policy), partitions_to_drop, step
    )
    fact_table = VersionedTable(spark, lake.tables()["session_facts"], [STATE])
    added_facts, removed_facts = _replace_partitions(
        fact_table, session_facts(silver, STATE), partitions_to_drop, step
    )
    update_aggregates(
        with_sign(added_facts, 1).unionByName(with_sign(removed_facts, -1)),
        lake.gold,
        step,
    )


def _replace_partitions(
    table: VersionedTable, df: DataFrame, partitions_to_drop: set[str], step: int
) -> tuple[DataFrame, DataFrame]:
    """Append ``df`` and drop ``partitions_to_drop``. Return the added and removed rows, read from storage."""
    base_version = table.as_of(step - 1)
    retained_folders = []
    dropped_folders = []
    if base_version and partitions_to_drop:
        for folder, path in zip(
            base_version.folders, table.paths(base_version), strict=True
        ):
            subfolders = (
                [] if "/" in folder else files.list_data_names(table.spark, path)
            )
            for entry in (
                [f"{folder}/{name}" for name in subfolders]
                if partitions_to_drop.intersection(subfolders)
                else [folder]
            ):
                (
                    dropped_folders
                    if entry.rpartition("/")[2] in partitions_to_drop
                    else retained_folders
                ).append(entry)
        base_version = replace(base_version, folders=retained_folders)
    version = table.write(df, step, on_top_of=base_version)
    table.expire(KEPT_VERSIONS)
    added_df = table.read(replace(version, folders=version.folders[-1:]))
    return added_df, (
        table.read(replace(version, folders=dropped_folders))
        if dropped_folders
        else added_df.limit(0)
    )


def _get_loaded_exports_table(spark: SparkSession, lake: Lake) -> VersionedTable:
    return VersionedTable(spark, files.join(lake.bronze, "exports"))
