"""Merge visit upserts and deletes into silver and propagate them to gold.

Here silver is a ``KeyedTable`` with one row per visit. Each batch of corrections writes a new version containing only
the affected visits. Gold applies those versions in order, so either job can be safely interrupted and rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.changes import (
    UPSERT,
    get_latest_changes,
    deduplicate_sessions,
    has_visit_key,
    get_rejected_changes,
)
from footfall.operators.marts import session_facts
from footfall.operators.validation import DEFAULT_POLICY, Policy, validate
from footfall.plans.lake import get_gold_locations, run_concurrently
from footfall.plans.running import update_aggregates, with_sign
from footfall.schemas import EXPORT_COLUMNS, VISIT_KEY
from footfall.sources.keyed import DELETED, KEPT_VERSIONS, STATE, KeyedTable
from footfall.sources.scratch import materialize, scratch_scope
from footfall.sources.tables import write_table


def get_visit_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return a table keyed by visit. Records missing an id use their ``record_id`` in ``STATE`` as a fallback key."""
    return KeyedTable(spark, location, [*VISIT_KEY, STATE])


def initialize_visits(
    visits: KeyedTable, bronze: DataFrame, policy: Policy = DEFAULT_POLICY
) -> None:
    """Validate and write each visit's latest record as the initial version. Does nothing if a version exists."""
    if visits.history.latest() is None:
        fallback_key = F.when(~has_visit_key(), F.col("record_id"))
        metadata_columns = {
            "change_id": F.lit(None).cast("bigint"),
            STATE: fallback_key,
            DELETED: F.lit(False),
        }
        visits.upsert(
            validate(deduplicate_sessions(bronze).drop("copies"), policy).withColumns(
                metadata_columns
            )
        )


def merge_corrections(
    visits: KeyedTable,
    corrections: DataFrame,
    rejects_path: str,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Upsert or delete each visit using its latest correction, and overwrite ``rejects_path`` with invalid corrections.

    ``change_id`` identifies the correction that produced a row. An updated visit keeps its ``record_id`` and
    ``received_at``, the only non-key columns read from the stored table. Only changed rows are validated and written.
    """

    def merge() -> None:
        changes = materialize(get_latest_changes(corrections))
        ingest_metadata = visits.read(among=changes.select(*VISIT_KEY)).select(
            *VISIT_KEY, "record_id", "received_at", STATE
        )
        changed_rows = changes.select(
            "change_id",
            *EXPORT_COLUMNS,
            (F.col("change_type") != UPSERT).alias(DELETED),
        )
        visits.upsert(
            validate(
                changed_rows.join(ingest_metadata, list(VISIT_KEY), "left"), policy
            )
        )

    run_concurrently(
        corrections.sparkSession,
        [merge, lambda: write_table(get_rejected_changes(corrections), rejects_path)],
    )


def publish_changes(visits: KeyedTable, gold_path: str) -> None:
    """Incrementally update the four gold tables to the current version of ``visits``. Read them with ``read_stored``.

    Each changed visit's previous contribution is retracted, so only the affected dates, visitors and devices are
    updated. The fact table is written last and serves as the progress checkpoint.
    """
    spark = visits.history.spark
    facts = get_visit_table(spark, get_gold_locations(gold_path)["session_facts"])
    for version_number in range(
        facts.history.next_number(), visits.history.next_number()
    ):
        with scratch_scope(spark):
            new_facts = session_facts(
                visits.written_in(visits.history.resolve(version_number)),
                STATE,
                DELETED,
            )
            delta = with_sign(new_facts.filter(~F.col(DELETED)), 1)
            if previous_version := facts.history.as_of(version_number - 1):
                delta = delta.unionByName(
                    materialize(
                        with_sign(
                            facts.read(previous_version, new_facts.select(facts.keys)),
                            -1,
                        )
                    )
                )
            update_aggregates(delta, gold_path, version_number)
            facts.upsert(new_facts, version_number)
            facts.history.expire(KEPT_VERSIONS)
