"""Update stored tables incrementally, one load at a time.

Each table records its applied loads in the same atomic commit that changes its rows, so every call is
idempotent and safe to retry after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.scalars import day_of
from footfall.operators.marts import (
    summary_merge_aggs,
    daily_kpis,
    session_facts,
    visitor_summary,
)
from footfall.operators.validation import (
    CLEAN,
    DEFAULT_POLICY,
    Policy,
    has_label,
    validate,
)
from footfall.plans.running import restate_devices, with_sign
from footfall.sources.keyed import KeyedTable
from footfall.sources.scratch import materialize, scratch_scope
from footfall.sources.versions import VersionedTable

_LOAD_PARTITIONS = ("row_quality", "visit_month")


def get_silver_table(spark: SparkSession, location: str) -> VersionedTable:
    """Return the silver table maintained by ``add_load_to_kpis``, partitioned by quality label and visit month."""
    return VersionedTable(spark, location, _LOAD_PARTITIONS)


def get_kpi_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the daily KPI table maintained by ``add_load_to_kpis``."""
    return KeyedTable(spark, location, ["date"])


def add_load_to_kpis(
    load: DataFrame,
    load_id: int,
    silver_location: str,
    kpi_location: str,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Validate a load of bronze rows, append it to silver and recompute the KPIs for the affected days.

    Distinct counts are not additive, so those days are recomputed from their stored sessions; no other day is
    read or written. ``last_load`` is the latest load that contributed a CLEAN row to the day.
    """
    spark = load.sparkSession
    silver_table = get_silver_table(spark, silver_location)
    kpi_table = get_kpi_table(spark, kpi_location)
    if kpi_table.history.has_load(load_id):
        return

    # Filter on integer days: Spark's Parquet date filters miss some of the dates that incorrect clocks can produce.
    visit_date = day_of(policy.parsers["visitstarttime_ts"])
    dated_df = load.withColumns(
        {
            "load_id": F.lit(load_id),
            "visit_month": F.year(visit_date) * 100 + F.month(visit_date),
            "visit_day": F.unix_date(visit_date),
        }
    )
    # Sort by day within each month's files so reads can use Parquet statistics to skip unaffected days.
    sorted_df = validate(dated_df, policy).sortWithinPartitions(
        *_LOAD_PARTITIONS, "visit_day"
    )
    silver_df = silver_table.read(silver_table.append(sorted_df, load_id))

    new_clean_sessions = silver_df.filter(
        has_label(CLEAN) & (F.col("load_id") == load_id)
    )
    months, days = new_clean_sessions.agg(
        F.collect_set("visit_month"), F.collect_set("visit_day")
    ).first()
    affected_sessions = silver_df.filter(
        F.col("visit_month").isin(months) & F.col("visit_day").isin(days)
    )
    kpi_table.upsert(
        daily_kpis(affected_sessions, last_load=F.max("load_id")), loads=[load_id]
    )


def get_summary_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the visitor summary table maintained by ``add_load_to_summary``."""
    return KeyedTable(spark, location, ["fullvisitorid"])


def add_load_to_summary(
    load: DataFrame, load_id: int, summary: str, policy: Policy = DEFAULT_POLICY
) -> None:
    """Merge a bronze load into the visitor summary without reading older sessions or rewriting other visitors.

    ``first_load`` and ``last_load`` are the first and last loads containing a CLEAN row for the visitor.
    """
    table = get_summary_table(load.sparkSession, summary)
    if table.history.has_load(load_id):
        return
    updates_df = visitor_summary(validate(load, policy)).withColumns(
        {"first_load": F.lit(load_id), "last_load": F.lit(load_id)}
    )
    with scratch_scope(load.sparkSession):
        if table.history.latest():
            updates_df = materialize(updates_df)
            load_aggs = [
                F.min("first_load").alias("first_load"),
                F.max("last_load").alias("last_load"),
            ]
            existing_df = table.read(among=updates_df.select(table.keys))
            updates_df = (
                updates_df.unionByName(existing_df)
                .groupBy(table.keys)
                .agg(*summary_merge_aggs(), *load_aggs)
            )
        table.upsert(updates_df, loads=[load_id])


def add_load_to_devices(
    load: DataFrame, load_id: int, devices: str, policy: Policy = DEFAULT_POLICY
) -> None:
    """Merge a bronze load into device performance, keeping user counts exact without reading older sessions."""
    table = VersionedTable(load.sparkSession, devices)
    if not table.has_load(load_id):
        with scratch_scope(load.sparkSession):
            signed_facts = materialize(
                with_sign(
                    session_facts(validate(load, policy).filter(has_label(CLEAN))), 1
                )
            )
            restate_devices(signed_facts, devices, table.next_number(), [load_id])
