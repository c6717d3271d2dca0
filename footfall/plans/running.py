"""Incrementally maintain the gold aggregates from inserted and retracted sessions, without reading unchanged ones.

A changeset is a DataFrame of session facts with a ``sign`` column: 1 for an insert and -1 for a retraction.
Sums and counts are additive. For non-additive metrics, a ledger keeps a reference count per ID: a distinct count
changes only when a reference count moves to or from zero, and a first-seen date advances when its last row is retracted.

Changesets are applied as numbered steps. Each step builds on the previous one and overwrites any earlier attempt of
the same step, so it is idempotent and safe to retry after an interruption.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import kpi_columns, performance_columns, sum_columns
from footfall.functions.scalars import day_of, visitor_bucket
from footfall.operators.marts import FACT_COLUMNS
from footfall.operators.skew import repartition_by_row_count
from footfall.operators.validation import CLEAN, has_label
from footfall.plans.lake import get_gold_locations, run_concurrently
from footfall.sources import files
from footfall.sources.keyed import (
    DELETED,
    KEPT_VERSIONS,
    STATE,
    KeyedTable,
    Ledger,
    filter_by_keys,
)

# Maps each published sum to its source column and to the non-null count that distinguishes a null sum from 0.
_SUMS = {
    "total_pageviews": ("pageviews", "pageview_rows"),
    "transactions": ("transactions", "transaction_rows"),
    "revenue": ("transactionrevenue", "revenue_rows"),
}


def with_sign(facts_df: DataFrame, sign: int) -> DataFrame:
    """Convert session facts to a changeset with the given ``sign``."""
    return facts_df.select(*FACT_COLUMNS, F.lit(sign).cast("bigint").alias("sign"))


def update_aggregates(change: DataFrame, gold: str, step: int) -> None:
    """Apply a changeset to all three aggregate tables in the ``gold`` directory. Read them with ``read_stored``."""
    jobs = {
        "daily_kpis": restate_days,
        "visitor_summary": restate_visitors,
        "device_performance": restate_devices,
    }
    locations = get_gold_locations(gold)
    run_concurrently(
        change.sparkSession,
        [partial(job, change, locations[name], step) for name, job in jobs.items()],
    )


def restate_days(change: DataFrame, location: str, step: int) -> None:
    """Apply a changeset to the daily KPIs."""
    table = KeyedTable(change.sparkSession, location, ["date"])
    ids = {"total_sessions": "visitid", "total_users": "fullvisitorid"}
    _store(
        table,
        _update_group_counts(change, table, ids, F.unix_date("date"), step),
        kpi_columns(),
        step,
    )


def restate_devices(
    change: DataFrame, location: str, step: int, loads: Sequence[int] = ()
) -> None:
    """Apply a changeset to the device performance table and record ``loads`` as processed."""
    table = KeyedTable(change.sparkSession, location, ["device_category", "browser"])
    aggregates_df = _update_group_counts(
        change, table, {"total_users": "fullvisitorid"}, visitor_bucket("id"), step
    )
    _store(table, aggregates_df, performance_columns(), step, loads)


def restate_visitors(change: DataFrame, location: str, step: int) -> None:
    """Apply a changeset to the visitor summary, whose ledger has one row per visitor and day."""
    table = KeyedTable(change.sparkSession, location, ["fullvisitorid"])
    ledger_keys = ["shelf", "fullvisitorid", "date"]
    clean_df = _select_clean_changes(change).withColumn(
        "shelf", visitor_bucket("fullvisitorid")
    )
    daily_deltas_df = (
        _repartition_entries(clean_df, ledger_keys, change)
        .groupBy(*ledger_keys)
        .agg(*_signed_sum_aggs())
    )
    new_df, prior_df = _ledger(table, ledger_keys).add(daily_deltas_df, step)
    history_df = _sum_by_keys(
        new_df.unionByName(filter_by_keys(prior_df, new_df, table.keys)), ledger_keys
    )
    first_seen = F.min(F.when(F.col("rows") > 0, F.col("date"))).alias(
        "first_seen_date"
    )
    aggregates_df = history_df.groupBy(*table.keys).agg(
        first_seen, *sum_columns(*history_df.drop(*ledger_keys).columns)
    )
    aliases = {
        "identified_rows": "totals_visits",
        "transactions": "total_transactions",
        "revenue": "total_revenue",
    }
    _store(
        table,
        aggregates_df,
        [
            "first_seen_date",
            *(F.col(column).alias(name) for column, name in aliases.items()),
        ],
        step,
    )


def _update_group_counts(
    change: DataFrame,
    table: KeyedTable,
    ids: Mapping[str, str],
    shelf: Column,
    step: int,
) -> DataFrame:
    """Update the ledger and return the new totals and distinct counts of ``ids`` for groups affected by ``change``."""
    keys = table.keys
    clean_df = _select_clean_changes(change)
    ledger_keys = ["shelf", *keys, "counted", "id"]
    id_structs = F.array(
        *(
            F.struct(F.lit(name).alias("counted"), F.col(column).alias("id"))
            for name, column in ids.items()
        )
    )
    entries_df = clean_df.select(
        *keys, F.col("sign").alias("rows"), F.inline(id_structs)
    ).dropna(subset="id")
    entries_df = _repartition_entries(
        entries_df.withColumn("shelf", shelf), ledger_keys, change, len(ids)
    )
    new_df, prior_df = _ledger(table, ledger_keys).add(
        _sum_by_keys(entries_df, ledger_keys), step
    )

    matched_df = filter_by_keys(prior_df, new_df, ledger_keys).withColumn(
        "before", F.col("rows")
    )
    ref_counts_df = _sum_by_keys(
        new_df.withColumn("before", F.lit(0)).unionByName(matched_df), ledger_keys
    )
    distinct_delta = (F.col("rows") > 0).cast("bigint") - (F.col("before") > 0).cast(
        "bigint"
    )
    partials_df = ref_counts_df.select(
        *keys,
        *(F.when(F.col("counted") == name, distinct_delta).alias(name) for name in ids),
    )
    partials_df = partials_df.unionByName(
        clean_df.groupBy(*keys).agg(*_signed_sum_aggs()), allowMissingColumns=True
    )
    if previous_version := table.history.as_of(step - 1):
        partials_df = partials_df.unionByName(
            table.read(previous_version, clean_df.select(*keys).distinct()).select(
                *keys, f"{STATE}.*"
            )
        )
    return _sum_by_keys(partials_df, keys).fillna(0, list(ids))


def _repartition_entries(
    entries_df: DataFrame,
    keys: Sequence[str],
    change: DataFrame,
    entries_per_row: int = 1,
) -> DataFrame:
    """Repartition ledger entries (up to ``entries_per_row`` per row of ``change``) if ``keys`` includes the date.

    IDs rarely repeat within a day, so a task holds and sorts about one group per entry. Repartitioning first bounds
    the task size. Without the date, IDs repeat often and are best partially aggregated before the shuffle.
    """
    return (
        repartition_by_row_count(entries_df, entries_per_row * change.count(), *keys)
        if "date" in keys
        else entries_df
    )


def _store(
    table: KeyedTable,
    aggregates_df: DataFrame,
    output_columns: Sequence[Column | str],
    step: int,
    loads: Sequence[int] = (),
) -> None:
    state = F.struct(*aggregates_df.drop(*table.keys).columns)
    nullable_sums = {
        name: F.when(F.col(count_column) > 0, F.col(name))
        for name, (_, count_column) in _SUMS.items()
    }
    updates_df = aggregates_df.withColumns(
        {STATE: state, DELETED: F.col("rows") == 0, **nullable_sums}
    )
    table.upsert(
        updates_df.select(*table.keys, *output_columns, STATE, DELETED), step, loads
    )
    table.history.expire(KEPT_VERSIONS)


def _ledger(table: KeyedTable, keys: Sequence[str]) -> Ledger:
    return Ledger(
        table.history.spark,
        files.join(table.history.location, "ledger"),
        partial(_sum_by_keys, keys=keys),
    )


def _select_clean_changes(change: DataFrame) -> DataFrame:
    clean_df = change.filter(has_label(CLEAN)).withColumn(
        "date", day_of("visitstarttime_ts")
    )
    return clean_df.withColumnRenamed("devicecategory", "device_category")


def _signed_sum_aggs() -> list[Column]:
    measures = {
        "rows": F.lit(1),
        "identified_rows": F.isnotnull("visitid"),
        "bounce_rows": F.col("bounces") == 1,
        **{
            count_column: F.isnotnull(source_column)
            for source_column, count_column in _SUMS.values()
        },
        **{name: F.col(source_column) for name, (source_column, _) in _SUMS.items()},
    }
    return [
        F.sum(F.coalesce(F.col("sign") * value.cast("int"), F.lit(0))).alias(name)
        for name, value in measures.items()
    ]


def _sum_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*sum_columns(*rows.drop(*keys).columns))
