"""Build the four gold tables from silver.

Duplicate rows are counted, ids are compared as exact strings, and an all-null sum is null, not 0. Spark aggregates
partially before the shuffle and partitions distinct counts by id, so a hot visitor or day does not cause task skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import (
    kpi_columns,
    performance_columns,
    sum_columns,
    additive_aggregates,
)
from footfall.operators.validation import clean_sessions, flatten

# The columns of the session fact table, in their published order.
FACT_COLUMNS = (
    "fullvisitorid",
    "visitid",
    "visitstarttime_ts",
    "visitnumber",
    "devicecategory",
    "browser",
    "operatingsystem",
    "pageviews",
    "bounces",
    "transactions",
    "transactionrevenue",
    "row_quality",
)


def daily_kpis(silver: DataFrame, **extra: Column) -> DataFrame:
    """Aggregate traffic and sales by visit date, appending the ``extra`` aggregates.

    ``total_sessions`` counts distinct visit ids, so a visit id shared by several visitors counts once.
    """
    daily_totals = (
        clean_sessions(silver)
        .groupBy("date")
        .agg(
            *distinct_count_aggs(),
            *additive_aggregates(),
            *(aggregate.alias(name) for name, aggregate in extra.items())
        )
    )
    return daily_totals.select("date", *kpi_columns(), *extra)


def visitor_summary(silver: DataFrame, **extra: Column) -> DataFrame:
    """Compute each visitor's first-seen date and lifetime totals, appending the ``extra`` aggregates.

    ``totals_visits`` counts rows with a non-null visit id; it is not a sum of the ``visits`` counter.
    """
    aggregates = {
        "first_seen_date": F.min("date"),
        "totals_visits": F.count("visitid"),
        "total_transactions": F.sum("transactions"),
        "total_revenue": F.sum("transactionrevenue"),
        **extra,
    }
    return (
        clean_sessions(silver)
        .groupBy("fullvisitorid")
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )


def device_performance(silver: DataFrame) -> DataFrame:
    """Aggregate traffic, engagement and sales by device category and browser. Unparseable devices group as null."""
    device_totals = (
        clean_sessions(silver)
        .groupBy(F.col("devicecategory").alias("device_category"), "browser")
        .agg(*distinct_count_aggs(), *additive_aggregates())
    )
    return device_totals.select("device_category", "browser", *performance_columns())


def session_facts(silver: DataFrame, *leading: str) -> DataFrame:
    """Select the ``leading`` silver columns, then ``FACT_COLUMNS``, for all sessions regardless of quality label."""
    return flatten(silver).select(*leading, *FACT_COLUMNS)


def distinct_count_aggs() -> list[Column]:
    """Return exact distinct counts for ``total_sessions`` and ``total_users``. Spark prunes any that are unused."""
    id_columns = {"total_sessions": "visitid", "total_users": "fullvisitorid"}
    return [F.count_distinct(column).alias(name) for name, column in id_columns.items()]


def summary_merge_aggs() -> list[Column]:
    """Return the aggregates that merge several visitor summary rows into one."""
    return [
        F.min("first_seen_date").alias("first_seen_date"),
        *sum_columns("totals_visits", "total_transactions", "total_revenue"),
    ]


GOLD_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "daily_kpis": daily_kpis,
    "visitor_summary": visitor_summary,
    "device_performance": device_performance,
    "session_facts": session_facts,
}
