"""Time-series reports on traffic and sales."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.measures import (
    ADDITIVE_MEASURES,
    kpi_columns,
    sum_columns,
    additive_aggregates,
)
from footfall.functions.scalars import period_start, explode_periods
from footfall.operators.marts import distinct_count_aggs
from footfall.operators.ordered import scan_groups, group_aggregate
from footfall.operators.validation import clean_sessions


def kpis_by_period(
    silver: DataFrame, grains: Sequence[str] = ("week", "month", "quarter", "all")
) -> DataFrame:
    """Roll up the daily KPI measures to each grain, with exact distinct counts per period.

    An id is counted on its first active date in a period. This is derived from the id's previous active date, so
    the per-id work is independent of the number of grains.
    """
    is_first_in_period = F.col("previous_date").isNull() | (
        F.col("previous_date") < F.col("period_start")
    )

    def count_distinct_ids(id_column: str) -> Column:
        return F.sum(
            F.when(
                (F.col("counted") == id_column) & is_first_in_period, F.col("ids")
            ).otherwise(0)
        )

    return (
        _count_ids_by_previous_date(
            clean_sessions(silver), ["visitid", "fullvisitorid"]
        )
        .select("*", explode_periods(F.col("date"), grains))
        .groupBy("grain", "period_start")
        .agg(
            F.count_if(F.col("counted") == "date").alias("active_days"),
            count_distinct_ids("visitid").alias("total_sessions"),
            count_distinct_ids("fullvisitorid").alias("total_users"),
            *sum_columns(*ADDITIVE_MEASURES),
        )
        .select("grain", "period_start", "active_days", *kpi_columns())
    )


def active_users(silver: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active visitors, stickiness and 7-day revenue for each day with traffic.

    A visitor is counted on their first active date in a window, so only daily counts are exploded across windows.
    """
    age = F.col("age")

    def count_active_users(window_days: int) -> Column:
        is_first_in_window = F.col("previous_date").isNull() | (
            F.datediff("window_end", "previous_date") >= window_days
        )
        should_count = (
            (F.col("counted") == "fullvisitorid")
            & (age < window_days)
            & is_first_in_window
        )
        return F.sum(F.when(should_count, F.col("ids"))).alias(f"users_{window_days}d")

    return (
        _count_ids_by_previous_date(clean_sessions(silver), ["fullvisitorid"])
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(27))))
        .withColumn("window_end", F.date_add("date", age))
        .groupBy("window_end")
        .agg(
            count_active_users(1),
            count_active_users(7),
            count_active_users(28),
            F.sum(F.when(age < 7, F.col("revenue"))).alias("revenue_7d"),
        )
        .filter(F.col("users_1d").isNotNull())
        .select(
            F.col("window_end").alias("date"),
            "users_1d",
            "users_7d",
            "users_28d",
            (F.col("users_1d") / F.col("users_28d")).alias("stickiness"),
            "revenue_7d",
        )
    )


def kpis_by_visitor_type(silver: DataFrame) -> DataFrame:
    """Compute daily KPIs by visitor type: ``new`` on a visitor's first day and ``returning`` afterwards."""
    visits = (
        clean_sessions(silver)
        .groupBy("fullvisitorid", "date", "visitid")
        .agg(*additive_aggregates())
    )
    with_first_date = scan_groups(
        visits,
        ["fullvisitorid"],
        ["date", "visitid"],
        first_date=group_aggregate(F.min, F.col("date")),
    )
    visitor_type = F.when(F.col("date") == F.col("first_date"), "new").otherwise(
        "returning"
    )
    return (
        with_first_date.groupBy("date", visitor_type.alias("visitor_type"))
        .agg(*distinct_count_aggs(), *sum_columns(*ADDITIVE_MEASURES))
        .select("date", "visitor_type", *kpi_columns())
    )


def unusual_days(silver: DataFrame, report_date: date) -> DataFrame:
    """Flag anomalies in daily session counts up to ``report_date``.

    The baseline is the median for the same weekday over the previous four weeks. More than twice the baseline is a
    ``spike`` and less than half is a ``drop``. Days with no sessions are included if their baseline is positive, so
    outages are also detected.
    """
    daily_counts = clean_sessions(silver).groupBy("date").count()
    lagged_counts = [
        F.sum(F.when(F.col("weeks") == lag, F.col("count")).otherwise(0))
        for lag in range(5)
    ]
    sessions = F.col("sessions")
    prior_counts = F.col("earlier")
    baseline = F.col("baseline")
    status = (
        F.when(F.size(F.array_remove(prior_counts, 0)) < 3, "no_baseline")
        .when(sessions > 2 * baseline, "spike")
        .when(sessions < baseline / 2, "drop")
        .otherwise("normal")
    )
    return (
        daily_counts.withColumn("weeks", F.explode(F.sequence(F.lit(0), F.lit(4))))
        .groupBy(F.date_add("date", 7 * F.col("weeks")).alias("date"))
        .agg(
            lagged_counts[0].alias("sessions"),
            F.sort_array(F.array(*lagged_counts[1:])).alias("earlier"),
        )
        .withColumn("baseline", (prior_counts[1] + prior_counts[2]) / 2)
        .filter((F.col("date") <= report_date) & ((sessions > 0) | (baseline > 0)))
        .select("date", sessions, baseline, status.alias("status"))
    )


def weekly_cohorts(silver: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per visitor by cohort (week of first visit) and week offset.

    Sessions are pre-aggregated to one row per visitor and week, so the number of weeks bounds every window partition.
    """
    visitor_weeks = (
        clean_sessions(silver)
        .groupBy("fullvisitorid", period_start(F.col("date"), "week").alias("week"))
        .agg(F.coalesce(F.sum("transactionrevenue"), F.lit(0)).alias("revenue"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("fullvisitorid"))
        )
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("week_offset")
    cohort_size = F.first("active_visitors").over(cohort_window)
    return (
        visitor_weeks.groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(F.count("*").alias("active_visitors"), *sum_columns("revenue"))
        .select(
            "cohort_week",
            "week_offset",
            cohort_size.alias("cohort_size"),
            "active_visitors",
            (F.col("active_visitors") / cohort_size).alias("retention"),
            "revenue",
            (F.sum("revenue").over(cohort_window) / cohort_size).alias(
                "cumulative_revenue_per_visitor"
            ),
        )
    )


def _count_ids_by_previous_date(
    sessions: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Count distinct ``ids`` by id column (``counted``), ``date`` and previous active date (``previous_date``).

    Exact distinct counts for any date range can be derived from the result. Both its size and each id's window
    partition are bounded by the number of dates. Rows with ``counted`` = ``date`` hold the daily additive measures.
    """
    counted_column = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in id_columns), F.lit("date")
    )
    is_daily_total = F.col("counted") == "date"
    daily_ids = (
        sessions.groupingSets(
            [["date"], *(["date", name] for name in id_columns)], "date", *id_columns
        )
        .agg(counted_column.alias("counted"), *additive_aggregates())
        .withColumns(
            {
                "id": F.coalesce(*id_columns),
                **{
                    name: F.when(is_daily_total, F.col(name))
                    for name in ADDITIVE_MEASURES
                },
            }
        )
        .filter(is_daily_total | F.col("id").isNotNull())
    )
    # Visit ids share a common prefix, so using a hash as the leading key speeds up the sort.
    id_window = Window.partitionBy(F.xxhash64("id"), "id", "counted").orderBy("date")
    return (
        daily_ids.withColumn("previous_date", F.lag("date").over(id_window))
        .groupBy("counted", "date", "previous_date")
        .agg(F.count("*").alias("ids"), *sum_columns(*ADDITIVE_MEASURES))
    )
