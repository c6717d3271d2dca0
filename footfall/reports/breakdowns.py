"""Traffic, engagement and sales by device and by marketing source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.json_text import parse_fields
from footfall.functions.measures import (
    ADDITIVE_MEASURES,
    is_purchase,
    performance_columns,
    positive_or_zero,
    sum_columns,
    additive_aggregates,
)
from footfall.functions.scalars import period_start
from footfall.operators.lookup import join_lookup
from footfall.operators.marts import distinct_count_aggs
from footfall.operators.ordered import scan_groups, preceding_sum, group_aggregate
from footfall.operators.validation import clean_sessions
from footfall.schemas import DEVICE_COLUMNS, SOURCE_KEYS, build_uniform_schema
from footfall.sources.scratch import materialize


def device_subtotals(silver: DataFrame) -> DataFrame:
    """Build a cube of device performance over category, browser and operating system, with exact user counts.

    ``rolled_up`` is the grouping id, which distinguishes a subtotal's null from an unknown value. Its bits mark the
    rolled-up dimensions: 4 for category, 2 for browser and 1 for operating system.
    """
    keys = ("device_category", "browser", "operating_system")
    per_visitor = materialize(
        clean_sessions(silver)
        .withColumnsRenamed(
            {"devicecategory": "device_category", "operatingsystem": "operating_system"}
        )
        .groupBy("fullvisitorid", *keys)
        .agg(*additive_aggregates())
    )
    # Most visitors have one device and count once in each of its subtotals, so only multi-device visitor ids
    # need to be expanded into all eight grouping sets.
    multi_device_visitors = (
        per_visitor.groupBy("fullvisitorid")
        .agg(F.count("*").alias("devices"))
        .filter(F.col("devices") > 1)
    )
    pre_aggregated = (
        join_lookup(per_visitor, multi_device_visitors, ["fullvisitorid"], "left")
        .withColumn("switcher", F.when(F.col("devices") > 1, F.col("fullvisitorid")))
        .groupBy("switcher", *keys)
        .agg(
            F.count_if(F.col("switcher").isNull()).alias("loyal_users"),
            *sum_columns(*ADDITIVE_MEASURES),
        )
    )
    total_users = (F.sum("loyal_users") + F.count_distinct("switcher")).alias(
        "total_users"
    )
    return (
        pre_aggregated.cube(*keys)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            total_users,
            *sum_columns(*ADDITIVE_MEASURES),
        )
        .select("rolled_up", *keys, *performance_columns())
    )


def source_performance(silver: DataFrame) -> DataFrame:
    """Compute performance measures and conversion rate per channel, source, medium and campaign."""
    traffic_source = parse_fields(
        F.col("trafficsource"), build_uniform_schema(SOURCE_KEYS)
    )
    return (
        clean_sessions(silver)
        .withColumn("origin", traffic_source)
        .groupBy(
            "channelgrouping", *(F.col("origin")[key].alias(key) for key in SOURCE_KEYS)
        )
        .agg(
            *distinct_count_aggs(),
            *additive_aggregates(),
            (F.count_if(is_purchase()) / F.count("*")).alias("conversion_rate"),
        )
        .select(
            "channelgrouping", *SOURCE_KEYS, *performance_columns(), "conversion_rate"
        )
    )


def monthly_revenue_bridge(silver: DataFrame) -> DataFrame:
    """Decompose each channel's month-over-month revenue change, for consecutive months that both have sessions.

    ``after_traffic`` is the revenue if only the session count had changed, and ``after_conversion`` if the conversion
    rate had changed too. The remaining change is due to average order value.
    """
    revenue = positive_or_zero("transactionrevenue")
    measures = ("sessions", "purchases", "revenue")
    is_previous = F.col("months_later") == 1
    month = period_start(F.col("date"), "month").alias("month")
    monthly = materialize(
        clean_sessions(silver)
        .groupBy(month, "channelgrouping")
        .agg(F.count("*"), F.count_if(revenue > 0), F.sum(revenue))
        .toDF("month", "channelgrouping", *measures)
    )
    period_conditions = {"previous_": is_previous, "": ~is_previous}
    period_measures = {
        prefix + name: F.when(condition, F.col(name)).otherwise(0)
        for name in measures
        for prefix, condition in period_conditions.items()
    }
    month_over_month = (
        monthly.withColumn("months_later", F.explode(F.lit([0, 1])))
        .groupBy(
            F.add_months("month", "months_later").alias("month_start"),
            "channelgrouping",
        )
        .agg(*(F.sum(amount).alias(name) for name, amount in period_measures.items()))
    )
    comparable_months = (
        monthly.select("month")
        .intersect(monthly.select(F.add_months("month", 1)))
        .toDF("month_start")
    )

    def scale_previous_revenue(name: str) -> Column:
        return F.try_divide(
            F.col("previous_revenue").cast("double") * F.col(name), f"previous_{name}"
        )

    bridge_steps = [
        scale_previous_revenue("sessions").alias("after_traffic"),
        scale_previous_revenue("purchases").alias("after_conversion"),
    ]
    return month_over_month.join(F.broadcast(comparable_months), "month_start").select(
        *month_over_month.drop("revenue").columns, *bridge_steps, "revenue"
    )


def monthly_drift(
    silver: DataFrame, fields: Sequence[str] = DEVICE_COLUMNS
) -> DataFrame:
    """Measure each field's month-over-month distribution drift and count the values that appeared or disappeared.

    ``distance`` is the total variation distance: 0 for identical distributions, 1 for no value in common.
    """
    group_keys = ["field_name", "month_start"]
    current_count = F.col("now")
    previous_count = F.col("before")
    counts = (
        clean_sessions(silver)
        .groupBy(period_start(F.col("date"), "month").alias("month"), *fields)
        .count()
        .unpivot(["month", "count"], list(fields), "field_name", "value")
        .withColumn("months_later", F.explode(F.lit([0, 1])))
        .groupBy(
            "field_name",
            F.add_months("month", "months_later").alias("month_start"),
            "value",
        )
        .agg(
            F.sum(
                F.when(F.col("months_later") == 0, F.col("count")).otherwise(0)
            ).alias("now"),
            F.sum(
                F.when(F.col("months_later") == 1, F.col("count")).otherwise(0)
            ).alias("before"),
        )
    )
    counts_with_totals = scan_groups(
        materialize(counts),
        group_keys,
        ["value"],
        all_now=group_aggregate(F.sum, current_count),
        all_before=group_aggregate(F.sum, previous_count),
    )
    share_diff = F.abs(
        current_count / F.col("all_now") - previous_count / F.col("all_before")
    )
    return (
        counts_with_totals.filter((F.col("all_now") > 0) & (F.col("all_before") > 0))
        .groupBy(*group_keys)
        .agg(
            F.least(F.sum(share_diff) / 2, F.lit(1.0)).alias("distance"),
            F.count_if(previous_count == 0).alias("new_values"),
            F.count_if(current_count == 0).alias("lost_values"),
        )
    )


def exact_percentiles(
    silver: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute nearest-rank percentiles of pageviews, hits and purchase revenue per month and device category.

    Uses cumulative counts over each group's distinct values, so no task has to hold a whole group in memory.
    """
    group_keys = ["month_start", "device_category", "metric"]
    histogram = (
        clean_sessions(silver)
        .select(
            period_start(F.col("date"), "month").alias("month_start"),
            F.col("devicecategory").alias("device_category"),
            "pageviews",
            "hits",
            F.when(F.col("transactionrevenue") > 0, F.col("transactionrevenue")).alias(
                "revenue"
            ),
        )
        .unpivot(group_keys[:2], ["pageviews", "hits", "revenue"], "metric", "value")
        .filter(F.col("value").isNotNull())
        .groupBy(*group_keys, F.col("value").cast("bigint").alias("value"))
        .count()
    )
    row_count = F.col("count")
    ranked = scan_groups(
        materialize(histogram),
        group_keys,
        ["value"],
        below=preceding_sum(row_count),
        size=group_aggregate(F.sum, row_count),
    )
    return ranked.groupBy(*group_keys).agg(
        F.sum(row_count).alias("value_count"),
        *(
            F.min(
                F.when(
                    (F.col("below") + row_count) * 100 >= F.col("size") * p,
                    F.col("value"),
                )
            ).alias(f"p{p}")
            for p in percentiles
        ),
        F.max("value").alias("max_value"),
    )
