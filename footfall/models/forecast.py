"""Forecast daily sessions per marketing channel."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.validation import clean_sessions
from footfall.sources.scratch import materialize_with_metric

# Daily session count at which a channel's own weekday pattern and the site-wide pattern are weighted equally.
_TRUSTED_SESSIONS = 400


def forecast_traffic(
    silver: DataFrame, start: date, days: int = 28, half_life_weeks: float = 4.0
) -> DataFrame:
    """Return ``forecast_sessions`` and ``actual_sessions`` per channel for ``days`` days from ``start``.

    Only channels seen before ``start`` are included. Each forecast is the weighted median for that weekday over all
    weeks before ``start``, which is robust to campaigns and outages. Weights halve every ``half_life_weeks``, and
    days without sessions count as 0. Medians of low-volume channels are noisy, so they are shrunk towards the
    channel's share of the site-wide median.
    """
    offset = F.col("offset")
    decay = 0.5 ** (1 / half_life_weeks)
    # Wrap the channel in a struct to make the join key null-safe.
    keys = [
        F.struct("channelgrouping").alias("channel"),
        F.datediff("date", F.lit(start)).alias("offset"),
    ]
    daily_counts, min_offset = materialize_with_metric(
        clean_sessions(silver).groupBy(*keys).count(), F.min("offset")
    )
    total_weight = (1 - decay ** max(-(min_offset // 7), 0)) / (1 - decay)
    history = daily_counts.filter(offset < 0).withColumns(
        {
            "weekday": F.pmod(offset, F.lit(7)),
            "weight": F.pow(F.lit(decay), F.floor((-1 - offset) / 7)),
        }
    )

    site_daily_counts = history.groupBy("offset", "weekday", "weight").agg(
        F.sum("count").alias("count")
    )
    site_stats = _weekday_medians(
        site_daily_counts.withColumn("channel", F.lit("all")), total_weight
    ).first()
    site_medians = [
        float(site_stats.medians.get(weekday, 0)) if site_stats else 0.0
        for weekday in range(7)
    ]
    channel_share = F.coalesce(
        F.try_divide("recent", F.lit(site_stats.recent if site_stats else 0.0)),
        F.lit(0.0),
    )

    pooled = F.lit(site_medians)[offset % 7] * channel_share
    channel_weight = pooled / (pooled + _TRUSTED_SESSIONS)
    horizon = _weekday_medians(history, total_weight).withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    return horizon.join(daily_counts, ["channel", "offset"], "left").select(
        "channel.channelgrouping",
        F.date_add(F.lit(start), offset).alias("date"),
        _zero_if_null(F.col("count")).alias("actual_sessions"),
        (
            channel_weight * _zero_if_null(F.try_element_at("medians", offset % 7))
            + (1 - channel_weight) * pooled
        ).alias("forecast_sessions"),
    )


def _weekday_medians(days: DataFrame, total_weight: float) -> DataFrame:
    """Return each channel's map of weighted ``medians`` by weekday and its weighted session total as ``recent``.

    The median is the first count, in descending order, whose cumulative weight reaches half of ``total_weight``, so
    missing days do not need to be zero-filled. Each window partition holds at most one row per calendar week.
    """
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("channel", "weekday").orderBy(F.desc("count"))
    )
    return (
        days.withColumn("reached", cumulative_weight)
        .groupBy("channel", "weekday")
        .agg(
            _zero_if_null(
                F.max(F.when(F.col("reached") >= total_weight / 2, F.col("count")))
            ).alias("median"),
            F.sum(F.col("weight") * F.col("count")).alias("recent"),
        )
        .groupBy("channel")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("weekday", "median"))).alias(
                "medians"
            ),
            F.sum("recent").alias("recent"),
        )
    )


def _zero_if_null(count: Column) -> Column:
    return F.coalesce(count, F.lit(0))
