"""Customer value reports and bot detection."""

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from footfall.functions.json_text import parse_fields
from footfall.functions.measures import is_purchase, sum_columns
from footfall.functions.scalars import period_start
from footfall.operators.ordered import (
    preceding_count,
    scan_groups,
    preceding_sum,
    group_aggregate,
)
from footfall.operators.validation import clean_sessions
from footfall.schemas import build_uniform_schema
from footfall.sources.scratch import materialize, materialize_with_metric

SCORE_LEVELS = 5


def rfm_scores(silver: DataFrame, report_date: date) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value as of ``report_date``.

    Scores are quintiles based on the share of buyers who rank strictly lower, so ties get the same score. Only
    each score's lower threshold is needed, and the thresholds are computed exactly from counts per distinct value.
    """
    buyers, buyer_count = materialize_with_metric(
        clean_sessions(silver)
        .filter(is_purchase() & (F.col("date") <= report_date))
        .groupBy("fullvisitorid")
        .agg(
            F.datediff(F.lit(report_date), F.max("date")).alias("recency_days"),
            F.sum("transactions").alias("frequency"),
            F.coalesce(F.sum("transactionrevenue"), F.lit(0)).alias("monetary"),
        ),
        F.count("*"),
    )
    rfm_metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    histogram = (
        buyers.withColumns(rfm_metrics)
        .unpivot([], list(rfm_metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    thresholds = (
        scan_groups(
            histogram, ["score"], ["merit"], worse=preceding_sum(F.col("count"))
        )
        .groupBy(
            "score",
            F.expr(f"1 + {SCORE_LEVELS} * worse DIV {max(buyer_count, 1)}").alias(
                "level"
            ),
        )
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        levels_reached = [
            F.when(rfm_metrics[name] >= row.merit, row.level)
            for row in thresholds
            if row.score == name
        ]
        return F.array_max(F.array(F.lit(1), *levels_reached))

    return buyers.withColumns({name: compute_score(name) for name in rfm_metrics})


def rank_visitors_by_revenue(summary: DataFrame) -> DataFrame:
    """Rank the paying visitors in a visitor summary by descending revenue, with cumulative revenue and share."""
    revenue = F.col("total_revenue")
    paying_visitors = materialize(
        summary.filter(revenue > 0).select("fullvisitorid", revenue)
    )
    ranked = scan_groups(
        paying_visitors.withColumn("shortfall", -revenue),
        [],
        ["shortfall", "fullvisitorid"],
        ahead=preceding_count(),
        revenue_ahead=preceding_sum(revenue),
        all_revenue=group_aggregate(F.sum, revenue),
    )
    cumulative_revenue = F.col("revenue_ahead") + revenue
    return ranked.select(
        "fullvisitorid",
        revenue,
        (F.col("ahead") + 1).alias("revenue_rank"),
        cumulative_revenue.alias("cumulative_revenue"),
        (cumulative_revenue / F.col("all_revenue")).alias("cumulative_share"),
    )


def top_spenders(silver: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` visitors by revenue per month and country, with their share of that group's revenue.

    Spark applies the rank limit inside each task before the shuffle, so a dominant country does not cause skew.
    """
    country = parse_fields(F.col("geonetwork"), build_uniform_schema(["country"]))[
        "country"
    ]
    market = F.struct(
        period_start(F.col("date"), "month").alias("month_start"),
        country.alias("country"),
    )
    visitor_revenue = materialize(
        clean_sessions(silver)
        .filter(F.col("transactionrevenue") > 0)
        .groupBy(market.alias("market"), "fullvisitorid")
        .agg(F.sum("transactionrevenue").alias("revenue"))
    )
    rank_window = Window.partitionBy("market").orderBy(
        F.desc("revenue"), "fullvisitorid"
    )
    ranked = visitor_revenue.withColumn(
        "revenue_rank", F.row_number().over(rank_window)
    )
    market_totals = visitor_revenue.groupBy("market").agg(
        F.sum("revenue").alias("market_revenue")
    )
    return (
        ranked.filter(F.col("revenue_rank") <= places)
        .join(market_totals, "market")
        .withColumn("revenue_share", F.col("revenue") / F.col("market_revenue"))
        .select("market.*", "revenue_rank", "fullvisitorid", "revenue", "revenue_share")
    )


def suspected_robots(silver: DataFrame, min_daily_sessions: int = 20) -> DataFrame:
    """Return visitors with at least ``min_daily_sessions`` distinct records on any day, with their traffic share."""
    per_visitor = (
        clean_sessions(silver)
        .select("record_id", "fullvisitorid", "date", "bounces", "transactions")
        .distinct()
        .groupBy("fullvisitorid", "date")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("bounces") == 1).alias("bounced"),
            *sum_columns("transactions"),
        )
        .groupBy("fullvisitorid")
        .agg(
            F.min_by("date", F.struct(-F.col("sessions"), "date")).alias("peak_date"),
            F.max("sessions").alias("peak_sessions"),
            F.count("*").alias("active_days"),
            *sum_columns("sessions", "bounced", "transactions"),
        )
    )
    traffic_observation = Observation()
    observed = per_visitor.observe(traffic_observation, *sum_columns("sessions"))
    return materialize(
        observed.filter(F.col("peak_sessions") >= min_daily_sessions)
    ).select(
        "fullvisitorid",
        "peak_date",
        "peak_sessions",
        "sessions",
        "active_days",
        (F.col("bounced") / F.col("sessions")).alias("bounce_share"),
        F.coalesce("transactions", F.lit(0)).alias("transactions"),
        (F.col("sessions") / (traffic_observation.get.get("sessions") or 1)).alias(
            "traffic_share"
        ),
    )
