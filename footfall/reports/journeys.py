"""Reports over each visitor's ordered session history. Exact duplicate session records are counted once."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import is_purchase
from footfall.operators.nearest import join_as_of
from footfall.operators.ordered import (
    Scan,
    last_before,
    preceding_count,
    scan_groups,
    preceding_sum,
    group_aggregate,
)
from footfall.operators.validation import clean_sessions
from footfall.sources.scratch import materialize

# Start times have day granularity, so arrival order breaks ties within a day.
SESSION_ORDER = ("visitstarttime_ts", "received_at", "record_id")


def get_visitor_histories(silver: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated CLEAN sessions with the visitor id, ``SESSION_ORDER`` columns, ``date`` and ``columns``."""
    return (
        clean_sessions(silver)
        .select("fullvisitorid", *SESSION_ORDER, "date", *columns)
        .distinct()
    )


def scan_visitor_histories(sessions: DataFrame, **scans: Scan) -> DataFrame:
    """Add a column for each of ``scans``, computed over each visitor's ordered history, regardless of its length."""
    return scan_groups(sessions, ["fullvisitorid"], SESSION_ORDER, **scans)


def running_totals(silver: DataFrame) -> DataFrame:
    """Compute each session's visit index, days since the previous visit and purchase, and running sales totals."""
    histories = scan_visitor_histories(
        get_visitor_histories(silver, "transactions", "transactionrevenue").fillna(
            0, ["transactions", "transactionrevenue"]
        ),
        visits_before=preceding_count(),
        previous_date=last_before(F.col("date")),
        purchase_date=last_before(F.when(is_purchase(), F.col("date"))),
        transactions_before=preceding_sum(F.col("transactions")),
        revenue_before=preceding_sum(F.col("transactionrevenue")),
    )
    return histories.select(
        "record_id",
        "fullvisitorid",
        F.col("date").alias("visit_date"),
        (F.col("visits_before") + 1).alias("visit_index"),
        F.datediff("date", "previous_date").alias("days_since_previous"),
        F.datediff("date", "purchase_date").alias("days_since_purchase"),
        (F.col("transactions_before") + F.col("transactions")).alias(
            "running_transactions"
        ),
        (F.col("revenue_before") + F.col("transactionrevenue")).alias(
            "running_revenue"
        ),
    )


def path_to_first_purchase(silver: DataFrame) -> DataFrame:
    """Return each buyer's first purchase with its revenue and the number of days, visits and pageviews before it."""
    histories = scan_visitor_histories(
        get_visitor_histories(
            silver, is_purchase().alias("purchase"), "pageviews", "transactionrevenue"
        ),
        first_seen_date=group_aggregate(F.min, F.col("date")),
        visits_before=preceding_count(),
        pageviews_before=preceding_sum(F.col("pageviews")),
        purchases_before=preceding_sum(F.col("purchase").cast("int")),
    )
    return histories.filter(
        F.col("purchase") & (F.col("purchases_before") == 0)
    ).select(
        "fullvisitorid",
        "first_seen_date",
        F.col("date").alias("first_purchase_date"),
        F.datediff("date", "first_seen_date").alias("days_to_purchase"),
        "visits_before",
        "pageviews_before",
        F.col("transactionrevenue").cast("bigint").alias("first_revenue"),
    )


def funnel_by_first_channel(silver: DataFrame) -> DataFrame:
    """Count visitors per acquisition channel and funnel stage: visit, browse (2+ pages), purchase, repeat purchase."""
    is_browsing = F.coalesce(F.col("pageviews") >= 2, F.lit(False))
    histories = scan_visitor_histories(
        get_visitor_histories(
            silver,
            "channelgrouping",
            is_browsing.alias("browsing"),
            is_purchase().alias("purchase"),
        ),
        first=group_aggregate(F.min, F.struct(*SESSION_ORDER, "channelgrouping")),
        browsing_before=preceding_sum(F.col("browsing").cast("int")),
    )
    has_browsed = F.col("browsing") | (F.col("browsing_before") > 0)
    return (
        histories.groupBy(
            "fullvisitorid", F.col("first.channelgrouping").alias("first_channel")
        )
        .agg(
            F.max("browsing").alias("browsed"),
            F.count_if(F.col("purchase") & has_browsed).alias("purchases"),
        )
        .groupBy("first_channel")
        .agg(
            F.count("*").alias("visitors"),
            F.count_if("browsed").alias("browsed"),
            F.count_if(F.col("purchases") >= 1).alias("bought"),
            F.count_if(F.col("purchases") >= 2).alias("bought_again"),
        )
        .withColumn("conversion_rate", F.col("bought") / F.col("visitors"))
    )


def device_transitions(silver: DataFrame) -> DataFrame:
    """Count device category transitions between a visitor's consecutive sessions, and how many end in a purchase."""
    histories = scan_visitor_histories(
        get_visitor_histories(
            silver,
            F.col("devicecategory").alias("to_category"),
            is_purchase().alias("purchase"),
        ),
        previous=last_before(F.struct("to_category")),
    )
    transition_counts = (
        histories.filter(F.col("previous").isNotNull())
        .groupBy(F.col("previous.to_category").alias("from_category"), "to_category")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("fullvisitorid").alias("visitors"),
            F.count_if("purchase").alias("purchases"),
        )
    )
    outgoing_total = group_aggregate(F.sum, F.col("transitions"))
    return (
        scan_groups(
            materialize(transition_counts),
            ["from_category"],
            ["to_category"],
            leaving=outgoing_total,
        )
        .withColumn("share", F.col("transitions") / F.col("leaving"))
        .drop("leaving")
    )


def with_last_account(
    sessions: DataFrame, logins: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Join each session record, valid or not, to its visitor's latest successful login as of ``received_at``."""
    records = sessions.select("record_id", "fullvisitorid", "received_at").distinct()
    successful_logins = logins.filter(F.col("account_id").isNotNull()).select(
        "fullvisitorid", "login_id", "login_at", "account_id"
    )
    return join_as_of(
        records,
        successful_logins.distinct(),
        "fullvisitorid",
        ("received_at", "record_id"),
        ("login_at", "login_id"),
        lookback,
    )
