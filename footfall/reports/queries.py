"""Entry points that run each report on a directory of feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.feeds import FeedReader
from footfall.operators.marts import visitor_summary
from footfall.reports import (
    attribution,
    breakdowns,
    customers,
    estimates,
    identity,
    journeys,
    traffic,
)
from footfall.sources.scratch import new_scratch_path
from footfall.sources.tables import read_table, write_table

REPORT_DATE = date(2024, 4, 30)


def period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly, monthly, quarterly and all-time KPIs."""
    return traffic.kpis_by_period(FeedReader(spark, data_dir).silver())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active visitor counts, with stickiness and trailing revenue."""
    return traffic.active_users(FeedReader(spark, data_dir).silver())


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs for new (first-day) and returning visitors."""
    return traffic.kpis_by_visitor_type(FeedReader(spark, data_dir).silver())


def traffic_anomalies(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Detect spikes, drops and outages in daily traffic up to ``report_date``."""
    return traffic.unusual_days(FeedReader(spark, data_dir).silver(), report_date)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by week of first visit."""
    return traffic.weekly_cohorts(FeedReader(spark, data_dir).silver())


def device_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate device performance by category, browser and operating system, with all subtotals."""
    return breakdowns.device_subtotals(FeedReader(spark, data_dir).silver())


def traffic_source_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, engagement, conversion and sales by channel, source, medium and campaign."""
    return breakdowns.source_performance(FeedReader(spark, data_dir).silver())


def device_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the browser, operating system and device category distributions."""
    return breakdowns.monthly_drift(FeedReader(spark, data_dir).silver())


def engagement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of pageviews, hits and revenue per month and device category."""
    return breakdowns.exact_percentiles(FeedReader(spark, data_dir).silver())


def session_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session with its visit index and the visitor's running totals."""
    return journeys.running_totals(FeedReader(spark, data_dir).silver())


def first_purchase_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days, visits and pageviews before each buyer's first purchase."""
    return journeys.path_to_first_purchase(FeedReader(spark, data_dir).silver())


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors per acquisition channel at each funnel stage: visit, browse, purchase, repeat purchase."""
    return journeys.funnel_by_first_channel(FeedReader(spark, data_dir).silver())


def device_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count device category transitions between consecutive sessions."""
    return journeys.device_transitions(FeedReader(spark, data_dir).silver())


def session_account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session with the account its visitor last logged in to within the preceding 30 days."""
    feeds = FeedReader(spark, data_dir)
    return journeys.with_last_account(feeds.sessions(), feeds.read("visitor_logins"))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to channels using first-touch, last-touch and linear models with a 30-day lookback."""
    return attribution.touch_attribution(FeedReader(spark, data_dir).silver())


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to channels by their removal effect."""
    return attribution.removal_effects(FeedReader(spark, data_dir).silver())


def visitor_rfm(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5 as of ``report_date``."""
    return customers.rfm_scores(FeedReader(spark, data_dir).silver(), report_date)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank paying visitors by lifetime revenue, with their cumulative revenue share."""
    return customers.rank_visitors_by_revenue(
        visitor_summary(FeedReader(spark, data_dir).silver())
    )


def top_visitors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-spending visitors per month and country."""
    return customers.top_spenders(FeedReader(spark, data_dir).silver())


def robot_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected bots: visitors with implausibly high daily session counts."""
    return customers.suspected_robots(FeedReader(spark, data_dir).silver())


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each visitor id that has logged in to a person."""
    return identity.stitch_visitors(FeedReader(spark, data_dir).read("visitor_logins"))


def person_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the visitor summary by person, without linking identities through public devices."""
    feeds = FeedReader(spark, data_dir)
    return identity.summarize_by_person(
        visitor_summary(feeds.silver()), feeds.read("visitor_logins")
    )


def approx_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs with approximate session and user counts."""
    return estimates.estimated_daily_kpis(FeedReader(spark, data_dir).silver())


def approx_user_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily visitor sketches to ``output`` and estimate weekly, monthly and total reach from them."""
    location = output or new_scratch_path(spark, "sketches")
    write_table(
        estimates.build_daily_user_sketches(FeedReader(spark, data_dir).silver()),
        location,
    )
    return estimates.estimate_reach_by_period(read_table(spark, location))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase revenue quantiles per device category and browser."""
    return estimates.revenue_quantiles(FeedReader(spark, data_dir).silver())


def approx_heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: visitor ids that account for at least 0.1% of raw sessions."""
    return estimates.heavy_visitors(FeedReader(spark, data_dir).sessions())


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the visitor overlap between each pair of channels."""
    return estimates.channel_overlap(FeedReader(spark, data_dir).silver())


def visitor_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of visitors with their full histories."""
    return estimates.sample_visitors(FeedReader(spark, data_dir).silver())


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each channel's month-over-month revenue change into traffic, conversion and purchase value effects."""
    return breakdowns.monthly_revenue_bridge(FeedReader(spark, data_dir).silver())


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate journeys, buyers and revenue for each channel sequence that leads to a purchase."""
    return attribution.purchase_paths(FeedReader(spark, data_dir).silver())
