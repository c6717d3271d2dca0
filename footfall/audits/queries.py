"""Query entry points that run the audits against a directory of feeds."""

from pyspark.sql import DataFrame, SparkSession

from footfall.audits import loads, profiles, reconciliation
from footfall.feeds import FeedReader


def rule_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that passed, failed or could not be evaluated, per load date and validation rule."""
    return loads.rule_outcomes(FeedReader(spark, data_dir).silver())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative completeness per visit date by arrival lag in days."""
    return loads.arrival_completeness(FeedReader(spark, data_dir).silver())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and distinct counts, min/max length and the most frequent value per raw column."""
    return profiles.profile_columns(FeedReader(spark, data_dir).sessions())


def json_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in the JSON columns, with their first and last received dates."""
    return profiles.profile_json_keys(FeedReader(spark, data_dir).sessions())


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily source revenue into the published amount and the excluded amounts by reason."""
    return reconciliation.reconcile_revenue(FeedReader(spark, data_dir).silver())


def session_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain discrepancies in daily session counts between the gold tables."""
    return reconciliation.reconcile_session_counts(FeedReader(spark, data_dir).silver())


def kpi_restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the daily KPIs change after deduplicating visits and applying the correction feed."""
    reader = FeedReader(spark, data_dir)
    return reconciliation.restatement_impact(
        reader.sessions(), reader.read("session_corrections")
    )


def visit_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each visitor's visit number sequence."""
    return reconciliation.missing_visit_numbers(FeedReader(spark, data_dir).silver())
