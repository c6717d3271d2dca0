"""Entry points that train and apply the models on a directory of feeds.

Saved models are written to ``output`` if given, otherwise to scratch space that lasts until the Spark application ends.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.feeds import FeedReader
from footfall.models import anomalies, forecast, propensity, segments, visitors
from footfall.sources.scratch import materialize, new_scratch_path
from footfall.sources.tables import read_table, write_table

VISITOR_CUTOFF = date(2024, 4, 1)


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = date(2024, 3, 1),
) -> DataFrame:
    """Train and save the purchase model on sessions before ``cutoff``, then score sessions from ``cutoff`` onwards."""
    silver = FeedReader(spark, data_dir).silver()
    model_location = output or new_scratch_path(spark, "model")
    propensity.train_propensity(silver, cutoff, model_location)
    return propensity.score_propensity(silver, cutoff, model_location)


def visitor_return_model(
    spark: SparkSession, data_dir: str, cutoff: date = VISITOR_CUTOFF
) -> DataFrame:
    """Predict the probability that each visitor seen before ``cutoff`` returns within 30 days."""
    return visitors.predict_returns(FeedReader(spark, data_dir).silver(), cutoff)


def visitor_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = VISITOR_CUTOFF
) -> DataFrame:
    """Predict log revenue over the 30 days from ``cutoff`` for each visitor seen before it."""
    return visitors.predict_revenue(FeedReader(spark, data_dir).silver(), cutoff)


def visitor_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster visitors into five segments, save the centres and scaling, and return each visitor's segment."""
    model_location = output or new_scratch_path(spark, "segments")
    profiles = materialize(
        segments.build_visitor_profiles(FeedReader(spark, data_dir).silver())
    )
    write_table(segments.fit_segments(profiles), model_location, single_file=True)
    return segments.assign_segments(profiles, read_table(spark, model_location))


def daily_traffic_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 4, 3)
) -> DataFrame:
    """Return forecast and actual daily sessions per channel for the four weeks from ``start``."""
    return forecast.forecast_traffic(FeedReader(spark, data_dir).silver(), start)


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all CLEAN sessions by anomaly score, with the main reason for each score."""
    return anomalies.anomaly_scores(FeedReader(spark, data_dir).silver())
