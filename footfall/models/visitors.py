"""Predict the behaviour of existing visitors in the days after a cut-off.

The models train on earlier cut-offs whose labels are fully observed by the prediction cut-off. This prevents data
leakage: sessions on or after that cut-off only supply the actual outcome returned alongside each prediction.

``training_cutoffs`` is the number of earlier cut-offs, spaced one horizon apart, and so the maximum number of labelled
examples per visitor. Each example's features cover the visitor's full history before its cut-off.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import positive_or_zero
from footfall.models import logistic
from footfall.operators.skew import repartition_by_row_count
from footfall.operators.validation import clean_sessions
from footfall.sources.scratch import materialize, materialize_with_metric


def predict_returns(
    silver: DataFrame, cutoff: date, horizon_days: int = 30, training_cutoffs: int = 2
) -> DataFrame:
    """Return each existing visitor's ``probability`` of a session within the horizon, and whether they ``returned``."""
    training_df, scoring_df = _build_visitor_features(
        silver, cutoff, horizon_days, training_cutoffs
    )
    return _fit_and_predict(training_df, scoring_df, F.col("returned")).select(
        "fullvisitorid", "recency_days", "returned", "probability"
    )


def predict_revenue(
    silver: DataFrame, cutoff: date, horizon_days: int = 30, training_cutoffs: int = 2
) -> DataFrame:
    """Return each existing visitor's expected ln(1 + revenue) within the horizon, with past and actual revenue.

    Log revenue varies little among buyers compared with the gap between buyers and non-buyers, so the prediction is
    the purchase probability times the mean log revenue of buyers.
    """
    training_df, scoring_df = _build_visitor_features(
        silver, cutoff, horizon_days, training_cutoffs
    )
    is_buyer = F.col("actual_revenue") > 0
    mean_buyer_log_revenue = (
        training_df.filter(is_buyer).agg(F.avg(F.log1p("actual_revenue"))).first()[0]
        or 0.0
    )
    return _fit_and_predict(training_df, scoring_df, is_buyer).select(
        "fullvisitorid",
        "past_revenue",
        "actual_revenue",
        (F.col("probability") * mean_buyer_log_revenue).alias("predicted_log_revenue"),
    )


def _fit_and_predict(
    training_df: DataFrame, scoring_df: DataFrame, label: Column
) -> DataFrame:
    recency = logistic.log_scale("recency_days")
    features = {
        "recency": recency,
        "recency_curve": (recency - 3) ** 2,
        "sessions": logistic.log_scale("sessions"),
        "came_back": F.col("first_date") < F.col("last_date"),
        "pageviews": logistic.log_scale("pageviews", steps=2),
        "purchases": logistic.log_scale("purchases"),
    }
    return logistic.with_probability(
        scoring_df, logistic.fit(training_df, features, label), features
    )


def _build_visitor_features(
    silver: DataFrame, cutoff: date, horizon_days: int, training_cutoffs: int
) -> tuple[DataFrame, DataFrame]:
    """Return existing visitors' features and labels as two DataFrames: at the training cut-offs and at ``cutoff``."""
    cutoffs = [
        cutoff - timedelta(days=horizon_days * lag)
        for lag in range(training_cutoffs + 1)
    ]
    is_past = F.col("date") < F.col("cutoff")
    revenue = F.col("revenue")
    columns = [
        "record_id",
        "fullvisitorid",
        "date",
        "pageviews",
        positive_or_zero("transactionrevenue").alias("revenue"),
    ]
    sessions, row_count = materialize_with_metric(
        clean_sessions(silver).select(*columns), F.count("*")
    )
    # Spark sizes partitions by shuffle bytes, but each narrow row expands into a wide aggregation buffer per cut-off.
    snapshots = materialize(
        repartition_by_row_count(sessions, row_count, *sessions.columns)
        .distinct()
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .filter(F.datediff("date", "cutoff") < horizon_days)
        .groupBy("fullvisitorid", "cutoff")
        .agg(
            F.min(F.when(is_past, F.col("date"))).alias("first_date"),
            F.max(F.when(is_past, F.col("date"))).alias("last_date"),
            F.count_if(is_past).alias("sessions"),
            F.sum(F.when(is_past, F.col("pageviews"))).alias("pageviews"),
            F.count_if(is_past & (revenue > 0)).alias("purchases"),
            F.sum(F.when(is_past, revenue).otherwise(0)).alias("past_revenue"),
            F.max(~is_past).alias("returned"),
            F.sum(F.when(is_past, 0).otherwise(revenue)).alias("actual_revenue"),
        )
        .filter(F.col("sessions") > 0)
        .withColumn("recency_days", F.datediff("cutoff", "last_date"))
    )
    return snapshots.filter(F.col("cutoff") < cutoff), snapshots.filter(
        F.col("cutoff") == cutoff
    )
