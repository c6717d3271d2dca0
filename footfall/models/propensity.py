"""Predict which sessions end in a purchase."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import is_purchase
from footfall.functions.scalars import parse_integer
from footfall.models import logistic
from footfall.operators.validation import clean_sessions
from footfall.sources.tables import read_table, write_table

# Visit numbers above this are implausible for one person and indicate a shared cookie or a crawler.
_MAX_PERSONAL_VISITS = 100


def train_propensity(silver: DataFrame, before: date, model_location: str) -> None:
    """Fit the purchase model on sessions dated before ``before`` and save it, overwriting any existing model."""
    model = logistic.fit(
        _build_examples(silver, F.col("date") < before),
        _feature_columns(),
        F.col("purchased"),
    )
    write_table(model, model_location)


def score_propensity(silver: DataFrame, since: date, model_location: str) -> DataFrame:
    """Return ``purchased`` and the saved model's ``probability`` for each session record dated ``since`` or later."""
    model = read_table(silver.sparkSession, model_location)
    scored = logistic.with_probability(
        _build_examples(silver, F.col("date") >= since), model, _feature_columns()
    )
    return scored.select("record_id", "purchased", "probability")


def _build_examples(silver: DataFrame, date_filter: Column) -> DataFrame:
    behaviour_columns = (
        "pageviews",
        "hits",
        "bounces",
        "visitnumber",
        "channelgrouping",
        "devicecategory",
    )
    sessions = clean_sessions(silver).filter(date_filter)
    return sessions.select(
        "record_id", is_purchase().alias("purchased"), *behaviour_columns
    ).distinct()


def _feature_columns() -> logistic.Features:
    """Return acquisition and browsing features, excluding transactions and revenue to avoid target leakage."""
    pageviews = F.col("pageviews")
    visit_number = parse_integer(F.col("visitnumber"))
    log_pageviews = logistic.log_scale(pageviews)
    log_visit_number = logistic.log_scale(visit_number, steps=2)
    return {
        "depth": log_pageviews,
        "depth_curve": (log_pageviews - 2) ** 2,
        "extra_hits": logistic.log_scale(
            F.col("hits").cast("bigint") - pageviews, steps=1
        ),
        "engagement": F.when(F.col("bounces") == 1, "bounce")
        .when(pageviews > 1, "browsed")
        .otherwise("unknown"),
        "loyalty": log_visit_number,
        "loyalty_curve": (log_visit_number - 2) ** 2,
        "is_shared": visit_number > _MAX_PERSONAL_VISITS,
        "channel": F.col("channelgrouping"),
        "device": F.col("devicecategory"),
    }
