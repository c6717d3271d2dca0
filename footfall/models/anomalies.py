"""Detect anomalous sessions among those that pass every data quality rule.

The score is histogram-based (Goldstein and Dengel, "Histogram-based Outlier Score", KI 2012). Several features are
conditioned on a context feature, so a few seconds on the site is normal for one pageview but anomalous for fifty.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.json_text import parse_fields
from footfall.functions.measures import positive_or_zero
from footfall.functions.scalars import day_of, parse_integer
from footfall.operators.lookup import join_lookup
from footfall.operators.ordered import preceding_count, scan_groups
from footfall.operators.validation import clean_sessions
from footfall.schemas import build_uniform_schema
from footfall.sources.scratch import materialize, materialize_with_metric

# Maps each session feature to the feature it is conditioned on, if any.
FEATURE_CONTEXTS = {
    "pageviews": None,
    "hits": "pageviews",
    "seconds_on_site": "pageviews",
    "transactions": "pageviews",
    "revenue": "transactions",
    "visit_number": None,
    "clock": None,
    "device": None,
}

# The other features are bucketed numbers with fewer than 70 values each, so their model rows can be broadcast.
_FREE_TEXT_FEATURE = "device"

_SESSION_COLUMNS = ("record_id", "fullvisitorid", "visit_date")


def anomaly_scores(silver: DataFrame) -> DataFrame:
    """Fit a frequency model on ``silver`` and rank the same sessions by anomaly score."""
    features = materialize(build_session_features(silver))
    return rank_anomalies(features, materialize(fit_frequency_model(features)))


def build_session_features(silver: DataFrame) -> DataFrame:
    """Return deduplicated CLEAN records, with each feature as a readable bucket such as ``8+`` or ``missing``."""
    time_on_site = parse_fields(F.col("totals"), build_uniform_schema(["timeOnSite"]))[
        "timeOnSite"
    ]
    numeric_features = {
        "pageviews": F.col("pageviews"),
        "hits": F.col("hits"),
        "seconds_on_site": parse_integer(F.col("time_on_site")),
        "transactions": positive_or_zero("transactions"),
        "revenue": positive_or_zero("transactionrevenue"),
        "visit_number": parse_integer(F.col("visitnumber")),
    }
    days_late = F.datediff(day_of("received_at"), "date")
    clock_skew = (
        F.when(days_late < 0, "ahead")
        .when(days_late > 365, "far behind")
        .otherwise("plausible")
        .alias("clock")
    )
    device_parts = [
        F.coalesce(name, F.lit("missing"))
        for name in ("devicecategory", "operatingsystem", "browser")
    ]
    return (
        clean_sessions(silver)
        .withColumns({"visit_date": F.col("date"), "time_on_site": time_on_site})
        .withColumns(numeric_features)
        .select(
            *_SESSION_COLUMNS,
            *map(_power_of_two_bucket, numeric_features),
            clock_skew,
            F.concat_ws(" / ", *device_parts).alias("device"),
        )
        .distinct()
    )


def fit_frequency_model(features: DataFrame) -> DataFrame:
    """Compute the ``sessions`` count and ``surprise`` for each feature (``aspect``), ``context`` and ``value``.

    The surprise is the negative log of the fraction of the context's sessions whose value is at least this rare.
    This makes it comparable between a feature with two common values and one with fifty.
    """
    value_counts = materialize(
        features.select(F.inline(F.array(*map(_feature_struct, FEATURE_CONTEXTS))))
        .groupBy("aspect", "context", "value")
        .agg(F.count("*").alias("sessions"))
    )
    # Values with the same count share a row, so a context of n sessions has fewer than sqrt(2n) rows.
    frequencies = value_counts.groupBy("aspect", "context", "sessions").agg(
        F.sum("sessions").alias("mass")
    )
    context_window = Window.partitionBy("aspect", "context")
    surprise = F.log(
        F.sum("mass").over(context_window)
        / F.sum("mass").over(context_window.orderBy("sessions"))
    )
    surprise_scores = frequencies.withColumn("surprise", surprise).drop("mass")
    return value_counts.join(
        F.broadcast(surprise_scores), ["aspect", "context", "sessions"]
    )


def rank_anomalies(
    features: DataFrame, model: DataFrame, outlier_fraction: float = 0.01
) -> DataFrame:
    """Return each session with its ``anomaly_score`` and ``anomaly_rank``, where rank 1 is the most anomalous.

    The score is the L2 norm of the per-feature surprises, so one extreme value outweighs many mildly unusual ones.
    ``main_reason`` describes the highest-scoring feature, and ``is_unusual`` flags the top ``outlier_fraction``.
    """
    unseen_surprise = model.agg(F.log(2 * F.max("sessions"))).first()[0] or 0.0
    contributions = []
    for feature, context in FEATURE_CONTEXTS.items():
        lookup = model.filter(F.col("aspect") == feature)
        lookup = lookup.select(
            F.struct("aspect", "context", "value").alias("pattern"), "surprise"
        )
        features = features.withColumn("pattern", _feature_struct(feature))
        if feature == _FREE_TEXT_FEATURE:
            features = join_lookup(features, lookup, ["pattern"], "left")
        else:
            features = features.join(F.broadcast(lookup), "pattern", "left")
        features = features.withColumn(
            f"{feature}_surprise", F.coalesce("surprise", F.lit(unseen_surprise))
        ).drop("surprise")
        reason_parts = [
            F.lit(feature),
            feature,
            *([F.lit(f"with {context}"), context] if context else []),
        ]
        contributions.append(
            F.struct(
                F.col(f"{feature}_surprise").alias("size"),
                F.concat_ws(" ", *reason_parts).alias("reason"),
            )
        )

    score = F.sqrt(sum(contribution["size"] ** 2 for contribution in contributions))
    reason = F.greatest(*contributions)["reason"]
    scored, session_count = materialize_with_metric(
        features.select(
            *_SESSION_COLUMNS, score.alias("anomaly_score"), reason.alias("main_reason")
        ),
        F.count("*"),
    )
    with_sort_key = scored.withColumn("ordinariness", -F.col("anomaly_score"))
    ranked = scan_groups(
        with_sort_key, [], ["ordinariness", "record_id"], stranger=preceding_count()
    )
    return ranked.select(
        *scored.columns,
        (F.col("stranger") + 1).alias("anomaly_rank"),
        (F.col("stranger") < outlier_fraction * session_count).alias("is_unusual"),
    )


def _feature_struct(aspect: str) -> Column:
    context = F.col(FEATURE_CONTEXTS[aspect]) if FEATURE_CONTEXTS[aspect] else F.lit("")
    return F.struct(
        F.lit(aspect).alias("aspect"),
        context.alias("context"),
        F.col(aspect).alias("value"),
    )


def _power_of_two_bucket(name: str) -> Column:
    """Bucket the named column by rounding down to a power of two."""
    value = F.col(name)
    lower_bound = (
        F.pow(2, F.floor(F.log2(value + 0.5))).try_cast("bigint").cast("string")
    )
    bucket = (
        F.when(value > 0, F.concat(lower_bound, F.lit("+")))
        .when(value == 0, "0")
        .when(value < 0, "below 0")
    )
    return F.coalesce(bucket, F.lit("missing")).alias(name)
