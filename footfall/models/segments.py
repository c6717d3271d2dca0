"""Cluster visitors by session count, pageviews, transactions and bounce rate."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import positive_or_zero
from footfall.models.examples import count_distinct_examples
from footfall.operators.validation import clean_sessions
from footfall.sources.tables import create_small_dataframe

MODEL_SCHEMA = (
    "segment int, centre array<double>, means array<double>, scales array<double>"
)

_PROFILE_COLUMNS = ("sessions", "pageviews", "transactions", "bounce_share")

# k-means can converge to a poor local optimum. Restart it while the unexplained variance exceeds this fraction.
_RESIDUAL_THRESHOLD = 1 / 3
_MAX_STARTS = 5


def build_visitor_profiles(silver: DataFrame) -> DataFrame:
    """Return each visitor's ``sessions``, ``pageviews``, ``transactions`` and ``bounce_share`` after deduplication."""
    return (
        clean_sessions(silver)
        .select("record_id", "fullvisitorid", "pageviews", "transactions", "bounces")
        .distinct()
        .groupBy("fullvisitorid")
        .agg(
            F.count("*").alias("sessions"),
            F.sum(positive_or_zero("pageviews")).alias("pageviews"),
            F.sum(positive_or_zero("transactions")).alias("transactions"),
            (F.count_if(F.col("bounces") == 1) / F.count("*")).alias("bounce_share"),
        )
    )


def fit_segments(profiles: DataFrame, segment_count: int = 5) -> DataFrame:
    """Return one row per segment with its ``centre`` and the ``means`` and ``scales`` used to standardise features.

    Most visitors share their profile with many others, so k-means runs on the distinct profiles, weighted by
    visitor count. Fewer than ``segment_count`` segments are returned only if there are too few distinct profiles.
    """
    spark = profiles.sparkSession
    profile_counts = count_distinct_examples(profiles, _PROFILE_COLUMNS)
    means, stddevs = profiles.agg(
        F.array(*map(F.avg, _feature_columns())),
        F.array(*map(F.stddev_pop, _feature_columns())),
    ).first()
    if None in means:
        return create_small_dataframe(spark, [], MODEL_SCHEMA)

    scales = [1 / stddev if stddev > 1e-12 else 0.0 for stddev in stddevs]
    centres = sorted(
        _fit_centres(
            profile_counts, _standardise_features(means, scales), segment_count
        )
    )
    return create_small_dataframe(
        spark,
        [(n, centre, means, scales) for n, centre in enumerate(centres)],
        MODEL_SCHEMA,
    )


def assign_segments(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each profile the ``segment`` with the nearest centre in a model returned by ``fit_segments``."""
    distances = [
        F.struct(
            _squared_distance(
                _standardise_features(row.means, row.scales), row.centre
            ).alias("distance"),
            F.lit(row.segment).alias("segment"),
        )
        for row in model.collect()
    ]
    nearest_segment = (
        F.array_min(F.array(*distances))["segment"]
        if distances
        else F.lit(None).cast("int")
    )
    return profiles.withColumn("segment", nearest_segment)


def _fit_centres(
    profile_counts: DataFrame, features: list[Column], segment_count: int
) -> list[list[float]]:
    # Spark's k-means fails if initialisation finds fewer than k points. With at most k points, use them directly
    # as the centres; otherwise run one initialisation step per segment.
    first_points = profile_counts.select(F.array(*features)).take(segment_count + 1)
    if len(first_points) <= segment_count:
        return [centre for (centre,) in first_points]

    total_sum_of_squares = profile_counts.agg(
        F.sum(F.col("count") * _squared_distance(features, [0.0] * len(features)))
    ).first()[0]
    vectors = profile_counts.select(
        array_to_vector(F.array(*features)).alias("features"), "count"
    )
    k_means = KMeans(
        k=segment_count,
        weightCol="count",
        initSteps=segment_count,
        maxIter=100,
        tol=1e-3,
    )
    models: list[KMeansModel] = []
    for seed in range(_MAX_STARTS):
        models.append(k_means.setSeed(seed).fit(vectors))
        if (
            models[-1].summary.trainingCost
            <= _RESIDUAL_THRESHOLD * total_sum_of_squares
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _feature_columns() -> list[Column]:
    return [
        F.log1p("sessions"),
        F.log1p("pageviews"),
        F.log1p("transactions"),
        F.col("bounce_share"),
    ]


def _standardise_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (value - mean) * scale
        for value, mean, scale in zip(_feature_columns(), means, scales, strict=True)
    ]


def _squared_distance(point: list[Column], centre: list[float]) -> Column:
    return sum(
        (value - centre_value) ** 2
        for value, centre_value in zip(point, centre, strict=True)
    )
