"""Logistic regression on binned features.

Binning makes many examples identical, so the optimiser iterates over few distinct examples regardless of data
size. Categorical features are target encoded as the smoothed log odds of each level, so they can have any
cardinality. The model is a human-readable table of weights.
"""

from collections.abc import Mapping
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.models.examples import count_distinct_examples
from footfall.operators.lookup import join_lookup
from footfall.sources.scratch import materialize
from footfall.sources.tables import create_small_dataframe

Features = Mapping[str, Column]

MODEL_SCHEMA = "feature string, level string, weight double"

_L2_PENALTY = 2.0

# Each level's rate is smoothed with this many pseudo-observations at the overall rate.
_PRIOR_EXAMPLES = 20


def log_scale(count: Column | str, steps: int = 4) -> Column:
    """Return ln(1 + count) rounded to a multiple of 1 / ``steps``. Null and negative counts map to 0."""
    return F.rint(F.log1p(F.greatest(count, F.lit(0))) * steps) / steps


def fit(examples: DataFrame, features: Features, label: Column) -> DataFrame:
    """Fit a model for ``label`` and return one weight per numeric feature and per categorical ``level``.

    The row with a null ``feature`` is the intercept. Null and unseen levels contribute 0 to the log odds.
    """
    spark = examples.sparkSession
    feature_columns = [feature.alias(name) for name, feature in features.items()]
    counts = count_distinct_examples(
        examples, [*feature_columns, label.cast("double").alias("label")]
    )
    positives = F.sum(F.col("label") * F.col("count"))
    example_count, positive_count = (
        value or 0 for value in counts.agg(F.sum("count"), positives).first()
    )

    categorical_names = [
        name for name, data_type in counts.dtypes if data_type == "string"
    ]
    level_weights = create_small_dataframe(spark, [], MODEL_SCHEMA)
    if categorical_names:
        base_rate = (positive_count + 1) / (example_count + 2)
        smoothed_rate = (positives + _PRIOR_EXAMPLES * base_rate) / (
            F.sum("count") + _PRIOR_EXAMPLES
        )
        log_odds_ratio = (
            F.log(smoothed_rate / (1 - smoothed_rate))
            - log(base_rate / (1 - base_rate))
        ).alias("weight")
        by_level = (
            counts.unpivot(["label", "count"], categorical_names, "feature", "level")
            .dropna()
            .groupBy("feature", "level")
        )
        level_weights = materialize(by_level.agg(log_odds_ratio))
        counts = materialize(
            _with_level_weights(
                counts, level_weights, {name: name for name in categorical_names}
            )
        )

    vector = array_to_vector(F.array(*map(_numeric_feature, features)))
    # Add one all-zero example per class so the fit is defined for single-class or empty data.
    prior = create_small_dataframe(
        spark, [(0.0, 1), (1.0, 1)], "label double, count bigint"
    ).coalesce(1)
    training_df = counts.unionByName(prior, allowMissingColumns=True).select(
        vector.alias("features"), "label", "count"
    )
    model = LogisticRegression(
        weightCol="count",
        regParam=_L2_PENALTY / (example_count + 2),
        maxIter=30,
        tol=1e-4,
    ).fit(training_df)

    coefficients = dict(
        zip(features, model.coefficients.toArray().tolist(), strict=True)
    )
    coefficient = F.create_map(
        *(F.lit(item) for pair in coefficients.items() for item in pair)
    )[F.col("feature")]
    numeric_weights = [
        (name, None, weight)
        for name, weight in coefficients.items()
        if name not in categorical_names
    ]
    weights = create_small_dataframe(
        spark, [(None, None, model.intercept), *numeric_weights], MODEL_SCHEMA
    )
    return weights.unionByName(
        level_weights.withColumn("weight", F.col("weight") * coefficient)
    )


def with_probability(df: DataFrame, model: DataFrame, features: Features) -> DataFrame:
    """Score ``df`` with a model returned by ``fit``, adding a non-null ``probability`` column."""
    coefficients = dict(
        model.filter(F.col("level").isNull()).select("feature", "weight").collect()
    )
    features_df = df.withColumns(
        {f"_{name}": feature for name, feature in features.items()}
    )
    features_df = _with_level_weights(
        features_df,
        model,
        {name: f"_{name}" for name in features if name not in coefficients},
    )
    log_odds = coefficients[None] + sum(
        coefficients.get(name, 1.0) * _numeric_feature(f"_{name}") for name in features
    )
    return features_df.select(
        *df.columns, (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def _numeric_feature(column: str) -> Column:
    return F.coalesce(F.col(column).cast("double"), F.lit(0.0))


def _with_level_weights(
    df: DataFrame, weights: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Replace the levels in each categorical feature column with their weights."""
    for feature, column in columns.items():
        lookup = (
            weights.filter(F.col("feature") == feature)
            .select("level", "weight")
            .toDF(column, "_weight")
        )
        df = (
            join_lookup(df, lookup, [column], "left")
            .withColumn(column, F.col("_weight"))
            .drop("_weight")
        )
    return df
