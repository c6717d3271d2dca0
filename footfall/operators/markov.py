"""Solve an absorbing Markov chain given as a sparse matrix of ``source``, ``target`` and ``weight``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources.scratch import materialize_with_metric

_TOLERANCE = 1e-18


def compute_expected_visits(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the expected visits to ``target`` from ``source`` before absorption, counting the initial state.

    ``transitions`` holds the transition probabilities T between the transient ``states``. The result is the
    fundamental matrix I + T + T^2 + ..., where each join doubles the number of terms until the series converges.
    All terms are non-negative, so unreachable states have no row, whereas matrix inversion would leave small
    rounding errors.
    """
    # Each matrix entry holds the partial sum of the series (``total``) and the next ``power`` of T.
    identity = states.select("state", "state", F.lit(1.0), F.lit(0.0))
    entries = transitions.select(
        "source", "target", F.lit(0.0).alias("total"), F.col("weight").alias("power")
    )
    entries = entries.union(identity)
    while True:
        summed = entries.groupBy("source", "target").agg(
            F.sum("total").alias("total"), F.sum("power").alias("power")
        )
        entries, residual = materialize_with_metric(summed, F.sum("power"))
        if residual <= _TOLERANCE:
            return entries.select(
                "source", "target", (F.col("total") + F.col("power")).alias("weight")
            )
        power_matrix = entries.select("source", "target", "power").toDF(
            "via", "target", "step"
        )
        paths = entries.withColumnRenamed("target", "via").join(power_matrix, "via")
        products = paths.select(
            "source",
            "target",
            F.col("total") * F.col("step"),
            F.col("power") * F.col("step"),
        )
        entries = entries.withColumn("power", F.lit(0.0)).union(products)
