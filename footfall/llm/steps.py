"""Cut a long job into stored steps, so that a lost executor costs one step and scratch space is freed early."""

from collections.abc import Callable
from functools import wraps
from typing import Concatenate

from pyspark.sql import Column, DataFrame, Observation

from footfall.sources.scratch import new_scratch_path, scratch_scope

# In force only while a step is written. Nothing needs its shuffle files afterwards, and Spark would otherwise keep
# them until it happens to collect garbage. Small batches bound the memory of the Python workers.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def materialize(rows: DataFrame, location: str | None = None) -> DataFrame:
    """Write ``rows`` to a new ``location``, by default in the shared scratch folder, and return a scan of it."""
    spark = rows.sparkSession
    location = location or new_scratch_path(spark, "step")
    before = {key: spark.conf.get(key) for key in _STEP_SETTINGS}
    try:
        for key, value in _STEP_SETTINGS.items():
            spark.conf.set(key, value)
        rows.write.parquet(location)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_with_metric(rows: DataFrame, measure: Column) -> tuple[DataFrame, int]:
    """Like ``stored``, and also the value of the aggregate ``measure``, taken during the write."""
    observation = Observation()
    table = materialize(rows.observe(observation, measure.alias("value")))
    return table, observation.get.get("value") or 0


def stores_result[**P](
    step: Callable[Concatenate[DataFrame, P], DataFrame],
) -> Callable[Concatenate[DataFrame, P], DataFrame]:
    """Make ``step`` store its result and then remove every scratch table that it made on the way."""

    @wraps(step)
    def run(rows: DataFrame, /, *arguments: P.args, **options: P.kwargs) -> DataFrame:
        location = new_scratch_path(rows.sparkSession, step.__name__.strip("_"))
        with scratch_scope(rows.sparkSession):
            return materialize(step(rows, *arguments, **options), location)

    return run
