"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from footfall.sources import files

_application_folders: dict[tuple[str, str | None], str] = {}
_lock = threading.Lock()
_scope: ContextVar[list[str]] = ContextVar("scratch_scope")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below ``spark.checkpoint.dir``. It is removed, at the latest, when the application ends."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    cache_key = (sc.applicationId, checkpoint_dir)
    with _lock:
        if cache_key not in _application_folders:
            folder = files.make_unique_path(
                checkpoint_dir or _get_local_fallback_dir(sc.master), "footfall-"
            )
            files.make_folder(spark, folder)
            files.remove_if_owned(spark, folder, on_exit=True)
            _application_folders[cache_key] = folder
    location = files.make_unique_path(_application_folders[cache_key], f"{prefix}-")
    _scope.get([]).append(location)
    return location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread allocated inside the block.

    Use it around work that writes its results elsewhere. DataFrames created inside may not be readable afterwards.
    """
    scratch_paths: list[str] = []
    token = _scope.set(scratch_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for location in scratch_paths:
            files.remove_if_owned(spark, location)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed once and its lineage is truncated."""
    spark = df.sparkSession
    location = new_scratch_path(spark, "step")
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the value of the aggregate ``metric``, observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")))
    return materialized_df, observation.get.get("value") or 0


def _get_local_fallback_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"
