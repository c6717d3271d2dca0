"""Shared fixtures for the Spark session and test feed directories."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from footfall.operators import components, lookup, skew
from footfall.session import build_local_session
from tests.awkward_feeds import write_feeds


@pytest.fixture(scope="session")
def spark():
    session = build_local_session(
        min(os.cpu_count(), 4),
        "6g",
        {"spark.sql.shuffle.partitions": "4"},
        task_attempts=2,
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_dir(scale_factor):
    return os.path.join(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"),
        scale_factor,
    )


@pytest.fixture(scope="session")
def small_feeds():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_feeds():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_feeds():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_feeds(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("awkward"), sessions=1500)


@pytest.fixture(scope="session")
def empty_feeds(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"), sessions=0)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Lower the size thresholds so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(skew, "SAMPLE_EVERY", 3)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 20)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def unusual_session(settings):
    """Disable ANSI mode and use a time zone whose DST transition skips midnight on 2024-03-10."""
    settings("spark.sql.ansi.enabled", "false")
    settings("spark.sql.session.timeZone", "America/Havana")


@pytest.fixture
def open_file_limits(spark, monkeypatch):
    """Record the per-task open file limit of each partitioned write. A limit of 0 makes a task sort all its rows."""
    limits = []
    original_partition_by = DataFrameWriter.partitionBy

    def record_limit(writer, columns):
        if columns:
            limits.append(
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
        return original_partition_by(writer, columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", record_limit)
    return limits


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Record the physical plan of each DataFrame write, in order."""
    plans = []

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(record_plan))
    return plans
