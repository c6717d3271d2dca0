"""SparkSession builders for the CLI. Library functions use the caller's session and never modify its configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Unspecified settings come from ``spark-submit`` and the cluster defaults."""
    builder = SparkSession.builder.appName("footfall").config(map=dict(conf or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def build_local_session(
    cores: int,
    memory: str = "8g",
    conf: Mapping[str, str] | None = None,
    task_attempts: int = 1,
) -> SparkSession:
    """Build a local-mode session, tuned so that inputs of a few megabytes still use all ``cores``."""
    local_defaults = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    master = (
        f"local[{cores}]" if task_attempts == 1 else f"local[{cores},{task_attempts}]"
    )
    return build_session(master, {**local_defaults, **(conf or {})})
