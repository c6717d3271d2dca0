"""Write DataFrames to files with efficient compression, avoiding the sort that partitioned writes normally need."""

import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Every open file buffers a row group. A task that reaches this many partitions falls back to sorting its remaining rows.
_MAX_CONCURRENT_WRITERS = 8

_CODEC_SETTING = "spark.sql.parquet.compression.codec"

_session_ref_counts: Counter[SparkSession] = Counter()
_lock = threading.Lock()


def save(
    rows: DataFrame,
    location: str,
    file_format: str = "parquet",
    mode: str = "error",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write ``rows`` with ``write.save``. Parquet defaults to Zstandard unless the caller or session sets a codec."""
    spark = rows.sparkSession
    if file_format == "parquet" and not options.get(
        "parquet.compression", spark.conf.get(_CODEC_SETTING, None)
    ):
        options = {"compression": "zstd", **options}
    with unsorted_writes(spark) if partition_by else nullcontext():
        rows.write.save(location, file_format, mode, list(partition_by), **options)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers inside the block, so tasks that write to only a few partitions skip the sort.

    By default Spark first sorts each task's rows by partition columns. Session records are many times larger in memory
    than in Parquet, so that sort spills more than the table's size. A writer limit already set on ``spark`` is kept.
    Blocks may overlap across threads; the last one to exit unsets the config.
    """
    with _lock:
        manages_config = (
            spark in _session_ref_counts
            or spark.conf.get(MAX_WRITERS_SETTING, None) is None
        )
        if manages_config:
            spark.conf.set(MAX_WRITERS_SETTING, str(_MAX_CONCURRENT_WRITERS))
            _session_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            if manages_config:
                _session_ref_counts[spark] -= 1
                if not _session_ref_counts[spark]:
                    del _session_ref_counts[spark]
                    spark.conf.unset(MAX_WRITERS_SETTING)
