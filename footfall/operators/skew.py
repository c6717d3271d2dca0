"""Limit task size by detecting hot keys and sizing partitions by row count."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sample one row in SAMPLE_EVERY. A key sampled at least MIN_SAMPLE_HITS times (about 100,000 rows) is hot.
SAMPLE_EVERY = 20_000
MIN_SAMPLE_HITS = 5

# Maximum hot keys per shuffle partition. Any key beyond this cap has under a quarter of an average task's rows.
_HOT_KEYS_PER_PARTITION = 4

# Sorting this many sessions takes about 100 MB of memory.
ROWS_PER_TASK = 200_000


def repartition_by_row_count(
    rows: DataFrame, size: int, *keys: Column | str
) -> DataFrame:
    """Repartition ``size`` rows by ``keys``, targeting at most ``ROWS_PER_TASK`` per task and using every core."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, ceil(size / ROWS_PER_TASK)), *keys)


def build_hot_key_predicate(
    rows: DataFrame, keys: Sequence[str], id_columns: Sequence[str] = ()
) -> Column | None:
    """Return a non-nullable predicate matching the hot keys in a sample of ``rows``, or ``None`` if there are none.

    Sampling affects only how work is distributed, never the results. If ``id_columns`` are given, they must be unique
    within a key. Rows are then sampled by hash, a filter that Spark can apply before computing any other column.
    """
    if id_columns:
        sample = rows.filter(
            F.pmod(F.xxhash64(*keys, *id_columns), F.lit(SAMPLE_EVERY)) == 0
        )
    else:
        sample = rows.sample(1 / SAMPLE_EVERY, seed=0)
    key_hash = F.xxhash64(*keys)
    key_counts = sample.groupBy(key_hash.alias("key_hash")).count()
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = key_counts.filter(F.col("count") >= MIN_SAMPLE_HITS).orderBy(
        F.desc("count")
    )
    hot_keys = hot_keys.take(_HOT_KEYS_PER_PARTITION * num_partitions)
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None
