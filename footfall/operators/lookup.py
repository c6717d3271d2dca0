"""Join a large, possibly skewed table with a lookup table that has one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import build_hot_key_predicate
from footfall.schemas import quoted
from footfall.sources.scratch import materialize_with_metric

# Compared with the lookup's JSON-serialized size, which overestimates its size in Spark's internal row format.
BROADCAST_BYTES = 32 * 1024 * 1024

_SALT_BUCKETS = 1024


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with ``lookup`` using a skew-tolerant inner, left, semi or anti join.

    The lookup is materialized once and its size is measured. Up to ``BROADCAST_BYTES`` it is broadcast, which
    avoids shuffling ``rows``. Larger lookups fall back to ``join_large_lookup``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with {how!r}")
    lookup, size_bytes = materialize_with_metric(
        lookup, F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    if size_bytes <= BROADCAST_BYTES:
        joined = rows.join(F.broadcast(lookup), list(keys), how)
    else:
        joined = join_large_lookup(rows, lookup, keys, how)
    return joined.select(*map(quoted, dict.fromkeys([*rows.columns, *joined.columns])))


def join_large_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with a lookup of any size using a single sort-merge join.

    Hot keys are detected by sampling and salted to spread their rows across tasks. Only the lookup rows for
    those keys are replicated to every salt bucket.
    """
    if (is_hot_key := build_hot_key_predicate(rows, keys)) is None:
        return rows.join(lookup.hint("merge"), list(keys), how)
    # Salting by partition id also spreads identical rows, and keeps salts stable across task retries.
    salted = rows.withColumn(
        "_salt", F.when(is_hot_key, F.spark_partition_id() % _SALT_BUCKETS).otherwise(0)
    )
    replicated = lookup.withColumn(
        "_salt",
        F.explode(
            F.sequence(F.lit(0), F.when(is_hot_key, _SALT_BUCKETS - 1).otherwise(0))
        ),
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")
