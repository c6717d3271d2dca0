"""Deduplicate by keeping the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import build_hot_key_predicate, repartition_by_row_count
from footfall.schemas import quoted


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row by ``order`` for each key, with ``aggregates`` over the key's rows as extra columns.

    This uses an aggregate rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    value_columns = [quoted(name) for name in rows.columns if name not in keys]
    return (
        rows.groupBy(*keys)
        .agg(
            F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_latest"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(
            *(
                name if name in keys else F.col("_latest")[name].alias(name)
                for name in rows.columns
            ),
            *aggregates,
        )
    )


def get_latest_per_mostly_unique_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Run ``get_latest_per_key`` on a large materialized table with mostly unique keys. The keys are scanned up front.

    Map-side aggregation would sort each task's entire input while removing very few rows, so rows are first shuffled
    into partitions of bounded size. Only hot keys, detected by sampling, are aggregated before the shuffle.
    """

    def repartition_and_deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            repartition_by_row_count(df, rows.count(), *keys), keys, order, **aggregates
        )

    if (is_hot_key := build_hot_key_predicate(rows, keys)) is None:
        return repartition_and_deduplicate(rows)
    return repartition_and_deduplicate(rows.filter(~is_hot_key)).unionByName(
        get_latest_per_key(rows.filter(is_hot_key), keys, order, **aggregates)
    )
