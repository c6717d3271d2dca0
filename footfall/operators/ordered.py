"""Skew-tolerant window functions: running totals and lag/lead values over ordered groups of any size.

A standard window processes each group in one task, and one shared cookie can account for a third of all sessions.
Large groups are therefore range-partitioned into slices. The window runs within each slice, and a summary table with
one row per slice propagates totals and lag/lead values across slice boundaries. Small groups use a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.operators.skew import build_hot_key_predicate
from footfall.sources.scratch import materialize


@dataclass(frozen=True, eq=False)
class Scan:
    """A window computation over an ordered group. Create one with the factory functions below.

    ``over`` evaluates it over a window, ``summarize`` reduces a slice to the partial aggregate that other slices
    need, and ``combine`` merges a row's slice-local result with the value carried over from the other slices.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_sum(value: Column) -> Scan:
    """Build a scan that sums ``value`` over the preceding rows, giving 0 if there are no non-null values."""
    return Scan(
        value,
        over=lambda name, window: F.sum(name).over(_preceding_frame(window)),
        summarize=lambda column, sort_key: F.sum(column),
        combine=lambda local, carry: F.coalesce(local, F.lit(0))
        + F.coalesce(carry, F.lit(0)),
    )


def preceding_count() -> Scan:
    """Build a scan that counts the preceding rows."""
    return preceding_sum(F.lit(1))


def last_before(value: Column) -> Scan:
    """Build a scan for the previous non-null ``value``. Wrap the value in a struct to include nulls."""
    return Scan(
        value,
        over=lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarize=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def first_after(value: Column) -> Scan:
    """Build a scan for the next non-null ``value``."""
    return Scan(
        value,
        over=lambda name, window: F.expr(f"lead({name}) IGNORE NULLS").over(window),
        summarize=lambda column, sort_key: F.min_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def group_aggregate(agg_fn: Callable[[Column | str], Column], value: Column) -> Scan:
    """Build a scan that applies ``F.sum``, ``F.min`` or ``F.max`` to ``value`` over the entire group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Scan(
        value,
        over=lambda name, window: agg_fn(name).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summarize=lambda column, sort_key: agg_fn(column),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def scan_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **scans: Scan
) -> DataFrame:
    """Add one column per scan, partitioning by ``keys`` and sorting by ``order`` ascending.

    ``order`` must be unique within each group. Without keys, all rows form one group. With keys, an initial job
    samples the key and order columns, so materialize ``rows`` if those columns are expensive to compute.
    """
    column_scans = {f"_value{index}": scan for index, scan in enumerate(scans.values())}
    inputs = rows.withColumns({name: scan.value for name, scan in column_scans.items()})
    if not keys:
        scanned = _scan_sliced(
            inputs.withColumn("_everything", F.lit(True)),
            ["_everything"],
            order,
            column_scans,
        )
    elif (is_hot_key := build_hot_key_predicate(rows, keys, order)) is None:
        scanned = _scan_unsliced(inputs, keys, order, column_scans)
    else:
        small_groups = _scan_unsliced(
            inputs.filter(~is_hot_key), keys, order, column_scans
        )
        scanned = small_groups.unionByName(
            _scan_sliced(inputs.filter(is_hot_key), keys, order, column_scans)
        )
    return scanned.select(
        *rows.columns,
        *(
            F.col(column).alias(name)
            for column, name in zip(column_scans, scans, strict=True)
        ),
    )


def _scan_unsliced(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            name: scan.combine(scan.over(name, window), F.lit(None))
            for name, scan in scans.items()
        }
    )


def _scan_sliced(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    num_slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries are sampled. Materialize so that both consumers and any retried tasks see the same slices.
    sliced = materialize(
        rows.repartitionByRange(num_slices, *keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_key = F.struct(*keys, "_slice")

    # The carry table has at most one row per slice plus one per large group, so it is always safe to broadcast.
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_values = (
        sliced.groupBy(*keys, "_slice")
        .agg(
            *(
                scan.summarize(F.col(name), F.struct(*order)).alias(name)
                for name, scan in scans.items()
            )
        )
        .select(
            slice_key.alias("_slice_key"),
            F.struct(
                *(
                    scan.over(name, cross_slice_window).alias(name)
                    for name, scan in scans.items()
                )
            ).alias("_carried"),
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    return (
        sliced.repartitionById(num_slices, "_slice")
        .withColumns(
            {name: scan.over(name, slice_window) for name, scan in scans.items()}
        )
        .join(F.broadcast(carry_values), slice_key == F.col("_slice_key"))
        .withColumns(
            {
                name: scan.combine(F.col(name), F.col("_carried")[name])
                for name, scan in scans.items()
            }
        )
        .select(*rows.columns)
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
