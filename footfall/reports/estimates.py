"""Approximate reports that shuffle bounded-size sketches instead of raw ids and values."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import kpi_columns, sum_columns, additive_aggregates
from footfall.functions.scalars import explode_periods
from footfall.operators.marts import session_facts
from footfall.operators.ordered import preceding_count, scan_groups
from footfall.operators.validation import clean_sessions
from footfall.sources.scratch import materialize

# Sketches of 2^14 registers or entries have a standard error of about 0.8%.
SKETCH_BITS = 14

_QUANTILE_ACCURACY = 1_000
_SAMPLE_BUCKETS = 2**32


def estimated_daily_kpis(silver: DataFrame) -> DataFrame:
    """Compute daily KPIs with HyperLogLog estimates of sessions and users. The other measures are exact."""
    id_columns = {"approx_sessions": "visitid", "approx_users": "fullvisitorid"}
    estimates = [
        F.hll_sketch_estimate(_id_sketch(column)).alias(name)
        for name, column in id_columns.items()
    ]
    return (
        clean_sessions(silver)
        .groupBy("date")
        .agg(*estimates, *additive_aggregates())
        .select("date", *kpi_columns(*id_columns))
    )


def build_daily_user_sketches(silver: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HLL sketch of visitors (at most 16 KB) per day and device category."""
    return (
        clean_sessions(silver)
        .groupBy("date", F.col("devicecategory").alias("device_category"))
        .agg(
            F.count("*").alias("row_count"), _id_sketch("fullvisitorid").alias("users")
        )
    )


def estimate_reach_by_period(
    sketches: DataFrame, grains: Sequence[str] = ("week", "month", "all")
) -> DataFrame:
    """Estimate distinct visitors per period and device category from the output of ``build_daily_user_sketches``."""
    return (
        sketches.select("*", explode_periods(F.col("date"), grains))
        .groupBy("grain", "period_start", "device_category")
        .agg(
            *sum_columns("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def revenue_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate purchase revenue percentiles per device category and browser, with a rank error of at most 0.1%."""
    quantiles = F.percentile_approx(
        "transactionrevenue", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        clean_sessions(silver)
        .filter(F.col("transactionrevenue") > 0)
        .groupBy(F.col("devicecategory").alias("device_category"), "browser")
        .agg(
            F.count("*").alias("value_count"),
            quantiles.cast("array<bigint>").alias("values"),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "values")).alias(
                "percentile", "revenue"
            ),
        )
        .select("device_category", "browser", "percentile", "value_count", "revenue")
    )


def heavy_visitors(sessions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: visitor ids with at least ``min_share`` of the rows that have an id, valid or not.

    Each task keeps a Misra-Gries summary with a fixed number of counters. Regardless of input order, counts are
    never overestimated and are underestimated by less than ``min_share / 4`` of the rows. Every heavy hitter is
    therefore reported, and no id below three quarters of ``min_share`` is.
    """
    max_counters = round(4 / min_share)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("fullvisitorid", pa.string()), ("approx_rows", pa.int64())]
        )
        summary, row_count = schema.empty_table(), 0
        for batch in batches:
            row_count += batch.num_rows
            batch_counts = pa.table(pc.value_counts(batch[0]).flatten(), schema=schema)
            by_id = pa.concat_tables([summary, batch_counts]).group_by(
                "fullvisitorid", use_threads=False
            )
            ids, counts = (
                by_id.aggregate([("approx_rows", "sum")])
                .select(["fullvisitorid", "approx_rows_sum"])
                .columns
            )
            if len(counts) > max_counters:
                counts = pc.subtract(counts, counts.sort("descending")[max_counters])
            summary = pa.table([ids, counts], schema=schema).filter(
                pc.greater(counts, 0)
            )
        yield from summary.to_batches()
        yield pa.record_batch([[None], [row_count]], schema=schema)

    # A sentinel row with a null id holds the total row count.
    counts = materialize(
        sessions.select("fullvisitorid")
        .dropna()
        .mapInArrow(summarize_partition, "fullvisitorid string, approx_rows bigint")
        .groupBy("fullvisitorid")
        .agg(*sum_columns("approx_rows"))
    )
    total_rows = (
        counts.filter(F.col("fullvisitorid").isNull()).select("approx_rows").scalar()
    )
    threshold = F.col("total_rows") * (min_share - 1 / max_counters)
    return (
        counts.dropna()
        .withColumn("total_rows", total_rows)
        .filter(F.col("approx_rows") >= threshold)
    )


def channel_overlap(silver: DataFrame) -> DataFrame:
    """Estimate the union and intersection of visitors for each channel pair, using one theta sketch per channel.

    The join produces one pair of sketches per output row, avoiding a visitor-level self-join.
    """
    channel_sketches = materialize(
        clean_sessions(silver)
        .filter(F.col("channelgrouping").isNotNull())
        .groupBy(F.col("channelgrouping").alias("channel"))
        .agg(
            F.theta_sketch_agg(F.xxhash64("fullvisitorid"), SKETCH_BITS).alias(
                "audience"
            )
        )
    )
    indexed = scan_groups(channel_sketches, [], ["channel"], place=preceding_count())
    left = indexed.toDF("channel_a", "audience_a", "place")
    right = (
        indexed.filter(F.col("place") > 0)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("place") - 1)))
        .toDF("channel_b", "audience_b", "place")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("audience_a", "audience_b", SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("audience_a", "audience_b")
    )
    return left.join(right, "place").select(
        "channel_a",
        "channel_b",
        union_size.alias("approx_either"),
        F.least(intersection_size, union_size).alias("approx_both"),
    )


def sample_visitors(silver: DataFrame, share: float = 0.1, seed: int = 0) -> DataFrame:
    """Return deduplicated session facts for about ``share`` of the visitors, regardless of data quality label.

    Sampling uses a hash of the seed and the visitor id, so a sampled visitor's history is complete and stays in the
    sample as data is added.
    """
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), "fullvisitorid"), F.lit(_SAMPLE_BUCKETS)
    )
    sampled = silver.filter(
        F.col("fullvisitorid").isNotNull() & (hash_bucket < share * _SAMPLE_BUCKETS)
    )
    return session_facts(sampled, "record_id").distinct()


def _id_sketch(column: str) -> Column:
    # Hash the ids first: the sketch ignores empty strings, which must count like any other id.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )
