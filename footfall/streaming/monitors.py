"""Streaming monitors that detect bad loads, crawler traffic and missing session reports."""

from datetime import timedelta
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.nearest import join_as_of
from footfall.operators.validation import (
    DEFAULT_POLICY,
    FAIL,
    WARN,
    Policy,
    clean_sessions,
    label_count_aggs,
    validate,
)
from footfall.plans.silver import MAX_FAIL_SHARE, fail_share, fail_share_exceeds
from footfall.sources import files
from footfall.sources.keyed import KeyedTable
from footfall.sources.scratch import materialize
from footfall.streaming.sinks import Run, upsert_batch
from footfall.streaming.timeline import EventStore

# Aggregate function applied to each column when arrival spans are merged.
_SPAN_AGGREGATIONS = {
    "burst_start": F.min,
    "burst_end": F.max,
    "row_count": F.sum,
    "pageviews": F.sum,
    "batch_id": F.max,
}


def quality_alerts_stream(
    sessions: DataFrame,
    location: str,
    run: Run,
    length: str = "24 hours",
    slide: str = "6 hours",
    max_fail_share: Fraction = MAX_FAIL_SHARE,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain label counts per sliding arrival-time window, setting ``alert`` when ``max_fail_share`` is exceeded."""
    window_counts = (
        validate(sessions, policy)
        .groupBy(F.window("received_at", length, slide))
        .agg(F.count("*").alias("row_count"), *label_count_aggs([WARN, FAIL]))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "*",
        )
        .drop("window")
        .withColumns(
            {"fail_share": fail_share(), "alert": fail_share_exceeds(max_fail_share)}
        )
    )
    return run.for_each_batch(
        window_counts,
        partial(upsert_batch, alert_table(sessions.sparkSession, location)),
    )


def alert_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the output table of ``quality_alerts_stream``."""
    return KeyedTable(spark, location, ["window_start"])


def visitor_bursts_stream(
    sessions: DataFrame,
    location: str,
    run: Run,
    gap: timedelta = timedelta(minutes=30),
    min_rows: int = 5,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain a table of bursts: ``min_rows`` or more CLEAN rows from one visitor, at most ``gap`` apart.

    Each batch is pre-aggregated to one span per visitor and ``gap``-sized time bucket, which limits even a hot key to
    a few dozen spans per day. These are combined with the visitor's nearby stored spans to start, extend or merge bursts.
    """
    spark = sessions.sparkSession
    arrivals = clean_sessions(validate(sessions, policy)).select(
        "fullvisitorid", "received_at", "pageviews"
    )
    table = _burst_table(spark, location)
    event_store = EventStore(
        spark,
        files.join(location, "spans"),
        "burst_start",
        partial(_merge_spans_by_bucket, gap=gap),
    )
    # Earlier rows in a new row's burst either belong to a stored burst or are too few to extend beyond this distance.
    max_distance = gap * (min_rows - 1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        row_spans = batch_df.select(
            "fullvisitorid",
            "received_at",
            "received_at",
            F.lit(1),
            "pageviews",
            F.lit(batch_id),
        )
        new_spans, nearby_spans = event_store.add(
            _merge_spans_by_bucket(
                row_spans.toDF("fullvisitorid", *_SPAN_AGGREGATIONS), gap
            ),
            batch_id,
            max_distance,
        )
        spans = new_spans.unionByName(nearby_spans)
        if base_version := table.history.as_of(batch_id - 1):
            stored_bursts = table.read(
                base_version, among=new_spans.select("fullvisitorid").distinct()
            ).filter(F.col("row_count") > 0)
            spans = spans.unionByName(stored_bursts, allowMissingColumns=True)
        upsert_batch(
            table, _compute_burst_changes(spans, batch_id, gap, min_rows), batch_id
        )

    return run.for_each_batch(arrivals, process_batch)


def read_current_bursts(spark: SparkSession, location: str) -> DataFrame:
    """Read the bursts detected so far by ``visitor_bursts_stream``, including those still open."""
    return _burst_table(spark, location).read().filter(F.col("row_count") > 0)


def login_match_stream(
    logins: DataFrame,
    sessions: DataFrame,
    location: str,
    run: Run,
    within: timedelta = timedelta(hours=6),
) -> StreamingQuery:
    """Match each login to the visitor's first session report received at most ``within`` after it, if any.

    Either stream may run ahead. Each batch reads only stored events for the same visitors at nearby times, and upserts
    only the matches that it changes. Matching uses a sort-based as-of join because a stream-stream join would pair
    every login with every session of a high-volume visitor.
    """
    spark = logins.sparkSession

    def to_events(
        df: DataFrame, id_col: str, time_col: str, is_login: bool
    ) -> DataFrame:
        events = df.select(id_col, "fullvisitorid", time_col, F.lit(is_login))
        return events.toDF("event_id", "fullvisitorid", "time", "is_login")

    login_events = to_events(logins, "login_id", "login_at", is_login=True)
    events = login_events.union(
        to_events(sessions, "record_id", "received_at", is_login=False)
    )
    table = match_table(spark, location)
    event_store = EventStore(
        spark, files.join(location, "events"), "time", DataFrame.distinct
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events, nearby_events = event_store.add(
            batch_df.distinct(), batch_id, within
        )
        candidates = new_events.withColumn("is_new", F.lit(True)).union(
            nearby_events.withColumn("is_new", F.lit(False))
        )
        candidates = materialize(
            candidates.groupBy(*events.columns).agg(F.min("is_new").alias("is_new"))
        )
        candidate_logins = (
            candidates.filter("is_login")
            .drop("is_login")
            .toDF("login_id", "fullvisitorid", "login_at", "is_new")
        )
        candidate_reports = candidates.filter("NOT is_login").drop("is_login")
        candidate_reports = candidate_reports.toDF(
            "record_id", "fullvisitorid", "received_at", "new_match"
        )
        sort_keys = ("login_at", "login_id"), ("received_at", "record_id")
        matches = join_as_of(
            candidate_logins,
            candidate_reports,
            "fullvisitorid",
            *sort_keys,
            within,
            forward=True,
        )
        upsert_batch(
            table,
            matches.filter("is_new OR new_match").drop("is_new", "new_match"),
            batch_id,
        )

    return run.for_each_batch(events, process_batch)


def match_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the output table of ``login_match_stream``."""
    return KeyedTable(spark, location, ["login_id"])


def _burst_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(spark, location, ["fullvisitorid", "burst_start"])


def _merge_spans_by_bucket(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge a visitor's spans that start in the same ``gap``-sized time bucket, as they always belong to one chain."""
    time_bucket = F.window("burst_start", f"{int(gap.total_seconds())} seconds")
    agg_exprs = [
        aggregate(name).alias(name) for name, aggregate in _SPAN_AGGREGATIONS.items()
    ]
    return (
        spans.groupBy(*spans.drop(*_SPAN_AGGREGATIONS).columns, time_bucket)
        .agg(*agg_exprs)
        .drop("window")
        .fillna(0, "pageviews")
    )


def _compute_burst_changes(
    spans: DataFrame, batch_id: int, gap: timedelta, min_rows: int
) -> DataFrame:
    """Sessionize spans and stored bursts (null ``batch_id``) into chains and return the bursts this batch changes.

    A stored burst that no longer starts its chain is soft-deleted by setting its ``row_count`` to 0.
    """
    is_burst = F.col("batch_id").isNull()
    start = F.col("burst_start")
    end = F.col("burst_end")
    visitor_window = Window.partitionBy("fullvisitorid").orderBy(
        start, F.asc_nulls_first("batch_id")
    )
    preceding_window = visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    is_within_gap = start <= F.max(end).over(preceding_window) + F.lit(gap)
    in_stored_burst = (F.col("batch_id") < batch_id) & (
        start <= F.max(F.when(is_burst, end)).over(preceding_window)
    )
    chain_window = Window.partitionBy("fullvisitorid", "chain")

    def sum_over_chain(column: str) -> Column:
        contribution = F.when(F.col("in_stored_burst"), 0).otherwise(F.col(column))
        return F.when(F.col("opens"), F.sum(contribution).over(chain_window)).otherwise(
            0
        )

    return (
        spans.withColumns(
            {
                "opens": ~is_within_gap.eqNullSafe(True),
                "in_stored_burst": in_stored_burst,
            }
        )
        .withColumn("chain", F.count_if("opens").over(visitor_window))
        .withColumns(
            {
                "burst_end": F.max(end).over(chain_window),
                "row_count": sum_over_chain("row_count"),
                "pageviews": sum_over_chain("pageviews"),
                "changed": F.max("batch_id").over(chain_window) == batch_id,
            }
        )
        .filter(F.col("changed") & (is_burst | (F.col("row_count") >= min_rows)))
        .select("fullvisitorid", "burst_start", "burst_end", "row_count", "pageviews")
    )
