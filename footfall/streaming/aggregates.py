"""Incrementally update gold tables from a stream of sessions."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.measures import (
    ADDITIVE_MEASURES,
    kpi_columns,
    sum_columns,
    additive_aggregates,
)
from footfall.functions.scalars import day_of
from footfall.operators.marts import visitor_summary
from footfall.operators.validation import (
    DEFAULT_POLICY,
    Policy,
    clean_sessions,
    validate,
)
from footfall.sources.keyed import STATE, KeyedTable
from footfall.sources.versions import VersionedTable
from footfall.streaming.sinks import Run, append_batch, aggregate_batch, upsert_batch

_DISTINCT_IDS = {"total_sessions": "visitid", "total_users": "fullvisitorid"}


def daily_kpis_stream(
    sessions: DataFrame, location: str, run: Run, policy: Policy = DEFAULT_POLICY
) -> StreamingQuery:
    """Maintain daily KPIs with exact distinct counts; late rows restate their day. Read with ``read_stored``.

    The streaming state holds only each day's distinct IDs. Each micro-batch adds its totals and its counts of
    first-seen IDs to the stored daily aggregates, so its cost does not depend on earlier batches.
    """
    table = VersionedTable(sessions.sparkSession, location)
    clean_df = clean_sessions(validate(sessions, policy))
    ids = [
        F.struct(F.lit(metric).alias("counted"), F.col(id_col).alias("id"))
        for metric, id_col in _DISTINCT_IDS.items()
    ]
    first_seen_df = (
        clean_df.select("date", F.inline(F.array(*ids)))
        .dropna()
        .dropDuplicates(["date", "counted", "id"])
    )
    measures_df = clean_df.select(
        "date", "visitid", "bounces", "pageviews", "transactions", "transactionrevenue"
    )
    additive_cols = [*_DISTINCT_IDS, *ADDITIVE_MEASURES]

    def select_kpis(daily_df: DataFrame) -> DataFrame:
        return daily_df.select(
            "date", *kpi_columns(), F.struct(*additive_cols).alias(STATE)
        )

    def merge_totals(daily_df: DataFrame) -> DataFrame:
        return select_kpis(
            daily_df.select("date", f"{STATE}.*")
            .groupBy("date")
            .agg(*sum_columns(*additive_cols))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_id_counts = [
            F.count_if(F.col("counted") == metric).alias(metric)
            for metric in _DISTINCT_IDS
        ]
        aggregate_batch(
            table,
            select_kpis(
                batch_df.groupBy("date").agg(*new_id_counts, *additive_aggregates())
            ),
            batch_id,
            merge_totals,
        )

    return run.for_each_batch(
        measures_df.unionByName(first_seen_df, allowMissingColumns=True), process_batch
    )


def closed_day_kpis_stream(
    sessions: DataFrame,
    location: str,
    late_rows_path: str,
    run: Run,
    allowed_lateness_days: int = 3,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain daily traffic and sales totals in a ``VersionedTable``, finalized after ``allowed_lateness_days``.

    CLEAN sessions received later are counted separately and appended in full to ``late_rows_path``. Lateness is
    computed from each row's ``received_at`` and ``date``, so it does not depend on stream progress.
    """
    table = VersionedTable(sessions.sparkSession, location)
    is_late = F.datediff(day_of("received_at"), "date") > allowed_lateness_days

    def sum_on_time(column: str) -> Column:
        return F.sum(F.when(~is_late, F.col(column)))

    measures = {
        "on_time_rows": F.count_if(~is_late),
        "total_pageviews": sum_on_time("pageviews"),
        "transactions": sum_on_time("transactions"),
        "revenue": sum_on_time("transactionrevenue"),
        "late_rows": F.count_if(is_late),
        "late_revenue": F.sum(F.when(is_late, F.col("transactionrevenue"))),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        clean_df = clean_sessions(validate(batch_df, policy))
        append_batch(
            late_rows_path, clean_df.filter(is_late).select(*batch_df.columns), batch_id
        )
        daily_df = clean_df.groupBy("date").agg(
            *(measure.alias(name) for name, measure in measures.items())
        )
        aggregate_batch(
            table,
            daily_df,
            batch_id,
            lambda df: df.groupBy("date").agg(*sum_columns(*measures)),
        )

    return run.for_each_batch(sessions, process_batch)


def visitor_summary_stream(
    sessions: DataFrame, location: str, run: Run, policy: Policy = DEFAULT_POLICY
) -> StreamingQuery:
    """Maintain the visitor summary with ``last_seen_date``. Each micro-batch upserts only the visitors it contains."""
    summary_df = visitor_summary(
        validate(sessions, policy), last_seen_date=F.max("date")
    )
    return run.for_each_batch(
        summary_df,
        partial(
            upsert_batch, get_stream_summary_table(sessions.sparkSession, location)
        ),
    )


def get_stream_summary_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the keyed table that ``visitor_summary_stream`` writes to."""
    return KeyedTable(spark, location, ["fullvisitorid"])
