"""Run a job on a directory of input feeds and return its output.

``data_dir`` holds one ``<name>.parquet`` per feed. Tables are written under ``output``; if it is omitted, they go to
a scratch directory that lasts until the Spark application ends.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.audits.totals import table_totals
from footfall.feeds import FeedReader
from footfall.operators import marts
from footfall.operators.arrival import filter_received_before, split_by_arrival
from footfall.operators.changes import (
    deduplicate_sessions,
    build_version_history,
    get_versions_as_of,
)
from footfall.operators.validation import (
    CLEAN,
    DEFAULT_POLICY,
    LENIENT_POLICY,
    STRICT_POLICY,
    Policy,
    Rule,
    flatten,
    label_count_aggs,
    plausibility_rules,
)
from footfall.plans import (
    bronze,
    clustering,
    corrections,
    delivery,
    erasure,
    gold,
    incremental,
    maintenance,
    silver,
    snapshots,
    star,
)
from footfall.plans.lake import Lake, get_gold_locations, read_tables, run_concurrently
from footfall.schemas import (
    COUNTER_COLUMNS,
    DEVICE_COLUMNS,
    EXPORT_COLUMNS,
    REQUIRED_COLUMNS,
)
from footfall.sources import files
from footfall.sources.exports import read_exports
from footfall.sources.scratch import materialize, new_scratch_path
from footfall.sources.tables import audit_table, read_table, write_table
from footfall.sources.versions import VersionedTable

# Start dates of the incremental loads, and the exclusive arrival cutoff date for each full load ID.
LOAD_BOUNDARIES = (date(2024, 4, 1), date(2024, 4, 15), date(2024, 5, 1))
FULL_LOADS = {10: date(2024, 1, 1), 20: date(2024, 3, 1), 30: None}


def csv_quarantine_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest well-formed CSV lines into bronze and return the malformed lines with their position and reason."""
    root = output or new_scratch_path(spark, "ingest")
    quarantine_path = files.join(root, "damaged_lines")
    bronze.ingest_with_quarantine(
        FeedReader(spark, data_dir).read("export_csv_lines"),
        Lake.under(root).bronze,
        quarantine_path,
    )
    return read_table(spark, quarantine_path)


def schema_enforced_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest only CSV files with the expected header; return each file's validation result and loaded counts."""
    lake = _resolve_lake(spark, output)
    file_results_df = bronze.ingest_with_schema_enforcement(
        FeedReader(spark, data_dir).read("mixed_csv_lines"), lake.bronze
    )
    loaded_counts_df = (
        read_table(spark, lake.bronze)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("rows_loaded"),
            F.count_distinct("fullvisitorid").alias("visitors_loaded"),
        )
    )
    return file_results_df.join(loaded_counts_df, "file_name", "left").fillna(
        0, ["rows_loaded", "visitors_loaded"]
    )


def schema_evolution_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    added_columns: Sequence[str] = ("visitorid", "storefront", "consentstate"),
) -> DataFrame:
    """Ingest CSV files with differing headers into one bronze table; return its export and added columns."""
    lake = _resolve_lake(spark, output)
    bronze.ingest_with_schema_evolution(
        FeedReader(spark, data_dir).read("mixed_csv_lines"), lake.bronze
    )
    bronze_df = read_table(spark, lake.bronze)
    output_columns = ("file_name", *EXPORT_COLUMNS, *added_columns)
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in output_columns
        if name not in bronze_df.columns
    }
    return bronze_df.withColumns(missing_columns).select(*output_columns)


def silver_refine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate sessions, write them to silver and return their parsed values, rule flags and quality label."""
    return _materialize_silver(spark, data_dir, output, DEFAULT_POLICY).select(
        "record_id",
        "fullvisitorid",
        "visitid",
        "visitnumber",
        *DEVICE_COLUMNS,
        *COUNTER_COLUMNS,
        "visitstarttime_ts",
        *(rule.flag for rule in DEFAULT_POLICY.rules),
        "row_quality",
    )


def silver_refine_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write silver using the strict policy and return each row's default and strict quality labels."""
    default_quality = DEFAULT_POLICY.label.alias("default_quality")
    return _materialize_silver(spark, data_dir, output, STRICT_POLICY).select(
        "record_id", default_quality, "row_quality"
    )


def silver_refine_lenient(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write silver, accepting quoted and 64-bit counters, epoch seconds and dashed dates; return the parsed values."""
    return _materialize_silver(spark, data_dir, output, LENIENT_POLICY).select(
        "record_id", "visitstarttime_ts", *COUNTER_COLUMNS, "row_quality"
    )


def custom_rule_validation(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Return each session's flags for ``rules`` (default: the plausibility rules) and its label under all rules."""
    rules = plausibility_rules() if rules is None else rules
    validated_df = FeedReader(spark, data_dir).silver(Policy(extra_rules=rules))
    return validated_df.select(
        "record_id", *(rule.flag for rule in rules), "row_quality"
    )


def session_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write CLEAN and suspect sessions to separate tables; return the suspect sessions with their failed rules."""
    root = output or new_scratch_path(spark, "quarantine")
    quarantine_path = files.join(root, "quarantine")
    silver.quarantine_sessions(
        FeedReader(spark, data_dir).silver(), files.join(root, "clean"), quarantine_path
    )
    return read_table(spark, quarantine_path).select(
        "record_id", *REQUIRED_COLUMNS, "row_quality", "broken_rules", "unknown_rules"
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts and previously failed rules of suspect sessions that are CLEAN under lenient parsing."""
    recovered_df = silver.recover_quarantined(
        silver.get_suspect_sessions(FeedReader(spark, data_dir).silver())
    )
    return marts.session_facts(
        recovered_df, "record_id", "former_quality", "broken_rules"
    )


def load_quality_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the daily loads that pass the quality gate; return each load's gate result and silver row count."""
    root = output or new_scratch_path(spark, "gate")
    silver_path = Lake.under(root).silver
    gate_results_df = silver.apply_quality_gate(
        FeedReader(spark, data_dir).silver(), silver_path, files.join(root, "held")
    )
    published_counts_df = (
        read_table(spark, silver_path)
        .groupBy(F.col("received_at").cast("date").alias("load_date"))
        .agg(F.count("*").alias("published_rows"))
    )
    return gate_results_df.join(published_counts_df, "load_date", "left").fillna(
        0, "published_rows"
    )


def gold_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write silver, publish the four gold tables from it and return each table's row count and sales totals."""
    lake = _resolve_lake(spark, output)
    silver.refine(
        spark, FeedReader(spark, data_dir).location("raw_sessions"), lake.silver
    )
    gold.publish(spark, lake.silver, lake.gold)
    return table_totals(read_tables(spark, get_gold_locations(lake.gold)))


def daily_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return sessions, users, pageviews, bounce rate and sales per day."""
    return _published(spark, data_dir, output, "daily_kpis")


def visitor_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return each visitor's first-seen date and lifetime totals."""
    return _published(spark, data_dir, output, "visitor_summary")


def device_performance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return traffic, engagement and sales per device category and browser."""
    return _published(spark, data_dir, output, "device_performance")


def session_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return all sessions, regardless of quality label, flattened to twelve columns."""
    return _published(spark, data_dir, output, "session_facts")


def orc_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive silver as ORC and return the session facts rebuilt from the archive alone."""
    archive_path = output or new_scratch_path(spark, "archive")
    delivery.archive_as_orc(FeedReader(spark, data_dir).silver(), archive_path)
    audit_table(spark, archive_path, "orc")
    return marts.session_facts(
        read_table(spark, archive_path, "orc"), "record_id", "received_at"
    )


def clean_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the CLEAN sessions as CSV files and return them as the bronze job would read them."""
    export_dir = output or new_scratch_path(spark, "export")
    delivery.export_clean_csv(FeedReader(spark, data_dir).silver(), export_dir)
    return read_exports(spark, export_dir)


def facts_by_day_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the session facts partitioned by visit date and return the totals for each partition."""
    facts_df = delivery.write_facts_by_day(
        FeedReader(spark, data_dir).silver(), output or new_scratch_path(spark, "facts")
    )
    return facts_df.groupBy("visit_date").agg(
        F.count("*").alias("row_count"),
        *label_count_aggs([CLEAN]),
        F.count_distinct("fullvisitorid").alias("visitors"),
        F.sum("transactionrevenue").alias("revenue"),
    )


def single_file_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write device performance as a single JSON Lines file; return its rows and the number of data files written."""
    report_dir = output or new_scratch_path(spark, "report")
    report_df = delivery.write_json_report(
        marts.device_performance(FeedReader(spark, data_dir).silver()), report_dir
    )
    return report_df.withColumn(
        "data_files", F.lit(len(files.list_data_names(spark, report_dir)))
    )


def incremental_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boundaries: Sequence[date] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Incrementally update and return the daily KPIs. Loads already applied to ``output`` are skipped."""
    lake = _resolve_lake(spark, output)
    kpis_path = lake.tables()["daily_kpis"]
    for load_id, load_df in enumerate(
        split_by_arrival(FeedReader(spark, data_dir).sessions(), boundaries), start=1
    ):
        incremental.add_load_to_kpis(load_df, load_id, lake.silver, kpis_path)
    return incremental.get_kpi_table(spark, kpis_path).read()


def snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    full_loads: Mapping[int, date | None] = FULL_LOADS,
    as_of: Sequence[int] = (5, 10, 25, 99),
) -> DataFrame:
    """Write a silver snapshot per full load (``None``: no cutoff) and return the KPIs at each load ID in ``as_of``."""
    return snapshots.compute_kpis_as_of(
        build_versioned_silver(spark, data_dir, output, full_loads), as_of
    )


def time_travel_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    requests: Sequence[int | None] = (5, 25, None),
) -> DataFrame:
    """Write the full loads, publish all outputs as of each load ID in ``requests`` and return their totals.

    ``None`` selects the latest load. A request that predates the first load is skipped and yields no rows.
    """
    root = output or new_scratch_path(spark, "lake")
    table = build_versioned_silver(spark, data_dir, root)
    totals_dfs = []
    for as_of in requests:
        try:
            outputs = snapshots.publish_as_of(
                spark, table.location, files.join(root, f"as-of-{as_of}"), as_of
            )
        except LookupError:
            continue
        requested_id, resolved_id = (
            F.lit(load_id).cast("bigint")
            for load_id in (as_of, table.resolve(as_of).number)
        )
        id_columns = [
            requested_id.alias("as_of"),
            F.col("table_name").alias("output_name"),
            resolved_id.alias("load_id"),
        ]
        totals_dfs.append(
            table_totals(outputs).select(
                *id_columns, "row_count", "transactions", "revenue"
            )
        )
    return reduce(DataFrame.unionByName, totals_dfs)


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = date(2024, 4, 1),
) -> DataFrame:
    """Snapshot the visitor summary at the start of ``since`` and in its current state after erasures; return the diff."""
    feeds = FeedReader(spark, data_dir)
    table = VersionedTable(spark, output or new_scratch_path(spark, "summary"))
    silver_df = feeds.silver()
    old_version = table.write(
        marts.visitor_summary(filter_received_before(silver_df, since))
    )
    new_version = table.write(
        erasure.exclude_visitors(
            marts.visitor_summary(silver_df), feeds.read("erasure_requests")
        )
    )
    return snapshots.diff_summary_versions(
        table, old_version.number, new_version.number
    )


def session_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each visit, with the visit's row count before deduplication."""
    return deduplicate_sessions(FeedReader(spark, data_dir).sessions())


def corrections_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each visit's latest record, merge the corrections feed into that table and return the result."""
    feeds = FeedReader(spark, data_dir)
    root = output or new_scratch_path(spark, "merge")
    visit_table = corrections.get_visit_table(spark, files.join(root, "visits"))
    corrections.initialize_visits(visit_table, feeds.sessions())
    corrections.merge_corrections(
        visit_table,
        feeds.read("session_corrections"),
        files.join(root, "rejected_changes"),
    )
    return visit_table.read().select(
        "record_id", "change_id", *EXPORT_COLUMNS, "row_quality"
    )


def corrections_to_gold(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: date = date(2024, 4, 1),
) -> DataFrame:
    """Publish gold from each visit's latest record, then propagate corrections in two batches split at ``cut``.

    Returns the union of the three stored aggregate tables.
    """
    feeds = FeedReader(spark, data_dir)
    root = output or new_scratch_path(spark, "merge")
    lake = Lake.under(root)
    corrections_df = feeds.read("session_corrections")
    visit_table = corrections.get_visit_table(spark, lake.silver)
    corrections.initialize_visits(visit_table, feeds.sessions())
    corrections.publish_changes(visit_table, lake.gold)
    for batch_id, batch_df in enumerate(
        split_by_arrival(corrections_df, [cut], "changed_at"), start=1
    ):
        corrections.merge_corrections(
            visit_table, batch_df, files.join(root, f"rejected_changes-{batch_id}")
        )
        corrections.publish_changes(visit_table, lake.gold)
    return delivery.union_aggregate_tables(spark, lake.gold)


def star_schema_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boundaries: Sequence[date] = LOAD_BOUNDARIES[:1],
) -> DataFrame:
    """Incrementally load sessions into the star schema and return the facts joined to their dimensions."""
    location = output or new_scratch_path(spark, "star")
    for load_id, load_df in enumerate(
        split_by_arrival(FeedReader(spark, data_dir).sessions(), boundaries), start=1
    ):
        star.add_load_to_star(load_df, load_id, location)
    return star.read_star(spark, location)


def facts_clustering(
    spark: SparkSession, data_dir: str, output: str | None = None, max_files: int = 64
) -> DataFrame:
    """Write the session facts, cluster them by visitor and day, and return each row with its ``data_file``."""
    table = VersionedTable(spark, output or new_scratch_path(spark, "facts"))
    table.write(marts.session_facts(FeedReader(spark, data_dir).silver(), "record_id"))
    clustering.cluster_table(table, "fullvisitorid", "visitstarttime_ts", max_files)
    return clustering.with_data_file(table.read()).select(
        "record_id", "data_file", *marts.FACT_COLUMNS
    )


def session_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return every version of each visit, with its validity period."""
    feeds = FeedReader(spark, data_dir)
    location = output or new_scratch_path(spark, "history")
    write_table(
        build_version_history(feeds.sessions(), feeds.read("session_corrections")),
        location,
    )
    return read_table(spark, location)


def visits_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Return the version of each visit that was current at ``moment``, and when it was superseded, if ever."""
    feeds = FeedReader(spark, data_dir)
    return get_versions_as_of(
        build_version_history(feeds.sessions(), feeds.read("session_corrections")),
        moment,
    )


def kpi_range_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first: date = date(2024, 1, 20),
    last: date = date(2024, 2, 11),
) -> DataFrame:
    """Publish the daily KPIs, backfill dates from ``first`` to ``last`` with lenient parsing and return the table."""
    feeds = FeedReader(spark, data_dir)
    location = gold.write_gold_table(
        feeds.silver(), _resolve_lake(spark, output).gold, "daily_kpis"
    ).location
    maintenance.backfill_kpis(feeds.sessions(), location, first, last)
    return read_table(spark, location)


def visitor_erasure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the lake and erase the requested visitors; return each table's row count and revenue before and after."""
    lake = build_lake(spark, data_dir, output)

    def compute_totals(moment: str) -> DataFrame:
        return table_totals(read_tables(spark, lake.tables())).select(
            "table_name",
            F.col("row_count").alias(f"rows_{moment}"),
            F.col("revenue").alias(f"revenue_{moment}"),
        )

    before_df = materialize(compute_totals("before"))
    erasure.erase_visitors(
        spark, lake, FeedReader(spark, data_dir).read("erasure_requests")
    )
    return before_df.join(compute_totals("after"), "table_name").select(
        "table_name", "rows_before", "rows_after", "revenue_before", "revenue_after"
    )


def build_versioned_silver(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    full_loads: Mapping[int, date | None] = FULL_LOADS,
) -> VersionedTable:
    """Write a silver version per full load, with the rows received before its cutoff date, or all rows for ``None``."""
    silver_df = FeedReader(spark, data_dir).silver()
    table = VersionedTable(
        spark, _resolve_lake(spark, output).silver, silver.SILVER_PARTITIONS
    )
    for load_id, cutoff_date in full_loads.items():
        table.write(
            (
                silver_df
                if cutoff_date is None
                else filter_received_before(silver_df, cutoff_date)
            ),
            load_id,
        )
    return table


def build_lake(spark: SparkSession, data_dir: str, output: str | None = None) -> Lake:
    """Build the lake's six unversioned tables from all sessions and return the lake."""
    lake = _resolve_lake(spark, output)
    sessions_path = FeedReader(spark, data_dir).location("raw_sessions")
    # The feed already has the bronze schema, so the silver job need not wait for the bronze copy.
    run_concurrently(
        spark,
        [
            lambda: bronze.ingest(
                spark, sessions_path, lake.bronze, file_format="parquet"
            ),
            lambda: silver.refine(spark, sessions_path, lake.silver),
        ],
    )
    gold.publish(spark, lake.silver, lake.gold)
    return lake


def _resolve_lake(spark: SparkSession, output: str | None) -> Lake:
    return Lake.under(output or new_scratch_path(spark, "lake"))


def _materialize_silver(
    spark: SparkSession, data_dir: str, output: str | None, policy: Policy
) -> DataFrame:
    location = _resolve_lake(spark, output).silver
    silver.refine(
        spark, FeedReader(spark, data_dir).location("raw_sessions"), location, policy
    )
    return flatten(read_table(spark, location))


def _published(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> DataFrame:
    write_audit = gold.write_gold_table(
        FeedReader(spark, data_dir).silver(), _resolve_lake(spark, output).gold, name
    )
    return read_table(spark, write_audit.location)
