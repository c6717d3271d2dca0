"""Load, validate and publish web-shop visits. Locations are URIs. A job that fails ends with a non-zero status."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.audits import loads, profiles, reconciliation, totals
from footfall.models import anomalies, forecast, visitors
from footfall.operators.marts import device_performance, visitor_summary
from footfall.operators.validation import (
    DEFAULT_POLICY,
    LENIENT_POLICY,
    Policy,
    Rule,
    validate,
)
from footfall.plans import (
    bronze,
    corrections,
    delivery,
    erasure,
    gold,
    incremental,
    maintenance,
    silver,
)
from footfall.plans.clustering import cluster_table
from footfall.plans.following import refresh_incrementally
from footfall.plans.lake import Lake
from footfall.plans.refresh import refresh
from footfall.plans.star import add_load_to_star
from footfall.reports import (
    attribution,
    breakdowns,
    customers,
    estimates,
    identity,
    journeys,
    traffic,
)
from footfall.schemas import EXPORT_COLUMNS
from footfall.session import build_session
from footfall.sources.exports import read_lines
from footfall.sources.keyed import read_stored
from footfall.sources.tables import READ_FORMATS, SAVE_MODES, read_table, write_table
from footfall.sources.versions import VersionedTable
from footfall.sources.writing import unsorted_writes
from footfall.streaming import aggregates, layers, monitors
from footfall.streaming.readers import stream_feed
from footfall.streaming.sinks import Run

Arguments = argparse.Namespace

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "approx_channel_overlap": estimates.channel_overlap,
    "approx_daily_kpis": estimates.estimated_daily_kpis,
    "approx_heavy_visitors": estimates.heavy_visitors,
    "approx_revenue_quantiles": estimates.revenue_quantiles,
    "channel_attribution": attribution.touch_attribution,
    "cohort_retention": traffic.weekly_cohorts,
    "column_profile": profiles.profile_columns,
    "conversion_funnel": journeys.funnel_by_first_channel,
    "conversion_paths": attribution.purchase_paths,
    "device_cube": breakdowns.device_subtotals,
    "device_mix_drift": breakdowns.monthly_drift,
    "device_performance": device_performance,
    "device_switches": journeys.device_transitions,
    "engagement_percentiles": breakdowns.exact_percentiles,
    "first_purchase_lag": journeys.path_to_first_purchase,
    "json_key_profile": profiles.profile_json_keys,
    "late_arrival_report": loads.arrival_completeness,
    "markov_attribution": attribution.removal_effects,
    "new_vs_returning": traffic.kpis_by_visitor_type,
    "period_kpis": traffic.kpis_by_period,
    "revenue_bridge": breakdowns.monthly_revenue_bridge,
    "revenue_concentration": lambda rows: customers.rank_visitors_by_revenue(
        visitor_summary(rows)
    ),
    "revenue_reconciliation": reconciliation.reconcile_revenue,
    "robot_visitors": customers.suspected_robots,
    "rolling_active_users": traffic.active_users,
    "rule_outcome_report": loads.rule_outcomes,
    "session_anomaly_scores": anomalies.anomaly_scores,
    "session_count_reconciliation": reconciliation.reconcile_session_counts,
    "session_running_totals": journeys.running_totals,
    "top_visitors_by_country": customers.top_spenders,
    "traffic_source_performance": breakdowns.source_performance,
    "visit_number_gaps": reconciliation.missing_visit_numbers,
    "visitor_sample": estimates.sample_visitors,
}

DATED_REPORTS: dict[str, Callable[[DataFrame, date], DataFrame]] = {
    "daily_traffic_forecast": forecast.forecast_traffic,
    "traffic_anomalies": traffic.unusual_days,
    "visitor_return_model": visitors.predict_returns,
    "visitor_revenue_forecast": visitors.predict_revenue,
    "visitor_rfm": customers.rfm_scores,
}

EXPORTS = {
    "csv": delivery.export_clean_csv,
    "orc": delivery.archive_as_orc,
    "by-day": delivery.write_facts_by_day,
}

SESSION_STREAMS = {
    "alerts": monitors.quality_alerts_stream,
    "bursts": monitors.visitor_bursts_stream,
    "daily-kpis": aggregates.daily_kpis_stream,
    "dedup": layers.deduplicate_stream,
    "silver": layers.refine_stream,
    "visitor-summary": aggregates.visitor_summary_stream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that ``argv`` names, logging the rows and columns that it reads and writes."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    args.run(build_session(args.master), args)


def _bronze(spark: SparkSession, args: Arguments) -> None:
    """Copy raw exports to bronze."""
    bronze.ingest(
        spark,
        args.raw,
        args.bronze,
        file_format=args.format,
        mode=args.mode,
        **_get_read_options(args),
    )


def _bronze_well_formed(spark: SparkSession, args: Arguments) -> None:
    """Load CSV exports, setting damaged lines aside."""
    bronze.ingest_with_quarantine(
        read_lines(spark, args.raw), args.bronze, args.quarantine
    )


def _bronze_matching(spark: SparkSession, args: Arguments) -> None:
    """Load only the CSV exports that have the expected header."""
    write_table(
        bronze.ingest_with_schema_enforcement(read_lines(spark, args.raw), args.bronze),
        args.verdicts,
    )


def _bronze_widening(spark: SparkSession, args: Arguments) -> None:
    """Load CSV exports with differing headers into one wide table."""
    bronze.ingest_with_schema_evolution(
        read_lines(spark, args.raw), args.bronze, args.max_columns
    )


def _audit_files(spark: SparkSession, args: Arguments) -> None:
    """Count the rows of each raw export by label."""
    write_table(loads.audit_files(spark, args.raw, _build_policy(args)), args.target)


def _silver(spark: SparkSession, args: Arguments) -> None:
    """Validate bronze into silver."""
    silver.refine(spark, args.bronze, args.silver, _build_policy(args))


def _gate(spark: SparkSession, args: Arguments) -> None:
    """Validate bronze into silver, holding back days with too many failing rows."""
    validated = validate(read_table(spark, args.bronze), _build_policy(args))
    write_table(
        silver.apply_quality_gate(validated, args.silver, args.held), args.verdicts
    )


def _gold(spark: SparkSession, args: Arguments) -> None:
    """Publish the four gold tables from silver."""
    if args.release is None:
        gold.publish(spark, args.silver, args.gold, as_of=args.as_of)
    else:
        gold.publish_release(
            read_stored(spark, args.silver, args.as_of), args.gold, args.release
        )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild bronze, silver and gold from the raw exports."""
    lake = Lake(args.bronze, args.silver, args.gold)
    retrying = {"retries": args.retries, "retry_delay": args.delay}
    refresh(
        spark,
        args.raw,
        lake,
        policy=_build_policy(args),
        **_get_read_options(args),
        **retrying,
    )


def _refresh_changes(spark: SparkSession, args: Arguments) -> None:
    """Bring a versioned lake in step with the exports that were added, replaced or withdrawn since the last run."""
    lake = Lake(args.bronze, args.silver, args.gold)
    refresh_incrementally(
        spark, args.raw, lake, by_header=args.by_header, policy=_build_policy(args)
    )


def _add_load(spark: SparkSession, args: Arguments) -> None:
    """Add one load of bronze rows to versioned silver, daily KPIs and visitor summary."""
    load = read_table(spark, args.load)
    policy = _build_policy(args)
    incremental.add_load_to_kpis(load, args.id, args.silver, args.kpis, policy)
    incremental.add_load_to_summary(load, args.id, args.summary, policy)
    if args.devices:
        incremental.add_load_to_devices(load, args.id, args.devices, policy)


def _star(spark: SparkSession, args: Arguments) -> None:
    """Add one load of bronze rows to a fact table and its dimensions."""
    add_load_to_star(
        read_table(spark, args.load), args.id, args.star, _build_policy(args)
    )


def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Keep the present rows of a plain table as a numbered version."""
    VersionedTable(spark, args.versions).write(read_table(spark, args.table), args.id)


def _restore(spark: SparkSession, args: Arguments) -> None:
    """Make an earlier version of a versioned table current again."""
    VersionedTable(spark, args.versions).restore(args.id)


def _expire(spark: SparkSession, args: Arguments) -> None:
    """Give up all but the newest versions of a table, and print the folders that can now be removed."""
    for folder in VersionedTable(spark, args.versions).expire(args.keep):
        print(folder)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite versioned silver into few large files."""
    maintenance.compact_silver(VersionedTable(spark, args.silver))


def _cluster(spark: SparkSession, args: Arguments) -> None:
    """Lay a versioned table out so that lookups by either of two columns skip most files."""
    cluster_table(VersionedTable(spark, args.versions), *args.by, args.files)


def _correct(spark: SparkSession, args: Arguments) -> None:
    """Merge a correction feed into a versioned table of visits, which starts as the latest reports in bronze."""
    visits = corrections.get_visit_table(spark, args.visits)
    policy = _build_policy(args)
    corrections.initialize_visits(visits, read_table(spark, args.bronze), policy)
    corrections.merge_corrections(
        visits, read_table(spark, args.corrections), args.rejects, policy
    )
    if args.gold:
        corrections.publish_changes(visits, args.gold)


def _persons(spark: SparkSession, args: Arguments) -> None:
    """Group the visitor ids in a table of sign-ins into persons."""
    write_table(
        identity.stitch_visitors(read_table(spark, args.logins), args.max_accounts),
        args.target,
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Recompute a range of days in the published daily KPIs."""
    maintenance.backfill_kpis(
        read_table(spark, args.bronze),
        args.kpis,
        args.first,
        args.last,
        _build_policy(args),
    )


def _erase(spark: SparkSession, args: Arguments) -> None:
    """Remove the visitors in a table of requests from all layers."""
    lake = Lake(args.bronze, args.silver, args.gold)
    erasure.erase_visitors(spark, lake, read_table(spark, args.requests))


def _erase_versions(spark: SparkSession, args: Arguments) -> None:
    """Remove the visitors in a table of requests from every version of a table."""
    erasure.erase_from_versions(
        VersionedTable(spark, args.versions), read_table(spark, args.requests)
    )


def _check(spark: SparkSession, args: Arguments) -> None:
    """Fail unless every layer's control totals agree with those of the layer before."""
    checks = totals.lake_consistency(spark, Lake(args.bronze, args.silver, args.gold))
    if differences := checks.filter("NOT agrees").collect():
        raise SystemExit(
            "\n".join(
                f"{d.table_name}: {d.measure} is {d.found}, not {d.expected}"
                for d in differences
            )
        )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Hand silver on as CLEAN CSV files, an ORC archive or facts by day."""
    EXPORTS[args.name](read_stored(spark, args.silver, args.as_of), args.target)


def _report(spark: SparkSession, args: Arguments) -> None:
    """Compute an audit, report or prediction from stored silver."""
    rows = read_stored(spark, args.silver, args.as_of)
    result = (
        DATED_REPORTS[args.name](rows, args.date)
        if args.name in DATED_REPORTS
        else REPORTS[args.name](rows)
    )
    write_table(result, args.target, args.format, single_file=args.single_file)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current as files land: CSV exports for bronze, Parquet sessions for the others."""
    run = Run(args.checkpoint, args.every)
    with unsorted_writes(spark):
        if args.name == "bronze":
            query = layers.ingest_stream(
                spark, args.landing, args.target, run, args.files_per_batch
            )
        else:
            sessions = stream_feed(
                spark,
                args.landing,
                read_table(spark, args.landing).schema,
                args.files_per_batch,
            )
            query = SESSION_STREAMS[args.name](sessions, args.target, run)
        query.awaitTermination()


def _stream_lake(spark: SparkSession, args: Arguments) -> None:
    """Carry CSV exports through all layers as they land, matching columns by each file's header."""
    lake = Lake(args.bronze, args.silver, args.gold)
    run = Run(args.checkpoint, args.every)
    layers.start_medallion_stream(
        spark, args.raw, lake, run, args.files_per_batch, _build_policy(args)
    ).awaitTermination()


def _get_read_options(args: Arguments) -> dict[str, object]:
    return {
        "file_name": args.file,
        "columns": args.columns,
        "by_header": args.by_header,
    }


def _build_policy(args: Arguments) -> Policy:
    base = LENIENT_POLICY if args.lenient else DEFAULT_POLICY
    rules = [Rule(*rule) for rule in args.rule]
    return replace(
        base,
        strict=args.strict,
        time_formats=args.time_format or base.time_formats,
        extra_rules=rules,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="job")

    validating = argparse.ArgumentParser(add_help=False)
    validating.add_argument(
        "--strict",
        action="store_true",
        help="a rule that cannot be judged counts as broken",
    )
    validating.add_argument(
        "--lenient",
        action="store_true",
        help="accept quoted counters and more time formats",
    )
    validating.add_argument(
        "--time-format", action="append", help="pattern of the start time, or 'epoch'"
    )
    validating.add_argument(
        "--rule",
        action="append",
        default=[],
        nargs=3,
        metavar=("NAME", "SEVERITY", "SQL"),
    )

    looking_back = argparse.ArgumentParser(add_help=False)
    looking_back.add_argument(
        "--as-of", type=int, help="read the version of silver at or below this id"
    )

    streaming = argparse.ArgumentParser(add_help=False)
    streaming.add_argument(
        "--every",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    streaming.add_argument("--files-per-batch", type=int)

    matching = argparse.ArgumentParser(add_help=False)
    matching.add_argument(
        "--by-header",
        action="store_true",
        help="find the export columns by each file's header",
    )

    reading = argparse.ArgumentParser(add_help=False, parents=[matching])
    reading.add_argument(
        "--file", default="", help="read only this file of the raw folder"
    )
    reading.add_argument(
        "--names-from-header",
        dest="columns",
        action="store_const",
        default=EXPORT_COLUMNS,
    )

    def add(
        run: Callable,
        locations: str,
        *options: argparse.ArgumentParser,
        names: Sequence[str] = (),
    ):
        job = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(
            job, help=run.__doc__, description=run.__doc__, parents=options
        )
        command.set_defaults(run=run)
        if names:
            command.add_argument("name", choices=sorted(names))
        for location in locations.split():
            command.add_argument(location)
        return command

    command = add(_bronze, "raw bronze", reading)
    command.add_argument("--format", choices=READ_FORMATS, default="csv")
    command.add_argument("--mode", choices=SAVE_MODES, default="overwrite")
    add(_bronze_well_formed, "raw bronze quarantine")
    add(_bronze_matching, "raw bronze verdicts")
    add(_bronze_widening, "raw bronze").add_argument(
        "--max-columns", type=int, help="refuse a wider load"
    )
    add(_audit_files, "raw target", validating)
    add(_silver, "bronze silver", validating)
    add(_gate, "bronze silver held verdicts", validating)
    command = add(_gold, "silver gold", looking_back)
    command.add_argument(
        "--release", type=int, help="publish all tables at once under this id"
    )

    command = add(_refresh, "raw bronze silver gold", reading, validating)
    command.add_argument(
        "--retries", type=int, default=1, help="how often a failed layer runs again"
    )
    command.add_argument(
        "--delay", type=float, default=300.0, help="seconds before it does"
    )

    add(_refresh_changes, "raw bronze silver gold", matching, validating)

    command = add(_add_load, "load silver kpis summary", validating)
    command.add_argument("--id", type=int, required=True)
    command.add_argument(
        "--devices", help="also keep device performance at this location"
    )
    add(_star, "load star", validating).add_argument("--id", type=int, required=True)
    add(_snapshot, "table versions").add_argument(
        "--id", type=int, help="the next number if left out"
    )
    add(_restore, "versions").add_argument("--id", type=int, required=True)
    add(_expire, "versions").add_argument("--keep", type=int, required=True)
    add(_compact, "silver")

    command = add(_cluster, "versions")
    command.add_argument("--by", nargs=2, required=True, metavar="COLUMN")
    command.add_argument("--files", type=int, required=True)

    command = add(_correct, "bronze corrections visits rejects", validating)
    command.add_argument(
        "--gold",
        help="also carry the changes through to versioned gold tables in this folder",
    )
    add(_persons, "logins target").add_argument(
        "--max-accounts", type=int, help="leave out visitors with more"
    )

    command = add(_backfill, "bronze kpis", validating)
    command.add_argument("--first", type=date.fromisoformat, required=True)
    command.add_argument("--last", type=date.fromisoformat, required=True)
    add(_erase, "bronze silver gold requests")
    add(_erase_versions, "versions requests")
    add(_check, "bronze silver gold")
    add(_export, "silver target", looking_back, names=list(EXPORTS))

    command = add(
        _report, "silver target", looking_back, names=[*REPORTS, *DATED_REPORTS]
    )
    command.add_argument(
        "--date",
        type=date.fromisoformat,
        default=date.today(),
        help="report date or cut-off",
    )
    command.add_argument("--format", default="parquet")
    command.add_argument("--single-file", action="store_true")

    add(
        _stream,
        "landing target checkpoint",
        streaming,
        names=["bronze", *SESSION_STREAMS],
    )
    add(_stream_lake, "raw bronze silver gold checkpoint", streaming, validating)
    return parser
