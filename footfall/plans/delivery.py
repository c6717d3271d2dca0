"""Export data lake tables in the formats required by downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.scalars import day_of
from footfall.operators.marts import session_facts
from footfall.operators.validation import CLEAN, has_label
from footfall.plans.lake import get_gold_locations, read_tables
from footfall.schemas import EXPORT_HEADER
from footfall.sources.tables import TableAudit, read_table, write_table

# Sessions repeat the same JSON keys on every line, so even the fastest level compresses well.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def archive_as_orc(silver: DataFrame, archive: str) -> TableAudit:
    """Write silver as ORC. The quality label stays in the files, so other engines need no partition discovery."""
    return write_table(silver, archive, "orc")


def export_clean_csv(
    silver: DataFrame, folder: str, gzipped: bool = False
) -> TableAudit:
    """Write the CLEAN sessions in the raw export CSV format, which the bronze job can re-ingest.

    The format has one record per line, so line breaks inside values are replaced with spaces. The bronze job also
    reads ``gzipped`` files, but they are not splittable, so each is read by a single task.
    """
    columns = [
        F.regexp_replace(name.lower(), r"[\r\n]", " ").alias(name)
        for name in EXPORT_HEADER
    ]
    return write_table(
        silver.filter(has_label(CLEAN)).select(*columns),
        folder,
        "csv",
        **(_GZIP_OPTIONS if gzipped else {})
    )


def write_facts_by_day(silver: DataFrame, location: str) -> DataFrame:
    """Write the session facts partitioned by ``visit_date`` and return the stored table.

    Rebalancing keeps the file count per partition low while still splitting dates too large for one task.
    """
    facts = session_facts(silver).withColumn("visit_date", day_of("visitstarttime_ts"))
    write_table(
        facts.hint("rebalance", "visit_date"), location, partition_by=["visit_date"]
    )
    return read_table(silver.sparkSession, location, schema=facts.schema)


def write_json_report(report: DataFrame, folder: str) -> DataFrame:
    """Write an aggregated table as a single JSON Lines file and return the data read back from it."""
    write_table(report, folder, "json", single_file=True)
    return read_table(report.sparkSession, folder, "json", schema=report.schema)


def union_aggregate_tables(spark: SparkSession, gold_path: str) -> DataFrame:
    """Union the three gold aggregate tables, tagging each row with its ``table_name``. Missing columns are null."""
    tables = read_tables(spark, get_gold_locations(gold_path))
    daily, visitors, devices = (
        tables[name].withColumn("table_name", F.lit(name))
        for name in ("daily_kpis", "visitor_summary", "device_performance")
    )
    combined = daily.unionByName(devices, allowMissingColumns=True).unionByName(
        visitors, allowMissingColumns=True
    )
    key_columns = ["table_name", "date", "fullvisitorid", "device_category", "browser"]
    traffic_columns = [
        "total_sessions",
        "total_users",
        "total_pageviews",
        "avg_pageviews",
    ]
    return combined.select(
        *dict.fromkeys([*key_columns, *traffic_columns, *combined.columns])
    )
