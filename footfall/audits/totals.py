"""Control totals for reconciling layers and pipeline runs."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.validation import CLEAN, clean_sessions, flatten
from footfall.plans.lake import Lake, run_concurrently
from footfall.sources.keyed import read_stored
from footfall.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

_TRANSACTION_COLUMNS = ("transactions", "total_transactions")
_REVENUE_COLUMNS = ("revenue", "total_revenue", "transactionrevenue")

# Table name -> (source table, {measure: (source aggregate, target aggregate)}).
_CONTROL_TOTALS = {
    "silver": (
        "bronze",
        {"row_count": ("count(*)",) * 2, "visits": ("count(visitid)",) * 2},
    ),
    "session_facts": (
        "silver",
        {
            "row_count": ("count(*)",) * 2,
            "clean_rows": (f"count_if(row_quality = '{CLEAN}')",) * 2,
            "pageviews": ("sum(pageviews)",) * 2,
            "transactions": ("sum(transactions)",) * 2,
            "revenue": ("sum(transactionrevenue)",) * 2,
        },
    ),
    "daily_kpis": (
        "clean_silver",
        {
            "row_count": ("count(DISTINCT date)", "count(*)"),
            "visits": (
                "count(DISTINCT date, visitid)",
                "coalesce(sum(total_sessions), 0)",
            ),
            "pageviews": ("sum(pageviews)", "sum(total_pageviews)"),
            "transactions": ("sum(transactions)",) * 2,
            "revenue": ("sum(transactionrevenue)", "sum(revenue)"),
        },
    ),
    "visitor_summary": (
        "clean_silver",
        {
            "row_count": ("count(DISTINCT fullvisitorid)", "count(*)"),
            "visits": ("count(visitid)", "coalesce(sum(totals_visits), 0)"),
            "transactions": ("sum(transactions)", "sum(total_transactions)"),
            "revenue": ("sum(transactionrevenue)", "sum(total_revenue)"),
        },
    ),
    "device_performance": (
        "clean_silver",
        {
            "row_count": (
                "count(DISTINCT struct(devicecategory, browser))",
                "count(*)",
            ),
            "visits": ("count(visitid)", "coalesce(sum(total_sessions), 0)"),
            "transactions": ("sum(transactions)",) * 2,
            "revenue": ("sum(transactionrevenue)", "sum(revenue)"),
        },
    ),
}


def table_totals(
    tables: Mapping[str, DataFrame], with_users: bool = False
) -> DataFrame:
    """Return row and column counts, transactions and revenue per table. Sums are null if a table has no such values."""
    totals_df = reduce(
        DataFrame.unionByName,
        [_compute_table_totals(name, df) for name, df in tables.items()],
    )
    return totals_df if with_users else totals_df.drop("users")


def load_totals(bronze: DataFrame) -> DataFrame:
    """Summarize a table's loads in one row: row count, distinct record count and ``received_at`` range."""
    return bronze.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("record_id").alias("record_count"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def label_totals(silver: DataFrame) -> DataFrame:
    """Return row count, distinct record count and revenue per quality label. Silver rewrites must preserve these."""
    return (
        flatten(silver)
        .groupBy("row_quality")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("record_id").alias("record_count"),
            F.sum("transactionrevenue").alias("revenue"),
        )
    )


def lake_consistency(spark: SparkSession, lake: Lake) -> DataFrame:
    """Reconcile each stored table's row, visit, pageview and sales totals against its source table.

    Returns one row per table and ``measure``; a mismatch indicates a stale or partially written layer. A missing
    or corrupt table has ``found`` = 0 for the ``readable`` measure, and every check involving it fails.
    """
    agg_exprs: dict[str, set[str]] = {}
    for name, (source, measures) in _CONTROL_TOTALS.items():
        for table_name, exprs in zip(
            (source, name), zip(*measures.values(), strict=True), strict=True
        ):
            agg_exprs.setdefault(table_name, set()).update(exprs)

    def collect_totals(name: str) -> dict[str, int | None]:
        try:
            df = read_stored(spark, lake.tables()[name.removeprefix("clean_")])
            df = {"silver": flatten, "clean_silver": clean_sessions}.get(
                name, lambda x: x
            )(df)
            return dict(
                zip(
                    agg_exprs[name],
                    df.selectExpr(*agg_exprs[name]).first(),
                    strict=True,
                )
            )
        except (PySparkException, Py4JJavaError) as error:
            log.warning("%s cannot be read: %s", name, str(error).partition("\n")[0])
            return {}

    totals = dict(
        zip(
            agg_exprs,
            run_concurrently(
                spark, [partial(collect_totals, name) for name in agg_exprs]
            ),
            strict=True,
        )
    )
    checks = [
        (name, "readable", None, 1, int(bool(totals[name])), bool(totals[name]))
        for name in lake.tables()
    ]
    for name, (source, measures) in _CONTROL_TOTALS.items():
        for measure, (source_expr, target_expr) in measures.items():
            expected = totals[source].get(source_expr)
            actual = totals[name].get(target_expr)
            is_match = bool(totals[source] and totals[name]) and expected == actual
            checks.append((name, measure, source, expected, actual, is_match))
    schema = "table_name string, measure string, built_from string, expected bigint, found bigint, agrees boolean"
    return create_small_dataframe(spark, checks, schema)


def _compute_table_totals(name: str, df: DataFrame) -> DataFrame:
    flat_df = flatten(df) if "totals_parsed" in df.columns else df

    def sum_first_existing(candidates: tuple[str, ...]) -> Column:
        existing_cols = [column for column in candidates if column in flat_df.columns]
        return F.sum(existing_cols[0]) if existing_cols else F.lit(None).cast("bigint")

    return flat_df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        sum_first_existing(("total_users",)).alias("users"),
        sum_first_existing(_TRANSACTION_COLUMNS).alias("transactions"),
        sum_first_existing(_REVENUE_COLUMNS).alias("revenue"),
    )
