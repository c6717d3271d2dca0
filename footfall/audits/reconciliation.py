"""Explain the gaps between what was delivered and what was published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.evaluation import with_column_once
from footfall.functions.json_text import parse_fields
from footfall.functions.scalars import parse_integer
from footfall.operators.changes import current_visits, table_diff
from footfall.operators.marts import daily_kpis
from footfall.operators.ordered import last_before, scan_groups
from footfall.operators.validation import (
    FAIL,
    WARN,
    clean_sessions,
    flatten,
    has_label,
    validate,
)
from footfall.schemas import REQUIRED_COLUMNS, uniform_schema

_REVENUE_KEY = "transactionRevenue"
_RESTATED_MEASURES = {
    "total_sessions": "sessions",
    "total_users": "users",
    "total_pageviews": "pageviews",
    "bounce_rate": "bounce_rate",
    "transactions": "transactions",
    "revenue": "revenue",
}


def reconcile_revenue(silver: DataFrame) -> DataFrame:
    """Per visit day, what became of the revenue that the raw sessions state in any readable form.

    It was lost to a ``fail`` or ``warn`` label, ``published``, or lost to the default parsing because it is
    ``too_large`` for 32 bits or ``quoted``.
    """
    parsed = F.col("transactionrevenue")
    totals = F.col("totals")
    # Most rows are dropped unparsed: a text states revenue only if it has the key, perhaps in escapes.
    may_state = totals.contains(_REVENUE_KEY) | totals.contains("\\u")
    as_text = parse_fields(
        F.when(parsed.isNull(), totals), uniform_schema([_REVENUE_KEY])
    )[_REVENUE_KEY]
    stated = F.coalesce(parsed.cast("bigint"), parse_integer(F.col("stated_text")))
    outcome = (
        F.when(has_label(FAIL), "fail")
        .when(has_label(WARN), "warn")
        .when(parsed.isNotNull(), "published")
        .when(~stated.between(-(2**31), 2**31 - 1), "too_large")
        .otherwise("quoted")
    )
    return (
        with_column_once(flatten(silver.filter(may_state)), "stated_text", as_text)
        .filter(stated.isNotNull())
        .groupBy(F.col("date").alias("visit_date"), outcome.alias("outcome"))
        .agg(F.count("*").alias("row_count"), F.sum(stated).alias("revenue"))
    )


def reconcile_session_counts(silver: DataFrame) -> DataFrame:
    """Per day, the steps from CLEAN rows to distinct visit ids: missing ids, repeated reports and shared ids."""
    has_id = F.col("visitid").isNotNull()
    rows = F.col("rows")
    visitors = F.col("visitors")
    per_id = (
        clean_sessions(silver)
        .groupBy("date", "visitid")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("fullvisitorid").alias("visitors"),
        )
    )
    return per_id.groupBy("date").agg(
        F.sum(rows).alias("clean_rows"),
        F.sum(F.when(~has_id, rows).otherwise(0)).alias("missing_id_rows"),
        F.sum(F.when(has_id, visitors).otherwise(0)).alias("visits"),
        F.sum(F.when(has_id, rows - visitors).otherwise(0)).alias("repeat_rows"),
        F.count_if(has_id).alias("distinct_ids"),
        F.count_if(has_id & (visitors > 1)).alias("shared_ids"),
    )


def restatement_impact(sessions: DataFrame, corrections: DataFrame) -> DataFrame:
    """The days whose KPIs change if every visit counts once, with its last correction applied.

    The ``old_`` columns are as published from all delivered rows, and the ``new_`` ones as restated.
    """
    restated = daily_kpis(
        validate(current_visits(sessions, corrections, REQUIRED_COLUMNS))
    )
    return table_diff(
        daily_kpis(validate(sessions)), restated, "date", _RESTATED_MEASURES
    )


def missing_visit_numbers(silver: DataFrame) -> DataFrame:
    """Each run of numbers that is absent between two of a visitor's CLEAN visits: sessions lost or rejected."""
    numbers = (
        clean_sessions(silver)
        .select(
            "fullvisitorid", parse_integer(F.col("visitnumber"), "int").alias("number")
        )
        .dropna()
        .distinct()
    )
    steps = scan_groups(
        numbers, ["fullvisitorid"], ["number"], previous=last_before(F.col("number"))
    )
    missing = F.col("number").cast("bigint") - F.col("previous") - 1
    return steps.filter(missing > 0).select(
        "fullvisitorid",
        (F.col("previous") + 1).alias("first_missing"),
        (F.col("number") - 1).alias("last_missing"),
        missing.alias("missing_visits"),
    )
