"""Measures shared by gold tables and reports.

They are computed in two steps. ``additive_aggregates`` reduces flattened sessions to counts and sums, which can be
rolled up to any coarser grain. ``kpi_columns`` and ``performance_columns`` then derive the published measures.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDITIVE_MEASURES = (
    "identified_rows",
    "bounce_rows",
    "pageview_rows",
    "total_pageviews",
    "transactions",
    "revenue",
)


def additive_aggregates() -> list[Column]:
    """Return additive aggregates over flattened sessions. A sum is null if its group has no non-null values."""
    aggregates = (
        F.count("visitid"),
        F.count_if(F.col("bounces") == 1),
        F.count("pageviews"),
        F.sum("pageviews"),
        F.sum("transactions"),
        F.sum("transactionrevenue"),
    )
    return [
        aggregate.alias(name)
        for name, aggregate in zip(ADDITIVE_MEASURES, aggregates, strict=True)
    ]


def sum_columns(*names: str) -> list[Column]:
    """Sum each of the given columns, preserving its name."""
    return [F.sum(name).alias(name) for name in names]


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integer columns, rounding half away from zero. Return null when the denominator is 0.

    Decimal division preserves exact ties such as 201/200, which binary floating point does not.
    """
    ratio = F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return F.round(ratio, scale).cast("double")


def bounce_rate() -> Column:
    """Return bounces per row with a visit id. Bounces without an id are also counted, so the rate can exceed 1."""
    return rounded_ratio(F.col("bounce_rows"), F.col("identified_rows"), 4).alias(
        "bounce_rate"
    )


def kpi_columns(
    sessions_col: str = "total_sessions", users_col: str = "total_users"
) -> list[Column | str]:
    """Return the six KPI measures, derived from the additive aggregates and the two distinct counts."""
    return [
        sessions_col,
        users_col,
        "total_pageviews",
        bounce_rate(),
        "transactions",
        "revenue",
    ]


def performance_columns() -> list[Column | str]:
    """Return the six performance measures, derived from the additive aggregates and ``total_users``.

    Sessions are counted as rows here, not as distinct ids.
    """
    return [
        F.col("identified_rows").alias("total_sessions"),
        "total_users",
        rounded_ratio(F.col("total_pageviews"), F.col("pageview_rows"), 2).alias(
            "avg_pageviews"
        ),
        bounce_rate(),
        "transactions",
        "revenue",
    ]


def is_purchase() -> Column:
    """Return whether a flattened session has transactions. The result is never null."""
    return F.coalesce(F.col("transactions") > 0, F.lit(False))


def positive_or_zero(col_name: str) -> Column:
    """Return the column's value if it is positive, otherwise 0."""
    return F.greatest(F.col(col_name), F.lit(0))
