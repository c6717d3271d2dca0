"""Integer, timestamp and calendar period expressions, independent of the session's ANSI mode and time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_DATE = "yyyyMMdd"
DASHED_DATE = "yyyy-MM-dd"
EPOCH_SECONDS = "epoch"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits, ignoring surrounding whitespace. Return null if invalid or out of range."""
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*\z"), text.try_cast(data_type))


def parse_time(text: Column, formats: Sequence[str] = (COMPACT_DATE,)) -> Column:
    """Parse a ``timestamp_ntz`` using the first of ``formats`` that matches the entire untrimmed text.

    Each format is a Spark datetime pattern, or ``EPOCH_SECONDS`` for a ten-digit Unix timestamp in UTC.
    """
    return F.coalesce(
        *(
            _parse_with_format(text, time_format).cast("timestamp_ntz")
            for time_format in formats
        )
    )


def _parse_with_format(text: Column, time_format: str) -> Column:
    # The common formats bypass Spark's pattern parser, which uses the session time zone and
    # therefore shifts a midnight that falls in a DST gap. Year 0 is rejected because the calendar has none.
    if time_format == COMPACT_DATE:
        iso_date = F.concat_ws(
            "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
        )
        return F.when(text.rlike(r"^(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))
    if time_format == DASHED_DATE:
        return F.when(
            text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
        )
    if time_format == EPOCH_SECONDS:
        seconds = F.when(text.rlike(r"^[0-9]{10}\z"), text.try_cast("bigint"))
        return F.timestamp_add(
            "SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
        )
    return F.try_to_timestamp(text, F.lit(time_format))


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a ``timestamp_ntz`` column."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def period_start(day: Column, grain: str) -> Column:
    """Truncate ``day`` to the start of its week (Monday), month, quarter or year. Return null for grain ``all``."""
    return F.lit(None).cast("date") if grain == "all" else F.trunc(day, grain)


def explode_periods(day: Column, grains: Sequence[str]) -> Column:
    """Return a generator expression that emits one ``(grain, period_start)`` row per grain."""
    periods = [
        F.struct(F.lit(g).alias("grain"), period_start(day, g).alias("period_start"))
        for g in grains
    ]
    return F.inline(F.array(*periods))


def visitor_bucket(col_name: str) -> Column:
    """Hash a visitor id column into one of 4,096 buckets, used to sort stored rows for data skipping."""
    return F.pmod(F.xxhash64(col_name), F.lit(4096)).cast("int")
