"""Column names and schemas of the input feeds."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column names and JSON keys as they appear in the shop's exports. Tables use the same names in lower case.
EXPORT_HEADER = (
    "fullVisitorId",
    "visitId",
    "visitNumber",
    "visitStartTime",
    "device",
    "totals",
    "channelGrouping",
    "geoNetwork",
    "trafficSource",
)
DEVICE_KEYS = ("browser", "operatingSystem", "deviceCategory")
COUNTER_KEYS = (
    "visits",
    "hits",
    "pageviews",
    "bounces",
    "transactions",
    "transactionRevenue",
)
SOURCE_KEYS = ("source", "medium", "campaign")

EXPORT_COLUMNS = tuple(name.lower() for name in EXPORT_HEADER)
DEVICE_COLUMNS = tuple(key.lower() for key in DEVICE_KEYS)
COUNTER_COLUMNS = tuple(key.lower() for key in COUNTER_KEYS)

# Validation requires these columns; any others pass through unchanged.
REQUIRED_COLUMNS = (
    "fullvisitorid",
    "visitid",
    "visitnumber",
    "visitstarttime",
    "device",
    "totals",
)

# A visit id is a start time in seconds and is not unique across visitors, so visits need a composite key.
VISIT_KEY = ("fullvisitorid", "visitid")


def build_uniform_schema(
    names: Iterable[str], data_type: DataType = StringType()
) -> StructType:
    """Build a schema of nullable columns that all have the same type, string by default."""
    return StructType([StructField(name, data_type) for name in names])


EXPORT_SCHEMA = build_uniform_schema(EXPORT_COLUMNS)

SESSION_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *EXPORT_SCHEMA,
    ]
)

CORRECTION_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("change_type", StringType()),
        *EXPORT_SCHEMA,
    ]
)

LOGIN_SCHEMA = StructType(
    [
        StructField("login_id", LongType()),
        StructField("login_at", TimestampNTZType()),
        StructField("fullvisitorid", StringType()),
        StructField("account_id", LongType()),
    ]
)


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it is non-empty and not in ``existing_names`` (case-insensitive)."""
    lowercase_names = {name.lower() for name in existing_names}
    while not candidate or candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"
