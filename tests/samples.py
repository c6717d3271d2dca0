"""Builders for small test inputs. All visitors, shops and values in the tests are synthetic."""

import csv
import io
import json
from datetime import datetime
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.operators.validation import DEFAULT_POLICY, Policy, validate
from footfall.schemas import EXPORT_COLUMNS, EXPORT_HEADER, SESSION_SCHEMA
from footfall.sources.tables import create_small_dataframe

HEADER = ",".join(EXPORT_HEADER)

_ids = count(1)


def make_totals_json(**counters) -> str:
    return json.dumps(counters, separators=(",", ":"))


def device(category="desktop", browser="Lumen", operating_system="Pane") -> str:
    return json.dumps(
        {
            "browser": browser,
            "operatingSystem": operating_system,
            "deviceCategory": category,
        }
    )


def purchase(revenue, pageviews=3) -> str:
    return make_totals_json(
        pageviews=pageviews, transactions=1, transactionRevenue=revenue
    )


def make_session(**overrides) -> dict:
    """Return a session record for a new visit, with ``overrides`` applied to defaults that validate as CLEAN."""
    record_id = next(_ids)
    defaults = {
        "record_id": record_id,
        "received_at": datetime(2024, 1, 1, 12),
        "fullvisitorid": "visitor-1",
        "visitid": str(record_id),
        "visitnumber": "1",
        "visitstarttime": "20240101",
        "device": device(),
        "totals": make_totals_json(visits=1, hits=3, pageviews=2),
        "channelgrouping": "Direct",
        "geonetwork": '{"country":"Norland"}',
        "trafficsource": '{"source":"(direct)"}',
    }
    return defaults | overrides


def table(
    spark: SparkSession, rows: list[dict], schema: StructType = SESSION_SCHEMA
) -> DataFrame:
    return create_small_dataframe(
        spark, [[row[name] for name in schema.names] for row in rows], schema.toDDL()
    )


def make_silver_df(
    spark: SparkSession, rows: list[dict], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    return validate(table(spark, rows), policy)


def csv_line(row: dict, columns=EXPORT_COLUMNS) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow([row.get(name) for name in columns])
    return buffer.getvalue()


def write_files(directory: Path, contents: dict[str, list[str]]) -> str:
    """Write ``contents``, a mapping of relative file paths to lines, and return the directory path."""
    for name, lines in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)
