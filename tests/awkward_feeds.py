"""Generate small synthetic test feeds with many ties, duplicates and malformed values."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from footfall.schemas import (
    CORRECTION_SCHEMA,
    EXPORT_COLUMNS,
    LOGIN_SCHEMA,
    SESSION_SCHEMA,
)
from tests.samples import HEADER, csv_line, device, make_totals_json

SKEWED_VISITOR_ID = "shared-cookie"

EDGE_CASE_VISITOR_IDS = [
    None,
    "",
    "12345",
    "abcdef",
    "ABCDEF",
    " abcdef",
    "(not set)",
    "😀😀😀",
    "😀😀😀😀😀😀",
    "￯abcde",
]
EDGE_CASE_IDS = [
    None,
    "",
    "0",
    "-1",
    "01",
    " 1",
    "+1",
    "\t7\n",
    "1.0",
    "1e3",
    "n/a",
    "２",
    "9" * 20,
    "2147483648",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "20240230",
    "2024011",
    "20240301 ",
    "00000101",
    "2024-02-01",
    "2024-2-1",
    "1706745601",
]
EDGE_CASE_DATES = [
    "00010101",
    "15821010",
    "19700101",
    "20240310",
    "20310101",
    "99991231",
]
INVALID_JSON = [
    None,
    "",
    " ",
    "undefined",
    "null",
    "7",
    "[]",
    "{}",
    '[{"pageviews":1}]',
    "{'browser':'x','hits':1}",
]
EDGE_CASE_DEVICES = [
    '{"browser":"Lumen","operatingSystem":"Pa',
    '{"browser":"Lumen"} trailing',
    '{"browser":"Lumen"}}',
    ' {"browser":"", "deviceCategory":" mobile"} ',
    '{"Browser":"Lumen","browser":null,"screen":{"browser":"inner"},"plugins":[1,{}]}',
    '{"browser":"a \\"b\\", c} \\\\ \\u00e9 😀","deviceCategory":"Tablet","":true}',
    '{"browser":"line\\nbreak",\r\n"deviceCategory":"mobile"}',
]
EDGE_CASE_TOTALS = [
    '{"pageviews":"4","hits":5,"transactions":"1","transactionRevenue":" +70 "}',
    '{"pageviews":2,"transactions":1,"transactionRevenue":3000000000}',
    '{"pageviews":2,"transactions":1,"transactionRevenue":"-3000000000"}',
    '{"pageviews":2.0,"transactions":2,"transactionRevenue":1.5}',
    '{"pageviews":2,"transactions":1,"transactionRevenue":0}',
    '{"pageviews":-3,"transactions":-1,"transactionRevenue":-40}',
    '{"pageviews":2147483647,"hits":-2147483648,"transactions":2147483647,"transactionRevenue":2147483647}',
    '{"transaction\\u0052evenue":"12"}',
    '{"transactionRevenue":90}',
    '{"transactions":1}',
    '{"bounces":1}',
    '{"bounces":1,"pageviews":3}',
    '{"pageViews":3,"visits":null,"extra":{"pageviews":9}}',
    '{"pageviews":3,"transactions":1,"transactionRev',
]
CHANNELS = [
    "Direct",
    "Direct",
    "Organic Search",
    "Social",
    "Email",
    "direct",
    "Direct ",
    "",
    None,
]
GEO_NETWORKS = [
    '{"country":"Norland"}',
    '{"country":"Norland"}',
    '{"country":"Südmark"}',
    '{"city":"x"}',
    '{"country":"No',
]
TRAFFIC_SOURCES = [
    '{"source":"a.example","medium":"cpc","campaign":"x, \\"y\\""}',
    '{"source":"(direct)"}',
    '{"Source":1}',
]
EDGE_CASE_CSV_LINES = [
    *("", "  ", "\t", HEADER),
    *("short,1", ",,,,,,,,", "#a,b", "a," * 12),
    *('"",a"b,"c""d,e",\\,"open, quote', '"', 'visitor-1,1,1,20240101,"'),
]
EDGE_CASE_JSON_LINES = [
    "",
    " ",
    "plain text",
    "17",
    "null",
    "{}",
    '[{"fullVisitorId":"in-array"},{"fullVisitorId":"in-array"}]',
    '{"fullVisitorId":"cut-off","device":{"browser":"Lu',
    '{"fullVisitorId":"trailing"} text',
    '{"visitId":123456789012345678901234,"visitNumber":"3","totals":{"pageviews":2.5,"transactionRevenue":"9"}}',
    '{"visitId":"n/a","visitNumber":1e2,"device":{"Browser":"other case"},"totals":{"pageViews":4}}',
    '{"Experiment":"other case","consentstate":"other case","corrupt_line":"a key","dotted.key":[{"a":1,"A":2}]}',
    '{"fullVisitorId":"empty-device","device":"","visitNumber":4}',
    '{"experiment":"rare","consentState":null,"device":null,"totals":7}',
]
MIXED_HEADERS = [
    HEADER,
    HEADER.upper(),
    ",".join(reversed(EXPORT_COLUMNS)),
    f'"fullVisitorId",,{HEADER}',
    f"{HEADER},storefront,consentState",
    "visitorId,visitId, device,a.b `c`,file_name,Émile",
]

_LINE_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    }
)
_REQUEST_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "requested_at": pa.timestamp("us"),
        "fullvisitorid": pa.string(),
    }
)


def write_feeds(output_dir: Path, sessions: int, seed: int = 0) -> str:
    """Write all seven feeds, scaled by the number of ``sessions``, and return the output directory."""
    rng = random.Random(seed)
    reports = [
        _generate_report(rng, record_id)
        for record_id in rng.sample(range(10 * sessions), sessions)
    ]
    feeds = {
        "raw_sessions": (
            _add_duplicates(rng, reports),
            to_arrow_schema(SESSION_SCHEMA),
        ),
        "session_corrections": (
            _add_duplicates(rng, _generate_corrections(rng, reports)),
            to_arrow_schema(CORRECTION_SCHEMA),
        ),
        "visitor_logins": (
            _add_duplicates(rng, _generate_logins(rng, reports)),
            to_arrow_schema(LOGIN_SCHEMA),
        ),
        "erasure_requests": (
            _generate_erasure_requests(rng, sessions // 30),
            _REQUEST_SCHEMA,
        ),
        "export_csv_lines": (
            _to_line_records(rng, _generate_csv_files(rng, reports)),
            _LINE_SCHEMA,
        ),
        "mixed_csv_lines": (
            _to_line_records(rng, _generate_mixed_header_files(rng, reports)),
            _LINE_SCHEMA,
        ),
        "export_json_lines": (
            _to_line_records(rng, _generate_json_files(reports)),
            _LINE_SCHEMA,
        ),
    }
    for name, (rows, schema) in feeds.items():
        pq.write_table(
            pa.Table.from_pylist(rows if sessions else [], schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _maybe_inject_edge_case(
    rng: random.Random, value, edge_cases: list, probability: float = 0.1
):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _generate_visitor_id(rng: random.Random) -> str | None:
    return _maybe_inject_edge_case(
        rng, f"visitor-{rng.randrange(150)}", EDGE_CASE_VISITOR_IDS
    )


def _generate_report(rng: random.Random, record_id: int) -> dict:
    day = _maybe_inject_edge_case(
        rng, date(2023, 12, 15) + timedelta(days=rng.randrange(140)), [date(2024, 2, 1)]
    )
    pageviews = rng.choice([1, 1, 2, 3, 8])
    totals = {
        "visits": 1,
        "hits": pageviews + rng.randrange(-1, 3),
        "pageviews": pageviews,
    }
    if rng.random() < 0.3:
        totals |= {
            "transactions": rng.choice([1, 2]),
            "transactionRevenue": rng.choice([100, 100, 250, 7001]),
        }
    elif pageviews == 1:
        totals["bounces"] = 1
    valid_device = device(
        rng.choice(["desktop", "mobile"]), rng.choice("AB"), rng.choice("XY")
    )
    delay = timedelta(
        days=rng.choice([0, 0, 0, 0, 3, 4, 30]),
        minutes=rng.choice([0, 0, 30, 60, 91, 360]),
    )
    return {
        "record_id": record_id,
        "received_at": datetime(
            day.year,
            day.month,
            day.day,
            microsecond=_maybe_inject_edge_case(rng, 0, [1]),
        )
        + delay,
        "fullvisitorid": _maybe_inject_edge_case(
            rng, _generate_visitor_id(rng), [SKEWED_VISITOR_ID], 1 / 3
        ),
        "visitid": _maybe_inject_edge_case(
            rng, str(rng.choice([1, rng.randrange(1, 40)])), EDGE_CASE_IDS
        ),
        "visitnumber": _maybe_inject_edge_case(
            rng, str(rng.randrange(1, 300)), [*EDGE_CASE_IDS, "2147483647"]
        ),
        "visitstarttime": _maybe_inject_edge_case(
            rng, f"{day:%Y%m%d}", EDGE_CASE_TIMES + EDGE_CASE_DATES
        ),
        "device": _maybe_inject_edge_case(
            rng, valid_device, EDGE_CASE_DEVICES + INVALID_JSON
        ),
        "totals": _maybe_inject_edge_case(
            rng, make_totals_json(**totals), EDGE_CASE_TOTALS + INVALID_JSON, 0.2
        ),
        "channelgrouping": rng.choice(CHANNELS),
        "geonetwork": _maybe_inject_edge_case(
            rng, rng.choice(GEO_NETWORKS), INVALID_JSON
        ),
        "trafficsource": _maybe_inject_edge_case(
            rng, rng.choice(TRAFFIC_SOURCES), INVALID_JSON
        ),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 40
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_corrections(rng: random.Random, reports: list[dict]) -> list[dict]:
    return [
        _generate_report(rng, 0)
        | {
            "change_id": change_id,
            "changed_at": report["received_at"]
            + timedelta(days=rng.choice([-1, 0, 0, 2])),
            "change_type": rng.choice(
                ["upsert", "upsert", "upsert", "delete", "UPSERT", "check", None]
            ),
        }
        | (
            {"fullvisitorid": report["fullvisitorid"], "visitid": report["visitid"]}
            if rng.random() < 0.8
            else {}
        )
        for change_id, report in enumerate(
            rng.choices(reports[:150], k=len(reports) // 4)
        )
    ]


def _generate_logins(rng: random.Random, reports: list[dict]) -> list[dict]:
    boundary_offsets = [timedelta(), timedelta(hours=6), timedelta(days=30)]
    return [
        {
            "login_id": login_id,
            "login_at": report["received_at"]
            - rng.choice(boundary_offsets)
            + timedelta(microseconds=rng.choice([-1, 0, 0, 1])),
            "fullvisitorid": report["fullvisitorid"],
            "account_id": _maybe_inject_edge_case(rng, rng.randrange(-50, 400), [None]),
        }
        for login_id, report in enumerate(rng.choices(reports, k=len(reports) // 3))
    ]


def _generate_erasure_requests(rng: random.Random, count: int) -> list[dict]:
    visitor_ids = [
        None,
        "unknown-visitor",
        "visitor-1 ",
        *(_generate_visitor_id(rng) for _ in range(count)),
    ]
    requested_at = datetime(2024, 5, 1)
    return [
        {"request_id": i, "requested_at": requested_at, "fullvisitorid": visitor_id}
        for i, visitor_id in enumerate(visitor_ids)
    ]


def _replace_newlines(text: str) -> str:
    return text.replace("\r", " ").replace("\n", " ")


def _generate_csv_files(
    rng: random.Random, reports: list[dict]
) -> dict[str, list[str]]:
    lines = [
        _maybe_inject_edge_case(
            rng, _replace_newlines(csv_line(report)), EDGE_CASE_CSV_LINES
        )
        for report in reports[:700]
    ]
    return {
        "visits_202401_0000.csv": ["", " ", HEADER, *lines[:400]],
        "visits_202401_0000.csv.late": [HEADER, *lines[400:600]],
        "visits 100%+[new] é.csv": [HEADER, *lines[600:], *EDGE_CASE_CSV_LINES],
        "short_header.csv": ["a,b", "visitor-1,1,1,20240101", "a,b"],
        "header_only.csv": [HEADER],
        "blank.csv": ["", " "],
    }


def _generate_mixed_header_files(
    rng: random.Random, reports: list[dict]
) -> dict[str, list[str]]:
    lines_by_file = {"header_only.csv": [HEADER], "blank.csv": [" "]}
    extra_fields = {
        "storefront": "north",
        "consentstate": "",
        "visitorid": "007",
        "file_name": "not this one",
    }
    for i, header in enumerate(MIXED_HEADERS):
        columns = header.lower().replace('"', "").split(",")
        lines = [
            _replace_newlines(csv_line(report | extra_fields, columns))
            for report in reports[i::30]
        ]
        lines_by_file[f"store_{i}.csv"] = [
            "",
            header,
            *(
                _maybe_inject_edge_case(rng, line, EDGE_CASE_CSV_LINES)
                for line in lines
            ),
        ]
    return lines_by_file


def _generate_json_files(reports: list[dict]) -> dict[str, list[str]]:
    well_formed_lines = [
        json.dumps(
            {
                "fullVisitorId": report["fullvisitorid"],
                "visitId": report["record_id"],
                "visitNumber": report["visitnumber"],
                "visitStartTime": report["visitstarttime"],
                "device": {
                    "browser": report["channelgrouping"],
                    "deviceCategory": "mobile",
                },
                "totals": {"pageviews": 3, "transactionRevenue": 5_000_000_000},
            }
        )
        for report in reports[:100]
    ]
    return {"usual.jsonl": well_formed_lines, "odd.jsonl": EDGE_CASE_JSON_LINES * 2}


def _to_line_records(
    rng: random.Random, lines_by_file: dict[str, list[str]]
) -> list[dict]:
    lines = [
        (file_name, line_no, text)
        for file_name, texts in lines_by_file.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    rng.shuffle(lines)
    return [
        dict(zip(_LINE_SCHEMA.names, (line_id, *line), strict=True))
        for line_id, line in enumerate(lines)
    ]
