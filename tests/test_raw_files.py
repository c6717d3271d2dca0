"""Tests that raw file ingestion never silently drops lines. All malformed input here is synthetic."""

import pytest
from pyspark.sql import functions as F

from footfall.audits.loads import audit_files
from footfall.plans import bronze
from footfall.sources.exports import read_exports, read_lines, stored_name
from footfall.sources.json_lines import json_value, read_json_lines
from footfall.sources.json_schema import MAX_DEPTH
from footfall.sources.tables import read_table
from footfall.streaming.layers import ingest_stream
from footfall.streaming.sinks import Run
from tests.comparison import to_sorted_tuples
from tests.samples import HEADER, make_session, make_silver_df, write_files

EDGE_CASE_LINES = ["\x1a", "\x00\x00", "\x1a", " \t\x0b", "a\rb,1\r", "\r"]
EDGE_CASE_ROWS = [("\x00\x00", None), ("\x1a", None), ("\x1a", None), ("a\rb", "1")]


@pytest.mark.parametrize("by_header", [False, True])
def test_skips_only_whitespace_lines_and_splits_only_on_line_feed(
    spark, tmp_path, by_header
):
    raw_dir = write_files(tmp_path, {"a.csv": [f"{HEADER}\r", *EDGE_CASE_LINES]})
    assert (
        to_sorted_tuples(
            read_exports(spark, raw_dir, by_header=by_header),
            "fullvisitorid",
            "visitid",
        )
        == EDGE_CASE_ROWS
    )


def test_streaming_ingest_keeps_same_lines_as_batch(spark, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw", {stored_name("_a.csv"): [HEADER, *EDGE_CASE_LINES]}
    )
    ingest_stream(
        spark, raw_dir, str(tmp_path / "bronze"), Run(str(tmp_path / "run"))
    ).awaitTermination()
    actual = to_sorted_tuples(
        read_table(spark, str(tmp_path / "bronze")),
        "file_name",
        "fullvisitorid",
        "visitid",
    )
    assert actual == [("_a.csv", *row) for row in EDGE_CASE_ROWS]


def test_leading_control_character_line_is_treated_as_header(spark, tmp_path):
    raw_dir = write_files(tmp_path, {"a.csv": ["", "\x1a", "first", "\x1a", "second"]})
    assert to_sorted_tuples(read_exports(spark, raw_dir), "fullvisitorid") == [
        ("\x1a",),
        ("first",),
        ("second",),
    ]


def test_uses_per_file_headers_and_logs_schema_drift(spark, tmp_path, caplog):
    raw_dir = write_files(
        tmp_path,
        {
            "usual.csv": [HEADER, "a,1"],
            "other.csv": ["VISITID,shop,fullVisitorId", '2,x,"'],
        },
    )
    assert to_sorted_tuples(
        read_exports(spark, raw_dir, by_header=True), "visitid", "fullvisitorid"
    ) == [("1", "a"), ("2", None)]
    assert (
        "other.csv lacks ['visitnumber'" in caplog.text
        and "adds ['shop']" in caplog.text
    )
    assert "usual.csv" not in caplog.text
    assert to_sorted_tuples(
        read_exports(spark, raw_dir, columns=None), "visitid", "shop"
    ) == [("1", None), ("2", "x")]


def test_file_names_ignored_by_spark_are_encoded_or_reported(spark, tmp_path, caplog):
    file_names = [".x.csv", "100%5F.csv", "12:30.csv", "_x.csv", "a,{b}.csv"]
    raw_dir = write_files(
        tmp_path,
        {
            name: [HEADER, "x"]
            for name in [*map(stored_name, file_names), "_lost.csv", "_SUCCESS"]
        },
    )
    assert dict(
        to_sorted_tuples(audit_files(spark, raw_dir), "file_name", "row_count")
    ) == {**dict.fromkeys(file_names, 1), "_lost.csv": None}
    caplog.clear()
    assert read_exports(spark, raw_dir).count() == len(file_names)
    assert "_lost.csv" in caplog.text


def test_schema_evolution_enforces_max_columns_when_set(spark, tmp_path):
    lines = read_lines(
        spark, write_files(tmp_path / "raw", {"a.csv": ["a,b,c", "1,2,3"]})
    )
    assert (
        bronze.ingest_with_schema_evolution(
            lines, str(tmp_path / "bronze"), max_columns=3
        ).columns
        == 4
    )
    with pytest.raises(ValueError, match="more than 2"):
        bronze.ingest_with_schema_evolution(
            lines, str(tmp_path / "bronze"), max_columns=2
        )


def test_read_json_lines_handles_duplicate_keys_type_mismatches_and_trailing_content(
    spark, tmp_path
):
    corrupt_lines = ["\x01", '{"id":7}],"x":[1']
    lines = [
        '{"id":0,"id":1,"totals":{"hits":3}}',
        '{"id":2,"device":{"z":1,"z":2, "k:,]" : [ ] },"tags":[{"a":null},{"b":[1,2]}],"mixed":[1,{"c":1}]}\r',
        '{"totals":7,"id":3,"empty":{}}',
        '{"totals":[{"hits":1}],"id":4,"device":null}',
    ]
    df = read_json_lines(
        spark, write_files(tmp_path, {"a.jsonl": [*lines, *corrupt_lines]})
    )
    assert dict(df.drop("corrupt_line", "stray_values").dtypes) == {
        "device": "struct<k:,]:array<string>,z:string>",
        "empty": "string",
        "id": "string",
        "mixed": "array<string>",
        "tags": "array<struct<a:string,b:array<string>>>",
        "totals": "struct<hits:string>",
    }
    value_cols = [
        json_value(df, *path) for path in [("id",), ("totals", "hits"), ("device", "z")]
    ]
    assert to_sorted_tuples(
        df.select(*value_cols, F.to_json("stray_values"), "corrupt_line")
    ) == [
        *((None, None, None, "{}", line) for line in corrupt_lines),
        ("1", "3", None, "{}", None),
        ("2", None, "2", "{}", None),
        ("3", None, None, '{"totals":"7"}', None),
        ("4", None, None, '{"totals":"[{\\"hits\\":1}]"}', None),
    ]


def test_json_schema_inference_handles_empty_arrays_escapes_and_deep_nesting(
    spark, tmp_path
):
    depth = MAX_DEPTH + 2
    lines = [
        '{"items":[],"null":null,"a.\\"l":1.5}',
        '{"it\\u0065ms":[{"sku":"null"},{"sku":"}.","price":-2e3}]}',
        '{"d":' * depth + "true" + "}" * depth,
    ]
    df = read_json_lines(spark, write_files(tmp_path, {"a.jsonl": lines}))
    assert dict(df.drop("corrupt_line").dtypes) == {
        'a."l': "string",
        "d": "struct<d:" * (MAX_DEPTH - 1) + "string" + ">" * (MAX_DEPTH - 1),
        "items": "array<struct<price:string,sku:string>>",
        "null": "string",
    }
    assert to_sorted_tuples(
        df.select("items.sku", json_value(df, *"d" * MAX_DEPTH))
    ) == [
        (None, '{"d":{"d":true}}'),
        ([], None),
        (["null", "}."], None),
    ]


def test_totals_json_with_trailing_brackets_parses_as_null(spark):
    totals_values = [
        '{"hits":3}],"x":[1',
        '{"hits":3}],"closed":true}',
        '{"hits":3,"list":[{}]}',
    ]
    df = make_silver_df(
        spark, [make_session(totals=totals) for totals in totals_values]
    )
    assert [
        hits for _, hits in to_sorted_tuples(df, "record_id", "totals_parsed.hits")
    ] == [None, None, 3]
