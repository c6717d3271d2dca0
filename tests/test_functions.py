"""Compare column expressions with Python reference implementations on exhaustive short inputs and fuzzed text."""

import json
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from footfall.functions.csv_text import (
    field_value,
    has_unclosed_quote,
    parse_line,
    split_raw_fields,
)
from footfall.functions.json_text import key_types, parse_fields
from footfall.functions.measures import rounded_ratio
from footfall.functions.scalars import (
    COMPACT_DATE,
    DASHED_DATE,
    EPOCH_SECONDS,
    parse_integer,
    parse_time,
)
from footfall.operators.validation import DEFAULT_POLICY
from footfall.schemas import build_uniform_schema
from footfall.sources.tables import create_small_dataframe

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


def evaluate(spark, texts, expression):
    df = create_small_dataframe(spark, [(text,) for text in texts], "totals string")
    return dict(df.select("totals", expression(F.col("totals"))).collect())


def reference_split_csv_line(line):
    """Return a line's fields and an unclosed-quote flag, or ``(None, None)`` if text follows a closing quote."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char == ",":
            state = "start"
            fields.append("")
        elif char == '"' and state != "plain":
            state, fields[-1] = "quoted", fields[-1] + (
                '"' if state == "closed" else ""
            )
        elif state == "closed":
            return None, None
        else:
            state, fields[-1] = "plain", fields[-1] + char
    return [field or None for field in fields], state == "quoted"


def reference_parse_json_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def csv_lines():
    lines = (
        "".join(chars)
        for length in range(1, 6)
        for chars in product('a", \\\0', repeat=length)
    )
    return [
        line
        for line in [*lines, "a," * 30_000, '"' + 'a""' * 30_000]
        if reference_split_csv_line(line)[0]
    ]


@pytest.fixture(scope="module")
def mangled_json():
    rng = random.Random(1)
    valid_json = [
        '{"visits":1,"hits":"22","pageviews":3}',
        '{"hits":4,"x":{"hits":[5,true]},"s":"a\\"}","visits":-7.5}',
    ]
    texts = {text[:length] for text in valid_json for length in range(len(text) + 1)}
    for _ in range(3000):
        text = rng.choice(valid_json)
        offset = rng.randrange(len(text) + 1)
        texts.add(
            text[:offset]
            + rng.choice(["", *'{}[]",: 1\\'])
            + text[offset + rng.randrange(2) :]
        )
    return sorted(texts)


def test_parse_integer_accepts_only_in_range_ascii_integers(spark):
    valid_cases = {
        "7": 7,
        " +007\t": 7,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid_cases = dict.fromkeys(
        ["", " ", "-", "1.0", "1e3", "1 2", "0x1", "２", "2147483648", "\x017", None]
    )
    expected = valid_cases | invalid_cases
    assert (
        evaluate(spark, expected, lambda text: parse_integer(text, "int")) == expected
    )


@pytest.mark.usefixtures("unusual_session")
def test_parse_time_requires_exact_format_match(spark):
    expected = {
        "20240310": datetime(2024, 3, 10),
        "2024-02-29": datetime(2024, 2, 29),
        "1710028801": datetime(2024, 3, 10, 0, 0, 1),
        "05/01/2024 07": datetime(2024, 1, 5, 7),
        **dict.fromkeys(
            [
                "20230229",
                "2024031",
                "20240310 ",
                "20240310\n",
                "2024-3-10",
                "00000101",
                "171002880",
                "",
            ]
        ),
    }
    formats = [COMPACT_DATE, DASHED_DATE, EPOCH_SECONDS, "dd/MM/yyyy HH"]
    assert evaluate(spark, expected, lambda text: parse_time(text, formats)) == expected


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    pairs = [(n, d) for n in range(-210, 211) for d in (0, 3, 8, 40, 200)]
    ratios_df = create_small_dataframe(spark, pairs, "n bigint, d bigint").withColumn(
        "r", rounded_ratio(F.col("n"), F.col("d"), 2)
    )
    for n, d, ratio in ratios_df.collect():
        assert ratio == (
            float((Decimal(n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP))
            if d
            else None
        )


def test_parse_line_maps_fields_to_columns_by_position(spark, csv_lines):
    for line, row in evaluate(
        spark, csv_lines, lambda line: parse_line(line, "abc")
    ).items():
        assert list(row) == [*reference_split_csv_line(line)[0], None, None][:3]


def test_splits_csv_fields_and_detects_unclosed_quotes(spark, csv_lines):
    def split_with_quote_flag(line):
        return F.struct(
            F.transform(split_raw_fields(line), field_value),
            has_unclosed_quote(split_raw_fields(line)),
        )

    for line, actual in evaluate(spark, csv_lines, split_with_quote_flag).items():
        assert tuple(actual) == reference_split_csv_line(line)


def test_counter_parsing_requires_valid_json_objects_and_integer_values(
    spark, mangled_json
):
    keys = ["visits", "hits", "pageviews"]
    direct_results = evaluate(
        spark,
        mangled_json,
        lambda text: parse_fields(text, build_uniform_schema(keys, IntegerType())),
    )
    policy_results = evaluate(
        spark, mangled_json, lambda text: DEFAULT_POLICY.parsers["totals_parsed"]
    )
    for text, key in product(mangled_json, keys):
        value = (reference_parse_json_object(text) or {}).get(key)
        for parsed in (direct_results[text], policy_results[text]):
            assert (parsed and parsed[key]) == (
                value if type(value) is int else None
            ), text


def test_key_types_distinguishes_numeric_strings_from_numbers(spark, mangled_json):
    for text, actual in evaluate(
        spark, [*mangled_json, '{"a":1,"a":2,"n":null}'], key_types
    ).items():
        parsed = reference_parse_json_object(text)
        expected = (
            None
            if parsed is None
            else [(k, JSON_TYPES.get(type(v), "null")) for k, v in parsed.items()]
        )
        assert actual == expected, text
