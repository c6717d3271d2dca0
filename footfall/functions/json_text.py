"""Parse JSON embedded in string columns. Text that is not exactly one JSON value is treated as malformed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from footfall.functions.evaluation import let

# Spark accepts single quotes and NaN by default; neither is valid JSON.
STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'


def parse_fields(text: Column, schema: StructType) -> Column:
    """Parse the top-level keys listed in ``schema``, matching case-sensitively.

    A value of the wrong type becomes null without affecting other fields. Malformed JSON yields no values.
    """
    # from_json ignores trailing content after the first value. There is none when the first closing
    # brace is the last character, so nearly every row skips the second parse.
    ends_at_first_brace = F.octet_length(
        F.substring_index(text, "}", 1)
    ) + 1 == F.octet_length(text)
    has_no_trailing_content = (
        ends_at_first_brace | parse_object(text, StringType()).isNotNull()
    )
    return F.from_json(F.when(has_no_trailing_content, text), schema, STANDARD_JSON)


def parse_object(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it is a single JSON object that fully matches the type."""
    # The text is parsed inside a JSON envelope, which it can only escape if it contains a closing bracket.
    is_safe_to_wrap = text.rlike(r"^\s*\{") & (
        ~text.contains("]") | _is_single_json_value(text)
    )
    envelope_schema = (
        StructType()
        .add("values", ArrayType(data_type))
        .add("closed", BooleanType())
        .add("error", "string")
    )
    parsed = F.from_json(
        F.concat(
            F.lit('{"values":['),
            F.when(is_safe_to_wrap, text),
            F.lit('],"closed":true}'),
        ),
        envelope_schema,
        {**STANDARD_JSON, "columnNameOfCorruptRecord": "error"},
    )

    def extract_single_value(result: Column) -> Column:
        is_valid = (
            result["closed"]
            & result["error"].isNull()
            & (F.size(result["values"]) == 1)
        )
        return F.when(is_valid, F.get(result["values"], 0))

    return let(parsed, extract_single_value)


def key_types(text: Column) -> Column:
    """Return an array of ``(json_key, value_type)`` for the distinct top-level keys, or null for a non-object."""
    # "1" and 1 are indistinguishable when parsed as strings, so prefix every JSON string with a marker.
    marked = parse_object(
        F.regexp_replace(text, _STRING_TOKEN, '"s$1'),
        MapType(StringType(), StringType()),
    )

    def infer_key_types(entries: Column) -> Column:
        return F.transform(
            F.array_distinct(F.map_keys(entries)),
            lambda key: F.struct(
                F.substr(key, F.lit(2)).alias("json_key"),
                _infer_json_type(entries[key]).alias("value_type"),
            ),
        )

    return let(marked, infer_key_types)


def _is_single_json_value(text: Column) -> Column:
    """Check that ``[text, sentinel]`` parses to exactly those two elements.

    The sentinel is the hash of ``text``, so the text itself cannot contain it.
    """
    sentinel = F.xxhash64(text).cast("string")
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")),
        "array<string>",
        STANDARD_JSON,
    )
    return F.slice(parsed, 2, 2) == F.array(sentinel)


def _infer_json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
