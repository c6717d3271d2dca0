"""Infer the schema of a table of JSON objects.

Spark's built-in inference fails on duplicate keys, and drops a key's nested structure if any line has a scalar there.
This module strips the values from each line, leaving a few distinct skeletons, and merges their key paths.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from footfall.functions.json_text import parse_object

# Values nested deeper than this are kept as JSON strings; Parquet readers reject very deep schemas.
MAX_DEPTH = 24

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_KEY = rf"{_STRING}\s*+:"
_KEY_NULL_OR_VALUE = rf'({_KEY}|null)|{_STRING}|[^\s,\[\]{{}}"]++'

# In a skeleton, every key and null is followed by a dot, and a standalone dot represents a scalar.
_OUTLINE_TOKEN = rf"{_STRING}|null|[\[\]{{}}]|(?<![:l])\."
_JSON_TYPES = {"{": "object", "[": "list", ".": "plain", "null": "null"}

# The key path to a value; ``None`` denotes an array element.
Path = tuple[str | None, ...]


def infer_schema(lines_df: DataFrame) -> tuple[StructType, list[tuple[str, ...]]]:
    """Return the schema of the JSON objects in column ``value``, and the key paths that mix objects and other types.

    Scalars are typed as strings. So are mixed-type values inside an array, since that is lossless.
    """
    types_by_path: dict[Path, set[str]] = {}
    child_keys: dict[Path, set[str]] = {}
    for (entry,) in _infer_path_types(lines_df).collect():
        *keys, token = json.loads(entry)
        types_by_path.setdefault(tuple(keys), set()).add(_JSON_TYPES[token])
        if keys and keys[-1] is not None:
            child_keys.setdefault(tuple(keys[:-1]), set()).add(keys[-1])
    mixed_type_paths = []

    def resolve_type(path: Path) -> DataType:
        json_types = types_by_path.get(path, set()) - {"null"}
        if path in child_keys and (json_types == {"object"} or None not in path):
            if len(json_types) > 1:
                mixed_type_paths.append(path)
            return StructType(
                [
                    StructField(key, resolve_type((*path, key)))
                    for key in sorted(child_keys[path])
                ]
            )
        return (
            ArrayType(resolve_type((*path, None)))
            if json_types == {"list"}
            else StringType()
        )

    return resolve_type(()) if child_keys else StructType(), mixed_type_paths


def _infer_path_types(lines_df: DataFrame) -> DataFrame:
    """Return each distinct pair of key path and type token, encoded as a single JSON array."""
    objects_df = lines_df.filter(parse_object(F.col("value"), StructType()).isNotNull())
    skeletons_df = objects_df.select(
        F.regexp_replace("value", _KEY_NULL_OR_VALUE, "$1.").alias("outline")
    ).distinct()
    tokens = F.regexp_extract_all("outline", F.lit(_OUTLINE_TOKEN), 0)
    empty_array = F.array().cast("array<string>")
    final_state = F.aggregate(
        tokens,
        F.struct(empty_array.alias("path"), empty_array.alias("entries")),
        _consume_token,
    )
    return skeletons_df.select(F.explode(final_state["entries"])).distinct()


def _consume_token(state: Column, token: Column) -> Column:
    """Advance ``path`` by one skeleton token. If the token starts a value, record its path and type in ``entries``."""
    path, entries = state["path"], state["entries"]
    parent_path = F.slice(path, 1, F.size(path) - 1)
    next_path = (
        F.when(token.isin("{", "["), F.array_append(path, "null"))
        .when(token.isin("}", "]"), parent_path)
        .when(token.startswith('"'), F.array_append(parent_path, token))
        .otherwise(path)
    )
    entry = F.format_string(
        "[%s]", F.concat_ws(",", path, F.format_string('"%s"', token))
    )
    is_new = (
        token.isin(*_JSON_TYPES)
        & (F.size(path) <= MAX_DEPTH)
        & ~F.array_contains(entries, entry)
    )
    next_entries = F.when(is_new, F.array_append(entries, entry)).otherwise(entries)
    return F.struct(next_path.alias("path"), next_entries.alias("entries"))
