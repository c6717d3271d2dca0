"""Read JSON Lines exports whose schema is not known in advance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from footfall.functions.csv_text import is_blank, strip_carriage_return
from footfall.functions.json_text import STANDARD_JSON, parse_fields, parse_object
from footfall.functions.scalars import parse_integer
from footfall.schemas import make_unique_name, quoted, build_uniform_schema
from footfall.sources.exports import TEXT_READ_OPTIONS, warn_about_hidden_files
from footfall.sources.json_schema import infer_schema
from footfall.sources.tables import resolve_read_path

CORRUPT_LINE = "corrupt_line"
STRAY_VALUES = "stray_values"

_SOURCE_KEY = "json_key"


def read_json_lines(
    spark: SparkSession, raw_dir: str, file_name: str = ""
) -> DataFrame:
    """Read one row per non-blank line, with a column for every key found in any line and nesting preserved.

    Scalars are read as strings, so keys with mixed numeric and string values lose no data. A key that holds an
    object in any line becomes a struct; its non-object values go into the ``stray_values`` map, which is only added
    when such conflicts exist. Duplicate keys within an object take the last value. A line that is not a single JSON
    object is preserved in ``corrupt_line``. Keys that differ only in case get separate columns, disambiguated by
    trailing underscores; use ``json_value`` to look up a column by its original case-sensitive key.
    """
    if not file_name:
        warn_about_hidden_files(spark, raw_dir)
    line = F.col("value")
    lines = spark.read.load(
        resolve_read_path(spark, raw_dir, file_name), "text", **TEXT_READ_OPTIONS
    )
    lines = lines.filter(~is_blank(line)).select(
        strip_carriage_return(line).alias("value")
    )
    inferred_schema, mixed_type_paths = infer_schema(lines)
    output_schema = _deduplicate_field_names(
        inferred_schema, reserved=(CORRUPT_LINE, STRAY_VALUES)
    )

    columns = [
        F.col("record")[field.name].alias(field.name, metadata=field.metadata)
        for field in output_schema
    ]
    columns.append(F.when(F.col("record").isNull(), line).alias(CORRUPT_LINE))
    if mixed_type_paths:
        values_by_path = F.create_map(
            *(
                part
                for keys in mixed_type_paths
                for part in (
                    F.lit(".".join(keys)),
                    _extract_non_object_value(line, keys),
                )
            )
        )
        columns.append(
            F.map_filter(values_by_path, lambda _, value: value.isNotNull()).alias(
                STRAY_VALUES
            )
        )
    return lines.withColumn(
        "record", _parse_record(line, inferred_schema).cast(output_schema)
    ).select(*columns)


def flatten_visits(df: DataFrame) -> DataFrame:
    """Flatten commonly used fields of a ``read_json_lines`` result into typed columns named after their leaf keys."""

    def extract_string(*keys: str) -> Column:
        return json_value(df, *keys).alias(keys[-1].lower())

    def extract_integer(*keys: str) -> Column:
        return parse_integer(json_value(df, *keys)).alias(keys[-1].lower())

    return df.select(
        extract_string("fullVisitorId"),
        extract_string("visitId"),
        extract_integer("visitNumber"),
        extract_string("visitStartTime"),
        extract_string("device", "browser"),
        extract_string("device", "deviceCategory"),
        extract_integer("totals", "pageviews"),
        extract_integer("totals", "transactionRevenue"),
        extract_string("consentState"),
        extract_string("experiment"),
        CORRUPT_LINE,
    )


def json_value(df: DataFrame, *keys: str) -> Column:
    """Return the value at a case-sensitive key path in a ``read_json_lines`` result as a string, or null if absent."""
    column, data_type = None, df.schema
    for key in keys:
        fields = data_type.fields if isinstance(data_type, StructType) else []
        field = next(
            (
                field
                for field in fields
                if field.metadata.get(_SOURCE_KEY, field.name) == key
            ),
            None,
        )
        if field is None:
            return F.lit(None).cast("string")
        column = F.col(quoted(field.name)) if column is None else column[field.name]
        data_type = field.dataType
    return column if isinstance(data_type, StringType) else F.to_json(column)


def _parse_record(line: Column, schema: StructType) -> Column:
    # A line with a non-object value in a struct field is valid JSON but only partially matches the schema.
    is_valid_object = parse_object(line, StringType()).isNotNull()
    return F.coalesce(
        parse_object(line, schema),
        F.from_json(F.when(is_valid_object, line), schema, STANDARD_JSON),
    )


def _extract_non_object_value(line: Column, keys: tuple[str, ...]) -> Column:
    """Return the value at a key path as a string, or null if it is a JSON object."""
    for key in keys[:-1]:
        line = parse_fields(line, build_uniform_schema([key]))[key]
    as_text, as_object = (
        parse_fields(line, build_uniform_schema(keys[-1:], data_type))[keys[-1]]
        for data_type in (StringType(), StructType())
    )
    return F.when(as_object.isNull(), as_text)


def _deduplicate_field_names(
    data_type: DataType, reserved: tuple[str, ...] = ()
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    # Reverse order puts lowercase first, so the variant with the fewest leading capitals keeps its name.
    unique_names: dict[str, str] = {}
    for key in sorted(data_type.names, reverse=True):
        unique_names[key] = make_unique_name(key, [*reserved, *unique_names.values()])
    renamed_schema = StructType()
    for field in data_type:
        metadata = (
            {} if unique_names[field.name] == field.name else {_SOURCE_KEY: field.name}
        )
        renamed_schema.add(
            unique_names[field.name],
            _deduplicate_field_names(field.dataType),
            metadata=metadata,
        )
    return renamed_schema
