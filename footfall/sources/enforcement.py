"""Schema enforcement for writes to existing tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from footfall.schemas import quoted
from footfall.sources.tables import TableAudit, read_table, write_table


@dataclass(frozen=True)
class SchemaDifference:
    """A missing column (no ``found_type``), an unexpected column (no ``expected_type``) or a type mismatch."""

    column_name: str
    expected_type: str | None
    found_type: str | None

    def __str__(self) -> str:
        return f"{self.column_name}: expected {self.expected_type or 'no column'}, found {self.found_type or 'none'}"


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not match the expected schema. ``differences`` lists every mismatch."""

    def __init__(self, differences: list[SchemaDifference]):
        super().__init__("; ".join(map(str, differences)))
        self.differences = differences


def diff_schemas(expected: StructType, actual: StructType) -> list[SchemaDifference]:
    """Return the differences between ``expected`` and ``actual``, ignoring column order and nullability."""
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    return [
        SchemaDifference(name, expected_types.get(name), actual_types.get(name))
        for name in {**expected_types, **actual_types}
        if expected_types.get(name) != actual_types.get(name)
    ]


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` against ``schema`` and reorder its columns to match. No columns are cast, dropped or added."""
    differences = diff_schemas(schema, df.schema)
    if differences:
        raise SchemaMismatchError(differences)
    return df.select(*map(quoted, schema.names))


def append_with_schema_check(
    df: DataFrame, location: str, partition_by: tuple[str, ...] = ()
) -> TableAudit:
    """Append to an existing Parquet table, or raise ``SchemaMismatchError`` before anything is written."""
    target_schema = read_table(df.sparkSession, location).schema
    return write_table(
        enforce_schema(df, target_schema),
        location,
        mode="append",
        partition_by=partition_by,
    )
