"""Parse individual lines in the CSV dialect used by the exports.

Fields are comma-delimited. Inside a double-quoted field, commas are literal and a doubled quote is an escaped quote.
An unclosed quoted field extends to the end of the line. Backslashes, and quotes inside an unquoted field, are literal.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.schemas import build_uniform_schema

# Spark CSV parser and writer options for this dialect. If unset, charToEscapeQuoteEscaping is the NUL character,
# which is then dropped from quoted fields. A line feed is safe because it cannot occur within a line.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "charToEscapeQuoteEscaping": "\n",
}

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'

# Spark's parser raises an error at 20,480 fields. Lines within this size cannot reach that limit.
_SAFE_LINE_BYTES = 20_000


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only whitespace."""
    return ~line.rlike(r"\S")


def is_unprintable(line: Column) -> Column:
    """Return true if the line has only spaces and control characters, which Spark's CSV reader treats as blank."""
    return ~line.rlike(r"[^\x00-\x20]")


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return, if any, left by splitting CRLF text on line feeds."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def parse_line(line: Column, columns: Sequence[str]) -> Column:
    """Parse a line by position into a struct of string ``columns``.

    Missing and empty fields are null, and extra fields are dropped.
    """
    # Spark's parser is the fastest option, but it reads an opening quote at the very end of a line as a value.
    # The few lines that end this way or could hit the field limit are first truncated to the required fields.
    needs_truncation = (
        line.endswith(',"') | (line == '"') | (F.octet_length(line) > _SAFE_LINE_BYTES)
    )
    truncated = F.array_join(
        F.array_remove(F.slice(split_raw_fields(line), 1, len(columns)), '"'), ","
    )
    return F.from_csv(
        F.when(needs_truncation, truncated).otherwise(line),
        build_uniform_schema(columns).toDDL(),
        CSV_DIALECT,
    )


def split_raw_fields(line: Column) -> Column:
    """Split a line into an array of fields with quotes preserved, for jobs that inspect its structure."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def has_unclosed_quote(fields: Column) -> Column:
    """Return true if the last raw field has an opening quote but no closing quote."""
    return F.element_at(fields, -1).rlike(rf'^"{_QUOTED_TEXT}\z')


def field_value(raw_field: Column) -> Column:
    """Return the unquoted, unescaped value of a raw field, or null if it is empty."""
    unquoted = F.replace(
        F.regexp_extract(raw_field, rf'^"({_QUOTED_TEXT})', 1), F.lit('""'), F.lit('"')
    )
    return (
        F.when(raw_field.isin("", '"', '""'), F.lit(None))
        .when(raw_field.startswith('"'), unquoted)
        .otherwise(raw_field)
    )
