"""Input and output conventions shared by all corpus operators.

A corpus is a DataFrame with an integer ``doc_id``, a ``text`` column and any number of other columns.

- Operators return one row per input row, including duplicates. The input row is preserved in the ``document``
  struct and results are added as top-level columns, so extra input columns cannot cause name collisions.
- Null text is treated as an empty string.
- Ids may be duplicated or null. Rows are identified by id and text, and null ids sort last.
- Empty input produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Join keys used to match results to their input rows.
KEY_COLUMNS = ["doc_key", "text_key"]
KEY_SCHEMA = "doc_key bigint, text_key bigint"

# Half-open ranges of bytes or words within one text, in ascending order.
SPANS_TYPE = "array<struct<start: int, end: int>>"

_NULL_ID_SENTINEL = 2**63 - 1


def wrap_documents(documents: DataFrame) -> DataFrame:
    """Select ``KEY_COLUMNS`` and the entire input row as a ``document`` struct."""
    return documents.select(*key_columns(), F.struct("*").alias("document"))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``KEY_COLUMNS`` and ``text`` cast to binary."""
    return documents.select(*key_columns(), text_bytes("text").alias("text"))


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct and left join ``results``, which must be unique on ``KEY_COLUMNS``."""
    return (
        wrap_documents(documents)
        .join(avoid_broadcast(results), KEY_COLUMNS, "left")
        .drop(*KEY_COLUMNS)
    )


def avoid_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so a side that grows with the corpus is not broadcast based on its small on-disk size."""
    return df.hint("merge")


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: list[str], salt_columns: list[str]
) -> DataFrame:
    """Inner join ``df`` to a ``lookup`` with one row per key, using salting to handle key skew.

    The salt is a hash of ``salt_columns``, and each lookup row is replicated only for the salts that occur with its
    key. Rare keys stay cheap, and hot keys are spread across all tasks. ``df`` is read twice, so materialize it first.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", F.pmod(F.xxhash64(*salt_columns), F.lit(num_salts)))
    salted_lookup = (
        salted.select(*keys, "salt").distinct().join(avoid_broadcast(lookup), keys)
    )
    return salted.join(avoid_broadcast(salted_lookup), [*keys, "salt"]).drop("salt")


def key_columns() -> list[Column]:
    """Return the expressions that derive ``KEY_COLUMNS`` from ``doc_id`` and ``text``."""
    doc_key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))
    return [doc_key.alias("doc_key"), F.xxhash64(text_bytes("text")).alias("text_key")]


def doc_id_from_key(key_col: str) -> Column:
    """Recover the document id from a key column, mapping the sentinel back to null."""
    return F.nullif(F.col(key_col), F.lit(_NULL_ID_SENTINEL))


def text_string(col_name: str) -> Column:
    """Cast a text column to string, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def text_bytes(col_name: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return text_string(col_name).cast("binary")


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of ``column``, or 0 if ``df`` is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def total_span_length(spans_col: str) -> Column:
    """Sum the span lengths in a ``SPANS_TYPE`` column."""
    return F.aggregate(
        spans_col,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
