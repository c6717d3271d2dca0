"""Data profiling for raw string and JSON columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.json_text import key_types
from footfall.functions.scalars import day_of
from footfall.schemas import EXPORT_COLUMNS
from footfall.sources.tables import create_small_dataframe

JSON_COLUMNS = ("device", "totals", "geonetwork", "trafficsource")


def profile_columns(
    bronze: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Return null, blank and exact distinct counts, min/max length and the most frequent value per string column.

    All metrics are derived from value frequencies computed in a single scan.
    """
    value, frequency = F.col("value"), F.col("count")
    counts_df = (
        bronze.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    zero_counts_df = create_small_dataframe(
        bronze.sparkSession,
        [(name, None, 0) for name in columns],
        "column_name string, value string, count bigint",
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency).otherwise(0))

    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(F.trim(value) == "").alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            F.min(
                F.when(value.isNotNull(), F.struct((-frequency).alias("rarity"), value))
            ).alias("top"),
        )
        .withColumns(
            {
                "top_value": F.col("top.value"),
                "top_count": F.coalesce(-F.col("top.rarity"), F.lit(0)),
            }
        )
        .drop("top")
    )


def profile_json_keys(
    bronze: DataFrame, columns: Sequence[str] = JSON_COLUMNS
) -> DataFrame:
    """Return the row count and first/last received date per JSON column, top-level key and value type.

    This reveals fields that the fixed parsing schema misses. Strings that are not JSON objects are counted under
    a null key with type ``broken``. Values are highly repetitive, so each distinct string is parsed only once.
    """

    def build_aggs(
        row_count: Column, first: Column | str, last: Column | str
    ) -> list[Column]:
        return [
            row_count.alias("row_count"),
            F.min(first).alias("first_received"),
            F.max(last).alias("last_received"),
        ]

    distinct_json_df = (
        bronze.withColumn("day", day_of("received_at"))
        .unpivot("day", list(columns), "column_name", "text")
        .filter(F.col("text").isNotNull())
        .groupBy("column_name", "text")
        .agg(*build_aggs(F.count("*"), "day", "day"))
    )
    malformed = F.array(
        F.struct(
            F.lit(None).cast("string").alias("json_key"),
            F.lit("broken").alias("value_type"),
        )
    )
    return (
        distinct_json_df.select(
            "*", F.inline(F.coalesce(key_types(F.col("text")), malformed))
        )
        .groupBy("column_name", "json_key", "value_type")
        .agg(*build_aggs(F.sum("row_count"), "first_received", "last_received"))
    )
