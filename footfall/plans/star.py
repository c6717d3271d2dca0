"""Publish sessions as a star schema for reporting tools: a fact table and four dimensions with stable surrogate keys.

All five tables are versioned and append-only. A load appends its new dimension members before its facts, tagging each
write with the load ID. This preserves referential integrity and makes loads idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.json_text import parse_fields
from footfall.operators.lookup import join_lookup
from footfall.operators.marts import FACT_COLUMNS
from footfall.operators.validation import DEFAULT_POLICY, Policy, flatten, validate
from footfall.plans.lake import run_concurrently
from footfall.schemas import SOURCE_KEYS, build_uniform_schema
from footfall.sources import files
from footfall.sources.keyed import filter_by_keys
from footfall.sources.scratch import materialize, scratch_scope
from footfall.sources.versions import VersionedTable

# The natural key columns of each dimension. Comparisons are exact and null-safe.
DIMENSIONS = {
    "visitor": ("fullvisitorid",),
    "device": ("devicecategory", "browser", "operatingsystem"),
    "country": ("country",),
    "traffic": ("channelgrouping", *SOURCE_KEYS),
}

_SURROGATE_KEYS = [f"{dimension}_key" for dimension in DIMENSIONS]
_ATTRIBUTES = [name for attributes in DIMENSIONS.values() for name in attributes]
_MEASURES = list(
    dict.fromkeys(
        [
            "visitid",
            "visitnumber",
            *(name for name in FACT_COLUMNS if name not in _ATTRIBUTES),
        ]
    )
)


def get_star_table(spark: SparkSession, star: str, name: str) -> VersionedTable:
    """Return the ``facts`` table or a dimension table from the ``star`` directory."""
    return VersionedTable(spark, files.join(star, name))


def add_load_to_star(
    load_df: DataFrame, load_id: int, star: str, policy: Policy = DEFAULT_POLICY
) -> None:
    """Append a load of bronze rows of any quality label, skipping duplicates and any ``record_id`` already loaded."""
    spark = load_df.sparkSession
    fact_table = get_star_table(spark, star, "facts")
    if fact_table.has_load(load_id):
        return
    parsed_columns = {
        "country": parse_fields(F.col("geonetwork"), build_uniform_schema(["country"]))[
            "country"
        ],
        "origin": parse_fields(
            F.col("trafficsource"), build_uniform_schema(SOURCE_KEYS)
        ),
    }
    facts_df = (
        flatten(validate(load_df, policy))
        .withColumns(parsed_columns)
        .select("*", "origin.*")
    )
    facts_df = facts_df.select("record_id", *_ATTRIBUTES, *_MEASURES).distinct()
    with scratch_scope(spark):
        facts_df = materialize(
            facts_df.join(fact_table.read(), "record_id", "left_anti")
            if fact_table.latest()
            else facts_df
        )
        dimension_jobs = [
            partial(_add_dimension_members, facts_df, load_id, star, dimension)
            for dimension in DIMENSIONS
        ]
        for (dimension, attributes), members_df in zip(
            DIMENSIONS.items(), run_concurrently(spark, dimension_jobs), strict=True
        ):
            natural_key = F.struct(*attributes).alias("member")
            lookup_df = members_df.select(natural_key, f"{dimension}_key")
            facts_df = join_lookup(
                facts_df.select("*", natural_key), lookup_df, ["member"]
            ).drop("member", *attributes)
        fact_table.append(
            facts_df.select("record_id", *_SURROGATE_KEYS, *_MEASURES), load_id
        )


def read_star(spark: SparkSession, star: str) -> DataFrame:
    """Return the stored facts with their surrogate keys and dimension attributes."""
    facts_df = get_star_table(spark, star, "facts").read()
    for dimension in DIMENSIONS:
        facts_df = join_lookup(
            facts_df,
            get_star_table(spark, star, dimension).read(),
            [f"{dimension}_key"],
        )
    return facts_df.select("record_id", *_SURROGATE_KEYS, *_ATTRIBUTES, *_MEASURES)


def _add_dimension_members(
    rows: DataFrame, load_id: int, star: str, dimension: str
) -> DataFrame:
    """Append the new dimension members in ``rows``, and return all members in ``rows`` with their surrogate keys."""
    spark = rows.sparkSession
    key_column = f"{dimension}_key"
    attributes = DIMENSIONS[dimension]
    table = get_star_table(spark, star, dimension)
    members_df = rows.select(*attributes).distinct()
    new_members_df, max_key = members_df, 0
    if table.latest():
        new_members_df = filter_by_keys(
            members_df, table.read(), attributes, "left_anti"
        )
        max_key = table.read().agg(F.max(key_column)).first()[0] or 0
    # Interleave surrogate keys across partitions, which avoids a global sort and leaves few gaps.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row_index = F.monotonically_increasing_id() % (1 << 33)
    surrogate_key = (
        F.lit(max_key + 1) + row_index * num_partitions + F.spark_partition_id()
    )
    table.append(
        new_members_df.repartition(num_partitions, *attributes).select(
            surrogate_key.alias(key_column), *attributes
        ),
        load_id,
    )
    return filter_by_keys(table.read(), members_df, attributes)
