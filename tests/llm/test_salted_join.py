"""Test that a salted join matches a regular join and spreads a hot key (half of all rows) across partitions."""

from pyspark.sql import functions as F

from footfall.llm.documents import join_salted
from tests.comparison import assert_same_rows


def test_salted_join_distributes_hot_key_and_matches_regular_join(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.shuffle.partitions", "32")
    join_key = F.when(F.col("id") % 2 == 0, -1).when(F.col("id") % 7 > 0, F.col("id"))
    skewed_df = spark.range(8000).withColumn("key", join_key)
    skewed_df = skewed_df.union(skewed_df.filter("id < 10"))
    lookup_df = spark.range(-5, 7000).select(
        F.col("id").alias("key"), (F.col("id") * 3).alias("value")
    )

    joined = (
        join_salted(skewed_df, lookup_df, ["key"], ["id"])
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert_same_rows(joined.drop_columns("task"), skewed_df.join(lookup_df, "key"))
    assert (
        max(joined["task"].value_counts().field("counts").to_pylist())
        < 0.15 * joined.num_rows
    )
