"""Tests that the skew-handling operators match brute-force results and balance rows across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from footfall.feeds import FeedReader
from footfall.operators import components, skew
from footfall.operators.changes import deduplicate_sessions
from footfall.operators.lookup import join_lookup
from footfall.operators.ordered import (
    first_after,
    last_before,
    preceding_count,
    scan_groups,
    preceding_sum,
    group_aggregate,
)
from footfall.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows, to_sorted_tuples


def largest_task_share(df):
    # The hash forces Spark to compute every column, so that no shuffle is optimised away.
    tasks_df = df.select(
        F.spark_partition_id().alias("task"), F.hash("*").alias("hash")
    )
    row_counts = [
        row.rows
        for row in tasks_df.groupBy("task")
        .agg(F.count("*").alias("rows"), F.max("hash"))
        .collect()
    ]
    return max(row_counts) / sum(row_counts)


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame where half the rows share one key, with AQE disabled and 16 shuffle partitions."""
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.shuffle.partitions", "16")
    return spark.range(0, 20_000, 1, 32).withColumn(
        "key", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("sample_every", [1, 9, 10**9])
def test_scan_groups_is_independent_of_split_boundaries(
    spark, monkeypatch, settings, keys, sample_every
):
    monkeypatch.setattr(skew, "SAMPLE_EVERY", sample_every)
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.shuffle.partitions", "50")
    rng = random.Random(sample_every)
    data = [
        (
            rng.choice(["hot", "hot", None, f"k{n % 40}"]),
            rng.choice(['a"', "é", "😀"]),
            n,
            rng.choice([n, *[None] * 9]),
        )
        for n in range(400)
    ]
    value = F.col("value")
    actual = scan_groups(
        create_small_dataframe(
            spark, data, "key string, text string, id int, value int"
        ),
        keys,
        ["text", "id"],
        rows=preceding_count(),
        total=preceding_sum(value),
        previous=last_before(value),
        following=first_after(value),
        greatest=group_aggregate(F.max, value),
    ).collect()

    assert sorted(row.id for row in actual) == list(range(400))
    for row in actual:
        group = sorted(
            record[1:] for record in data if not keys or record[0] == row.key
        )
        index = group.index((row.text, row.id, row.value))
        preceding, following, all_values = (
            [v for _, _, v in frame if v is not None]
            for frame in (group[:index], group[index + 1 :], group)
        )
        assert row[4:] == (
            index,
            sum(preceding),
            [None, *preceding][-1],
            [*following, None][0],
            max(all_values, default=None),
        )


def test_scan_groups_distributes_hot_key_across_tasks(skewed, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_EVERY", 100)
    assert (
        largest_task_share(scan_groups(skewed, ["key"], ["id"], rows=preceding_count()))
        < 0.15
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_lookup_join_distributes_hot_key_across_tasks(spark, skewed):
    assert (
        largest_task_share(
            join_lookup(skewed, spark.range(-1, 9_000).toDF("key"), ["key"], "left")
        )
        < 0.15
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    df = create_small_dataframe(
        spark,
        [([1, 1, None, 2, n][n % 5], n % 7) for n in range(300)],
        "key int, value int",
    )
    lookup_df = create_small_dataframe(
        spark,
        [(key, f"label {key}") for key in (None, 1, 4, 9, 1000)],
        "key int, label string",
    )
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("edges_per_task", [25, 10**6])
def test_connected_components_on_chain_star_and_pair_graphs(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    chain = random.Random(3).sample(range(-60, 60), 120)
    groups = [
        chain,
        list(range(1000, 1100)),
        *([n, n + 1] for n in range(2000, 2020, 2)),
    ]
    edges = [
        *zip(chain, chain[1:]),
        *((group[-1], node) for group in groups[1:] for node in group),
        (7777, 7777),
    ]
    nodes_by_component = {}
    labels = components.connected_components(
        create_small_dataframe(spark, edges * 2, "source bigint, target bigint")
    )
    for node, component in to_sorted_tuples(labels):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [sorted(group) for group in groups]


def test_deduplication_counts_every_input_row_and_is_idempotent(spark, awkward_feeds):
    sessions = FeedReader(spark, awkward_feeds).sessions()
    deduplicated_df = deduplicate_sessions(sessions)
    assert deduplicated_df.agg(F.sum("copies")).first()[0] == sessions.count()
    assert_same_rows(
        deduplicate_sessions(deduplicated_df).drop("copies"),
        deduplicated_df.drop("copies"),
    )


def test_deduplication_handles_hot_and_rare_visit_keys(spark, as_if_large):
    visit_id_expr = "CASE WHEN id < 300 THEN 'busy' WHEN id < 320 THEN string(id DIV 2) END AS visitid"
    sessions = spark.range(325).selectExpr(
        "id AS record_id",
        "-id AS received_at",
        "'someone' AS fullvisitorid",
        visit_id_expr,
    )
    expected = [
        (0, 600),
        *((record_id, 4) for record_id in range(300, 320, 2)),
        *((record_id, 2) for record_id in range(320, 325)),
    ]
    assert (
        to_sorted_tuples(
            deduplicate_sessions(sessions.union(sessions)), "record_id", "copies"
        )
        == expected
    )
