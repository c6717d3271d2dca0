"""Tests for the star schema and fact table clustering."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from footfall.feeds import FeedReader
from footfall.operators.duckdb_sql import FACT_COLUMNS_SQL, SILVER_CTES, json_text_sql
from footfall.operators.marts import session_facts
from footfall.plans import clustering, queries, star
from footfall.sources.versions import VersionedTable
from tests.comparison import assert_same_rows, to_sorted_tuples, run_sql
from tests.samples import make_session, table
from tests.stops import SimulatedCrash, fail_on_calls

DENORMALIZED_STAR_SQL = f"""
    WITH {SILVER_CTES}
    SELECT DISTINCT record_id, {FACT_COLUMNS_SQL}, channelgrouping, {json_text_sql("geonetwork", "country")} AS country,
        {", ".join(f"{json_text_sql('trafficsource', key)} AS {key}" for key in ("source", "medium", "campaign"))}
    FROM silver
"""


@pytest.mark.parametrize("feeds", ["awkward_feeds", "empty_feeds"])
def test_star_schema_preserves_records_with_one_surrogate_key_per_member(
    spark, request, feeds
):
    data_dir = request.getfixturevalue(feeds)
    actual = queries.star_schema_publish(spark, data_dir).toArrow()
    expected = run_sql(DENORMALIZED_STAR_SQL, data_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    for dimension, attributes in star.DIMENSIONS.items():
        pairs = {
            (row[f"{dimension}_key"], tuple(map(row.get, attributes)))
            for row in actual.to_pylist()
        }
        assert (
            len(pairs)
            == len({key for key, _ in pairs} - {None})
            == len({member for _, member in pairs})
        )


def test_surrogate_keys_are_stable_after_crash_and_replayed_loads(
    spark, tmp_path, monkeypatch
):
    initial_rows = [make_session(channelgrouping=channel) for channel in (None, "")]
    second_load = table(
        spark,
        [
            initial_rows[0],
            make_session(channelgrouping=None),
            make_session(channelgrouping="Email"),
        ],
    )
    traffic_dim = star.get_star_table(spark, str(tmp_path), "traffic")
    star.add_load_to_star(table(spark, initial_rows), 1, str(tmp_path))
    members_before = to_sorted_tuples(traffic_dim.read())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(star, "join_lookup", fail_on_calls({1}))
        star.add_load_to_star(second_load, 2, str(tmp_path))
    for _ in range(2):
        star.add_load_to_star(second_load, 2, str(tmp_path))
    assert to_sorted_tuples(traffic_dim.read())[:-1] == members_before
    assert to_sorted_tuples(
        star.read_star(spark, str(tmp_path)), "channelgrouping"
    ) == [(None,), (None,), ("",), ("Email",)]


def test_clustering_bounds_file_size_and_range_overlap_with_skewed_keys(
    spark, medium_feeds, tmp_path
):
    facts = session_facts(FeedReader(spark, medium_feeds).silver(), "record_id")
    hot_day = F.lit(datetime(2024, 1, 5).isoformat()).cast("timestamp_ntz")
    for divisor, (column, hot_value) in enumerate(
        {"fullvisitorid": F.lit("5000000"), "visitstarttime_ts": hot_day}.items(), 3
    ):
        facts = facts.withColumn(
            column,
            F.when(F.col("record_id") % divisor == 0, hot_value).otherwise(
                F.col(column)
            ),
        )
    fact_table = VersionedTable(spark, str(tmp_path))
    original_version = fact_table.write(facts)
    clustering.cluster_table(fact_table, "fullvisitorid", "visitstarttime_ts", 64)

    assert_same_rows(fact_table.read(), fact_table.read(original_version))
    rows = clustering.with_data_file(fact_table.read()).toPandas()
    assert rows.data_file.nunique() == 64
    assert rows.data_file.value_counts().max() < len(rows) / 32
    for column in ("fullvisitorid", "visitstarttime_ts"):
        non_null = rows.dropna(subset=column)
        values, ranges = non_null[column].drop_duplicates(), non_null.groupby(
            "data_file"
        )[column].agg(["min", "max"])
        assert sum(
            values.between(lower, upper).sum() for lower, upper in ranges.to_numpy()
        ) < 9 * len(values)
    actual = clustering.read_with_file_skipping(
        fact_table, "visitstarttime_ts", hot_day
    )
    assert_same_rows(
        actual, fact_table.read().where(F.col("visitstarttime_ts") == hot_day)
    )


def test_clustering_handles_empty_table(spark, empty_feeds):
    assert queries.facts_clustering(spark, empty_feeds).count() == 0
