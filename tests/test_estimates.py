"""Check that approximate reports match the exact results within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from footfall.feeds import FeedReader
from footfall.operators.duckdb_sql import FACT_COLUMNS_SQL, SILVER_CTES
from footfall.plans.duckdb_sql import DAILY_KPIS
from footfall.reports import estimates, queries
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module", params=["large_feeds", "awkward_feeds", "empty_feeds"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def clean(data_dir):
    columns = "date, fullvisitorid, devicecategory, browser, channelgrouping, transactionrevenue"
    return run_sql(
        f"WITH {SILVER_CTES} SELECT {columns} FROM clean", data_dir
    ).to_pylist()


def assert_near(estimate, exact, scale=None):
    assert abs(estimate - exact) <= max(0.05 * (scale or exact), 2)


def test_approx_daily_kpis_are_within_tolerance(spark, data_dir):
    exact = {row["date"]: row for row in run_sql(DAILY_KPIS, data_dir).to_pylist()}
    actual = queries.approx_daily_kpis(spark, data_dir).collect()
    assert sorted(row.date for row in actual) == sorted(exact)
    for row in actual:
        _, sessions, users, *other_metrics = exact[row.date].values()
        assert_near(row.approx_sessions, sessions)
        assert_near(row.approx_users, users)
        assert list(row[3:]) == other_metrics


def test_user_rollup_from_stored_sketches_is_within_tolerance(spark, data_dir, clean):
    visitors_by_group = defaultdict(list)
    for row in clean:
        day = row["date"]
        for period in (
            ("week", day - timedelta(day.weekday())),
            ("month", day.replace(day=1)),
            ("all", None),
        ):
            visitors_by_group[*period, row["devicecategory"]].append(
                row["fullvisitorid"]
            )
    actual = queries.approx_user_rollup(spark, data_dir).collect()
    assert {row[:3]: row.row_count for row in actual} == {
        key: len(ids) for key, ids in visitors_by_group.items()
    }
    for row in actual:
        assert_near(row.approx_users, len(set(visitors_by_group[row[:3]])))


def test_revenue_quantiles_are_within_rank_error(spark, data_dir, clean):
    revenues_by_group = defaultdict(list)
    for row in clean:
        if (row["transactionrevenue"] or 0) > 0:
            revenues_by_group[row["devicecategory"], row["browser"]].append(
                row["transactionrevenue"]
            )
    actual = queries.approx_revenue_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in actual}) == len(actual) == 5 * len(revenues_by_group)
    for row in actual:
        revenues = sorted(revenues_by_group[row[:2]])
        ranks = [
            rank for rank, value in enumerate(revenues, start=1) if value == row.revenue
        ]
        assert row.value_count == len(revenues)
        assert (
            min(abs(rank - len(revenues) * row.percentile / 100) for rank in ranks)
            <= 0.01 * len(revenues) + 1
        )


def test_channel_overlap_is_within_tolerance(spark, data_dir, clean):
    audiences = defaultdict(set)
    for row in clean:
        if row["channelgrouping"] is not None:
            audiences[row["channelgrouping"]].add(row["fullvisitorid"])
    actual = queries.approx_channel_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(audiences), 2))
    for channel_a, channel_b, approx_union, approx_intersection in actual:
        exact_union = len(audiences[channel_a] | audiences[channel_b])
        assert 0 <= approx_intersection <= approx_union
        assert_near(approx_union, exact_union)
        assert_near(
            approx_intersection,
            len(audiences[channel_a] & audiences[channel_b]),
            exact_union,
        )


def assert_heavy_hitters_found(sessions_df):
    counts = Counter(
        sessions_df.select("fullvisitorid").dropna().toArrow()[0].to_pylist()
    )
    actual = estimates.heavy_visitors(sessions_df).collect()
    total = counts.total()
    assert {
        visitor_id
        for visitor_id, row_count in counts.items()
        if row_count >= 0.001 * total
    } <= {row.fullvisitorid for row in actual}
    for visitor_id, estimate, total_rows in actual:
        assert total_rows == total
        assert counts[visitor_id] >= 0.00075 * total
        assert 0 <= counts[visitor_id] - estimate <= 0.00025 * total


def test_detects_heavy_hitters(spark, data_dir):
    assert_heavy_hitters_found(FeedReader(spark, data_dir).sessions())


def test_detects_heavy_hitter_at_threshold_followed_by_many_one_time_visitors(spark):
    visitor_id = F.when(F.col("id") < 200, "heavy").otherwise(
        F.col("id").cast("string")
    )
    assert_heavy_hitters_found(
        spark.range(0, 200_000, 1, 1).select(visitor_id.alias("fullvisitorid"))
    )


def test_sample_keeps_all_rows_for_deterministic_ten_percent_of_visitors(
    spark, data_dir
):
    facts = run_sql(
        f"WITH {SILVER_CTES} SELECT DISTINCT record_id, {FACT_COLUMNS_SQL} FROM silver",
        data_dir,
    )
    all_ids = facts["fullvisitorid"].to_pylist()
    sample = queries.visitor_sample(spark, data_dir).toArrow()
    sampled_ids = set(sample["fullvisitorid"].to_pylist())
    visitor_count = len(set(all_ids) - {None})
    assert (
        abs(len(sampled_ids) - 0.1 * visitor_count)
        <= 1.5 * math.sqrt(visitor_count) + 1
    )
    assert None not in sampled_ids
    assert_same_rows(
        sample,
        (
            facts.filter([visitor_id in sampled_ids for visitor_id in all_ids])
            if all_ids
            else facts
        ),
    )

    subset_df = (
        FeedReader(spark, data_dir).silver().filter("channelgrouping = 'Direct'")
    )
    assert {
        row.fullvisitorid for row in estimates.sample_visitors(subset_df).collect()
    } <= sampled_ids
