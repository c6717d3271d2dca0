"""Tests that the models beat simple baselines on held-out dates, avoid data leakage and handle edge cases."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.feeds import FeedReader
from footfall.models import anomalies, forecast, propensity, queries, segments, visitors
from footfall.operators.duckdb_sql import SILVER_CTES
from footfall.operators.validation import validate
from footfall.sources.tables import read_table
from tests.comparison import assert_same_rows, to_sorted_tuples, run_sql
from tests.samples import (
    device,
    purchase,
    make_session,
    make_silver_df,
    table,
    make_totals_json,
)

CUTOFF = date(2024, 4, 1)
REPORTS_CTE = f"WITH {SILVER_CTES}, reports AS (SELECT DISTINCT * FROM clean)"
APRIL_FILTER = "date BETWEEN '2024-04-01' AND '2024-04-30'"
KNOWN_VISITORS_SQL = (
    "FROM reports GROUP BY fullvisitorid HAVING min(date) < '2024-04-01'"
)

# Maps each model query to (prediction column, its upper bound, reference SQL for all other columns).
OBSERVED_COLUMNS = {
    queries.purchase_propensity: (
        "probability",
        1,
        "SELECT record_id, coalesce(transactions > 0, false) AS purchased FROM reports WHERE date >= '2024-03-01'",
    ),
    queries.visitor_return_model: (
        "probability",
        1,
        f"""SELECT fullvisitorid, (DATE '2024-04-01' - max(date) FILTER (date < '2024-04-01'))::INTEGER AS recency_days,
            bool_or({APRIL_FILTER}) AS returned {KNOWN_VISITORS_SQL}""",
    ),
    queries.visitor_revenue_forecast: (
        "predicted_log_revenue",
        44,
        f"""SELECT fullvisitorid,
            sum(if(date < '2024-04-01', greatest(transactionrevenue, 0), 0))::BIGINT AS past_revenue,
            sum(if({APRIL_FILTER}, greatest(transactionrevenue, 0), 0))::BIGINT AS actual_revenue {KNOWN_VISITORS_SQL}""",
    ),
    queries.visitor_segments: (
        "segment",
        4,
        """SELECT fullvisitorid, count(*) AS sessions, sum(greatest(pageviews, 0))::BIGINT AS pageviews,
            sum(greatest(transactions, 0))::BIGINT AS transactions,
            count(*) FILTER (bounces = 1) / count(*) AS bounce_share FROM reports GROUP BY 1""",
    ),
    queries.daily_traffic_forecast: (
        "forecast_sessions",
        10**9,
        """SELECT days.channelgrouping, days.date, count(record_id) AS actual_sessions
            FROM (
                SELECT channelgrouping, DATE '2024-04-03' + unnest(range(28))::INTEGER AS date
                FROM (SELECT DISTINCT channelgrouping FROM clean WHERE date < '2024-04-03')
            ) AS days
            LEFT JOIN clean
                ON clean.date = days.date AND clean.channelgrouping IS NOT DISTINCT FROM days.channelgrouping
            GROUP BY 1, 2""",
    ),
}


def roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def log_loss(labels, probability):
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


def query_to_pandas(sql, data_dir):
    return run_sql(f"{REPORTS_CTE} {sql}", data_dir).to_pandas()


@pytest.fixture(scope="module", params=["medium_feeds", "large_feeds"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("feeds", ["awkward_feeds", "empty_feeds"])
@pytest.mark.parametrize("query", OBSERVED_COLUMNS)
def test_predictions_are_in_range_and_observed_columns_match_reference_sql(
    spark, request, query, feeds
):
    feeds_dir, (prediction_col, upper_bound, reference_sql) = (
        request.getfixturevalue(feeds),
        OBSERVED_COLUMNS[query],
    )
    actual = query(spark, feeds_dir).toArrow()
    assert all(
        0 <= value <= upper_bound for value in actual[prediction_col].to_pylist()
    )
    assert_same_rows(
        actual.drop_columns(prediction_col),
        run_sql(f"{REPORTS_CTE} {reference_sql}", feeds_dir),
    )


def test_propensity_beats_pageviews_baseline(spark, data_dir):
    facts = query_to_pandas(
        "SELECT record_id, pageviews, date < '2024-03-01' AS early, transactions FROM reports",
        data_dir,
    )
    scored = (
        queries.purchase_propensity(spark, data_dir).toPandas().merge(facts.fillna(0))
    )
    training_rate = (facts[facts.early].transactions > 0).mean()
    assert roc_auc(scored.purchased, scored.probability) > roc_auc(
        scored.purchased, scored.pageviews
    )
    assert log_loss(scored.purchased, scored.probability) < log_loss(
        scored.purchased, training_rate
    )


def test_return_model_beats_recency_baseline(spark, data_dir):
    scored = queries.visitor_return_model(spark, data_dir).toPandas()
    returned = scored.returned
    assert roc_auc(returned, scored.probability) > roc_auc(
        returned, -scored.recency_days
    )
    assert log_loss(returned, scored.probability) < log_loss(returned, returned.mean())


def test_revenue_forecast_beats_best_constant_baseline(spark, data_dir):
    scored = queries.visitor_revenue_forecast(spark, data_dir).toPandas()
    actual = np.log1p(scored.actual_revenue)
    assert ((actual - scored.predicted_log_revenue) ** 2).mean() < actual.var(ddof=0)


def test_segments_are_compact_and_centroids_are_saved(spark, data_dir, tmp_path):
    assignments = queries.visitor_segments(
        spark, data_dir, str(tmp_path / "model")
    ).toPandas()
    features = pd.concat(
        [
            np.log1p(assignments[["sessions", "pageviews", "transactions"]]),
            assignments.bounce_share,
        ],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(assignments.segment).mean().to_numpy()
    distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 5
    assert (distances.argmin(axis=1) == assignments.segment).mean() >= 0.99
    assert (
        distances[np.arange(len(assignments)), assignments.segment].sum()
        <= 0.35 * (features**2).to_numpy().sum()
    )
    saved_centroids = [
        centroid
        for _, centroid in to_sorted_tuples(
            read_table(spark, str(tmp_path / "model")), "segment", "centre"
        )
    ]
    assert np.allclose(saved_centroids, centroids, atol=0.05)


@pytest.mark.parametrize("profiles", [1, 2, 6])
def test_segment_count_is_capped_by_distinct_profiles(spark, profiles):
    rows = [
        make_session(
            fullvisitorid=f"visitor-{n}",
            totals=make_totals_json(pageviews=9 ** (n % profiles)),
        )
        for n in range(12)
    ]
    profiles_df = segments.build_visitor_profiles(make_silver_df(spark, rows))
    assignments = set(
        to_sorted_tuples(
            segments.assign_segments(profiles_df, segments.fit_segments(profiles_df)),
            "pageviews",
            "segment",
        )
    )
    assert len(assignments) == profiles
    assert {segment for _, segment in assignments} == set(range(min(profiles, 5)))


def test_traffic_forecast_beats_recent_mean_baseline(spark, large_feeds):
    recent_mean_sql = (
        "count(*) FILTER (date BETWEEN '2024-03-06' AND '2024-04-02') / 28 AS recent"
    )
    baseline = query_to_pandas(
        f"SELECT channelgrouping, {recent_mean_sql} FROM clean GROUP BY 1", large_feeds
    )
    forecasts = (
        queries.daily_traffic_forecast(spark, large_feeds).toPandas().merge(baseline)
    )
    errors = (
        forecasts[["forecast_sessions", "recent"]]
        .sub(forecasts.actual_sessions, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_sessions < 0.6 * errors.recent


@pytest.mark.parametrize(
    ("predict", "actual"),
    [
        (visitors.predict_returns, "returned"),
        (visitors.predict_revenue, "actual_revenue"),
        (forecast.forecast_traffic, "actual_sessions"),
    ],
)
def test_predictions_ignore_sessions_on_or_after_cutoff(
    spark, medium_feeds, predict, actual
):
    silver = FeedReader(spark, medium_feeds).silver()
    pre_cutoff_df = silver.where(F.col("visitstarttime_ts").cast("date") < CUTOFF)
    assert_same_rows(
        predict(silver, CUTOFF).drop(actual),
        predict(pre_cutoff_df, CUTOFF).drop(actual),
    )


def test_propensity_score_has_no_target_leakage(spark, small_feeds, tmp_path):
    propensity.train_propensity(
        FeedReader(spark, small_feeds).silver(), CUTOFF, str(tmp_path)
    )
    outcomes = [{}, {"transactions": 0}, {"transactions": 2, "transactionRevenue": 90}]
    rows = [
        make_session(
            visitstarttime="20240402", totals=make_totals_json(pageviews=9, **outcome)
        )
        for outcome in outcomes
    ]
    scored = propensity.score_propensity(
        make_silver_df(spark, rows), CUTOFF, str(tmp_path)
    ).collect()
    assert (len(scored), len({row.probability for row in scored})) == (3, 1)


@pytest.mark.usefixtures("as_if_large")
def test_outliers_that_pass_validation_are_flagged_as_anomalies(spark, medium_feeds):
    # The two outlier sessions are synthetic test data.
    sessions = FeedReader(spark, medium_feeds).sessions()
    most_common_device = (
        sessions.groupBy("device").count().orderBy(F.desc("count")).first().device
    )
    outlier_totals = {
        -1: make_totals_json(
            hits=1, pageviews=1, transactions=90, transactionRevenue=3
        ),
        -2: make_totals_json(hits=2, pageviews=70_000),
    }
    outliers = [
        make_session(record_id=record_id, device=most_common_device, totals=totals)
        for record_id, totals in outlier_totals.items()
    ]
    ranked = anomalies.anomaly_scores(
        validate(sessions.union(table(spark, outliers)))
    ).toPandas()
    ranked = ranked.sort_values("anomaly_rank")
    assert (
        len(ranked)
        == len(query_to_pandas("SELECT record_id FROM reports", medium_feeds)) + 2
    )
    assert list(ranked.anomaly_rank) == list(range(1, len(ranked) + 1))
    assert ranked.anomaly_score.is_monotonic_decreasing
    assert {-1, -2} <= set(ranked[ranked.is_unusual].record_id)
    assert anomalies.anomaly_scores(make_silver_df(spark, [])).count() == 0


def test_equally_rare_patterns_get_equal_scores_at_high_cardinality(spark):
    rows = [
        make_session(device=device(browser=f"browser {number}"))
        for number in range(12_000)
    ]
    assert (
        anomalies.anomaly_scores(make_silver_df(spark, rows))
        .select("anomaly_score")
        .distinct()
        .count()
        == 1
    )


def test_rare_channels_affect_propensity_at_high_cardinality(spark, tmp_path):
    def make_sessions(channel, purchase_count, non_purchase_count, day="20240101"):
        outcomes = [purchase(5)] * purchase_count + [
            make_totals_json(pageviews=3)
        ] * non_purchase_count
        return [
            make_session(channelgrouping=channel, totals=outcome, visitstarttime=day)
            for outcome in outcomes
        ]

    common_rows = [
        row for number in range(38) for row in make_sessions(f"channel {number}", 4, 26)
    ]
    holdout_rows = [
        row
        for channel in ("never", "unseen", "always")
        for row in make_sessions(channel, 0, 1, "20240402")
    ]
    silver = make_silver_df(
        spark,
        [
            *common_rows,
            *make_sessions("always", 20, 0),
            *make_sessions("never", 0, 20),
            *holdout_rows,
        ],
    )
    propensity.train_propensity(silver, CUTOFF, str(tmp_path))
    p_never, p_unseen, p_always = (
        row[-1]
        for row in to_sorted_tuples(
            propensity.score_propensity(silver, CUTOFF, str(tmp_path))
        )
    )
    assert 2 * p_never < p_unseen < p_always / 2


def test_forecast_weights_older_weeks_by_half_life(spark):
    mondays = [
        CUTOFF - timedelta(weeks=age)
        for age in range(1, 31)
        for _ in range(1 if age <= 10 else 5)
    ]
    silver = make_silver_df(
        spark, [make_session(visitstarttime=f"{day:%Y%m%d}") for day in mondays]
    )
    for half_life, expected in [(4, 1), (100, 5)]:
        forecasts = to_sorted_tuples(
            forecast.forecast_traffic(silver, CUTOFF, 2, half_life),
            "date",
            "forecast_sessions",
        )
        assert [sessions for _, sessions in forecasts] == pytest.approx([expected, 0])
