"""DuckDB reference queries for the exact reports, used to compute expected results in tests.

These use full-partition windows and self-joins for simplicity, so they are only practical on small datasets.
"""

from footfall.operators.duckdb_sql import (
    DAILY_MEASURES,
    PERFORMANCE_MEASURES,
    SILVER_CTES,
    json_text_sql,
)

_HISTORY_CTES = f"""
    {SILVER_CTES},
    history AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY fullvisitorid ORDER BY date, received_at, record_id) AS place
        FROM (SELECT DISTINCT * FROM clean)
    )
"""

PERIOD_KPIS = f"""
    WITH {SILVER_CTES},
    periods AS (
        SELECT *, unnest(['week', 'month', 'quarter', 'all']) AS grain,
            unnest([date_trunc('week', date), date_trunc('month', date), date_trunc('quarter', date), NULL])::DATE
                AS period_start
        FROM clean
    )
    SELECT grain, period_start, count(DISTINCT date) AS active_days, {DAILY_MEASURES} FROM periods GROUP BY 1, 2
"""

ROLLING_ACTIVE_USERS = f"""
    WITH {SILVER_CTES}
    SELECT day AS date,
        count(DISTINCT fullvisitorid) FILTER (clean.date = day) AS users_1d,
        count(DISTINCT fullvisitorid) FILTER (clean.date > day - 7) AS users_7d,
        count(DISTINCT fullvisitorid) AS users_28d,
        users_1d / users_28d AS stickiness,
        (sum(transactionrevenue) FILTER (clean.date > day - 7))::BIGINT AS revenue_7d
    FROM (SELECT DISTINCT date AS day FROM clean) JOIN clean ON clean.date BETWEEN day - 27 AND day
    GROUP BY day
"""

NEW_VS_RETURNING = f"""
    WITH {SILVER_CTES},
    typed AS (
        SELECT *, if(date = min(date) OVER (PARTITION BY fullvisitorid), 'new', 'returning') AS visitor_type FROM clean
    )
    SELECT date, visitor_type, {DAILY_MEASURES} FROM typed GROUP BY 1, 2
"""

TRAFFIC_ANOMALIES = f"""
    WITH {SILVER_CTES},
    days AS (SELECT date AS day, count(*) AS n FROM clean GROUP BY 1),
    candidates AS (SELECT DISTINCT day + unnest([0, 7, 14, 21, 28]) AS date FROM days),
    measured AS (
        SELECT date, max(coalesce(n, 0)) FILTER (back = 0) AS sessions,
            median(coalesce(n, 0)) FILTER (back > 0) AS baseline, count(n) FILTER (back > 0) AS known
        FROM (SELECT date, unnest([0, 7, 14, 21, 28]) AS back FROM candidates) LEFT JOIN days ON day = date - back
        GROUP BY date
    )
    SELECT date, sessions, baseline, CASE
        WHEN known < 3 THEN 'no_baseline' WHEN sessions > 2 * baseline THEN 'spike'
        WHEN 2 * sessions < baseline THEN 'drop' ELSE 'normal' END AS status
    FROM measured WHERE date <= '2024-04-30' AND (sessions > 0 OR baseline > 0)
"""

COHORT_RETENTION = f"""
    WITH {SILVER_CTES},
    weekly AS (
        SELECT *, date_trunc('week', date)::DATE AS week, min(week) OVER (PARTITION BY fullvisitorid) AS cohort_week
        FROM clean
    ),
    sizes AS (SELECT cohort_week, count(DISTINCT fullvisitorid) AS cohort_size FROM weekly GROUP BY 1),
    cells AS (
        SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset,
            count(DISTINCT fullvisitorid) AS active_visitors, coalesce(sum(transactionrevenue), 0)::BIGINT AS revenue
        FROM weekly GROUP BY 1, 2
    )
    SELECT cohort_week, week_offset, cohort_size, active_visitors, active_visitors / cohort_size AS retention, revenue,
        sum(revenue) OVER (PARTITION BY cohort_week ORDER BY week_offset) / cohort_size
            AS cumulative_revenue_per_visitor
    FROM cells JOIN sizes USING (cohort_week)
"""

DEVICE_CUBE = f"""
    WITH {SILVER_CTES}
    SELECT grouping(devicecategory, browser, operatingsystem)::INTEGER AS rolled_up,
        devicecategory AS device_category, browser, operatingsystem AS operating_system, {PERFORMANCE_MEASURES}
    FROM clean GROUP BY CUBE (devicecategory, browser, operatingsystem) HAVING count(*) > 0
"""

TRAFFIC_SOURCE_PERFORMANCE = f"""
    WITH {SILVER_CTES}
    SELECT channelgrouping, {json_text_sql("trafficsource", "source")} AS source,
        {json_text_sql("trafficsource", "medium")} AS medium, {json_text_sql("trafficsource", "campaign")} AS campaign,
        {PERFORMANCE_MEASURES}, count(*) FILTER (transactions > 0) / count(*) AS conversion_rate
    FROM clean GROUP BY 1, 2, 3, 4
"""

DEVICE_MIX_DRIFT = f"""
    WITH {SILVER_CTES},
    shares AS (
        SELECT field_name, month, value, count(*) / sum(count(*)) OVER (PARTITION BY field_name, month) AS share
        FROM (SELECT date_trunc('month', date)::DATE AS month, browser, operatingsystem, devicecategory FROM clean)
        UNPIVOT INCLUDE NULLS (value FOR field_name IN (browser, operatingsystem, devicecategory))
        GROUP BY 1, 2, 3
    ),
    earlier AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM shares)
    SELECT coalesce(a.field_name, b.field_name) AS field_name, coalesce(a.month, b.month) AS month_start,
        sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 AS distance,
        count(*) FILTER (b.share IS NULL) AS new_values, count(*) FILTER (a.share IS NULL) AS lost_values
    FROM shares AS a FULL JOIN earlier AS b
        ON a.field_name = b.field_name AND a.month = b.month AND a.value IS NOT DISTINCT FROM b.value
    GROUP BY 1, 2 HAVING count(a.share) > 0 AND count(b.share) > 0
"""

ENGAGEMENT_PERCENTILES = f"""
    WITH {SILVER_CTES},
    ranked AS (
        SELECT *, row_number() OVER (cell ORDER BY value) AS place, count(*) OVER cell AS n
        FROM (
            SELECT date_trunc('month', date)::DATE AS month_start, devicecategory AS device_category, pageviews, hits,
                if(transactionrevenue > 0, transactionrevenue, NULL) AS revenue
            FROM clean
        ) UNPIVOT (value FOR metric IN (pageviews, hits, revenue))
        WINDOW cell AS (PARTITION BY month_start, device_category, metric)
    )
    SELECT month_start, device_category, metric, count(*) AS value_count,
        (max(value) FILTER (place = (n * 50 + 99) // 100))::BIGINT AS p50,
        (max(value) FILTER (place = (n * 90 + 99) // 100))::BIGINT AS p90,
        (max(value) FILTER (place = (n * 99 + 99) // 100))::BIGINT AS p99,
        max(value)::BIGINT AS max_value
    FROM ranked GROUP BY 1, 2, 3
"""

SESSION_RUNNING_TOTALS = f"""
    WITH {_HISTORY_CTES}
    SELECT record_id, fullvisitorid, date AS visit_date, place AS visit_index,
        (date - lag(date) OVER so_far)::INTEGER AS days_since_previous,
        (date - max(date) FILTER (transactions > 0) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
            ::INTEGER AS days_since_purchase,
        (sum(coalesce(transactions, 0)) OVER so_far)::BIGINT AS running_transactions,
        (sum(coalesce(transactionrevenue, 0)) OVER so_far)::BIGINT AS running_revenue
    FROM history WINDOW so_far AS (PARTITION BY fullvisitorid ORDER BY place)
"""

FIRST_PURCHASE_LAG = f"""
    WITH {_HISTORY_CTES},
    buyers AS (SELECT fullvisitorid, min(place) AS bought_at FROM history WHERE transactions > 0 GROUP BY 1)
    SELECT fullvisitorid, min(date) AS first_seen_date, max(date) AS first_purchase_date,
        (max(date) - min(date))::INTEGER AS days_to_purchase, count(*) - 1 AS visits_before,
        coalesce(sum(pageviews) FILTER (place < bought_at), 0)::BIGINT AS pageviews_before,
        (max(transactionrevenue) FILTER (place = bought_at))::BIGINT AS first_revenue
    FROM history JOIN buyers USING (fullvisitorid) WHERE place <= bought_at GROUP BY 1
"""

CONVERSION_FUNNEL = f"""
    WITH {_HISTORY_CTES},
    browsing AS (
        SELECT *, min(place) FILTER (pageviews >= 2) OVER (PARTITION BY fullvisitorid) AS browsed_at FROM history
    ),
    stages AS (
        SELECT max(channelgrouping) FILTER (place = 1) AS first_channel, min(browsed_at) AS browse,
            min(place) FILTER (transactions > 0 AND place >= browsed_at) AS buy,
            max(place) FILTER (transactions > 0) AS last_buy
        FROM browsing GROUP BY fullvisitorid
    )
    SELECT first_channel, count(*) AS visitors, count(browse) AS browsed, count(buy) AS bought,
        count(*) FILTER (last_buy > buy) AS bought_again, count(buy) / count(*) AS conversion_rate
    FROM stages GROUP BY 1
"""

DEVICE_SWITCHES = f"""
    WITH {_HISTORY_CTES}
    SELECT a.devicecategory AS from_category, b.devicecategory AS to_category, count(*) AS transitions,
        count(DISTINCT a.fullvisitorid) AS visitors, count(*) FILTER (b.transactions > 0) AS purchases,
        count(*) / sum(count(*)) OVER (PARTITION BY a.devicecategory) AS share
    FROM history AS a JOIN history AS b ON a.fullvisitorid = b.fullvisitorid AND a.place + 1 = b.place
    GROUP BY 1, 2
"""

SESSION_ACCOUNT_LOOKUP = """
    WITH sign_ins AS (
        SELECT * FROM visitor_logins WHERE account_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY fullvisitorid, login_at ORDER BY login_id DESC) = 1
    ),
    matched AS (
        SELECT s.*, login_id, login_at, account_id, login_at >= received_at - INTERVAL 720 HOUR AS recent
        FROM (SELECT DISTINCT record_id, fullvisitorid, received_at FROM raw_sessions) AS s
        ASOF LEFT JOIN sign_ins AS l ON s.fullvisitorid = l.fullvisitorid AND s.received_at >= l.login_at
    )
    SELECT record_id, fullvisitorid, received_at, if(recent, login_id, NULL) AS login_id,
        if(recent, login_at, NULL) AS login_at, if(recent, account_id, NULL) AS account_id
    FROM matched
"""

CHANNEL_ATTRIBUTION = f"""
    WITH {_HISTORY_CTES},
    touches AS (
        SELECT p.record_id, p.transactionrevenue AS revenue, t.channelgrouping, count(*) AS n,
            min(t.place) AS earliest, bool_or(t.place = p.place) AS is_last
        FROM history AS p JOIN history AS t
            ON t.fullvisitorid = p.fullvisitorid AND t.place <= p.place AND t.date >= p.date - 30
        WHERE p.transactionrevenue > 0 GROUP BY 1, 2, 3
    ),
    credits AS (
        SELECT *, earliest = min(earliest) OVER purchase AS is_first, n / sum(n) OVER purchase AS share
        FROM touches WINDOW purchase AS (PARTITION BY record_id)
    )
    SELECT channelgrouping, sum(if(is_first, revenue, 0))::BIGINT AS first_touch_revenue,
        sum(if(is_last, revenue, 0))::BIGINT AS last_touch_revenue, sum(revenue * share) AS linear_revenue
    FROM credits GROUP BY 1
"""

VISITOR_RFM = f"""
    WITH {SILVER_CTES},
    buyers AS (
        SELECT fullvisitorid, (DATE '2024-04-30' - max(date))::INTEGER AS recency_days,
            sum(transactions)::BIGINT AS frequency, coalesce(sum(transactionrevenue), 0)::BIGINT AS monetary
        FROM clean WHERE transactions > 0 AND date <= '2024-04-30' GROUP BY 1
    )
    SELECT *,
        (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
        (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
        (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
    FROM buyers
"""

REVENUE_CONCENTRATION = f"""
    WITH {SILVER_CTES}
    SELECT fullvisitorid, total_revenue, row_number() OVER ranking AS revenue_rank,
        (sum(total_revenue) OVER ranking)::BIGINT AS cumulative_revenue,
        cumulative_revenue / sum(total_revenue) OVER () AS cumulative_share
    FROM summary WHERE total_revenue > 0 WINDOW ranking AS (ORDER BY total_revenue DESC, fullvisitorid)
"""

TOP_VISITORS_BY_COUNTRY = f"""
    WITH {SILVER_CTES},
    spending AS (
        SELECT date_trunc('month', date)::DATE AS month_start, {json_text_sql("geonetwork", "country")} AS country,
            fullvisitorid, sum(transactionrevenue)::BIGINT AS revenue
        FROM clean WHERE transactionrevenue > 0 GROUP BY 1, 2, 3
    )
    SELECT month_start, country, (row_number() OVER (market ORDER BY revenue DESC, fullvisitorid))::INTEGER
        AS revenue_rank, fullvisitorid, revenue, revenue / sum(revenue) OVER market AS revenue_share
    FROM spending WINDOW market AS (PARTITION BY month_start, country) QUALIFY revenue_rank <= 10
"""

ROBOT_VISITORS = f"""
    WITH {_HISTORY_CTES},
    counted AS (SELECT *, count(*) OVER (PARTITION BY fullvisitorid, date) AS that_day FROM history)
    SELECT fullvisitorid, first(date ORDER BY that_day DESC, date) AS peak_date, max(that_day) AS peak_sessions,
        count(*) AS sessions, count(DISTINCT date) AS active_days,
        count(*) FILTER (bounces = 1) / count(*) AS bounce_share,
        coalesce(sum(transactions), 0)::BIGINT AS transactions,
        count(*) / (SELECT count(*) FROM history) AS traffic_share
    FROM counted GROUP BY 1 HAVING max(that_day) >= 20
"""


def _person_ctes(condition: str) -> str:
    """Build the ``links`` and ``persons`` CTEs, propagating the minimum visitor id along links until convergence."""
    return f"""
        links AS MATERIALIZED (
            SELECT * FROM (
                SELECT DISTINCT fullvisitorid, account_id FROM visitor_logins
                WHERE account_id IS NOT NULL AND length(fullvisitorid) >= 6
            ) QUALIFY count(*) OVER (PARTITION BY fullvisitorid) {condition}
        ),
        stars AS (SELECT fullvisitorid AS a, min(fullvisitorid) OVER (PARTITION BY account_id) AS b FROM links),
        neighbours AS MATERIALIZED (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
        spread(fullvisitorid, person_id) USING KEY (fullvisitorid) AS (
            SELECT DISTINCT fullvisitorid, fullvisitorid FROM links
            UNION ALL
            SELECT known.fullvisitorid, min(news.person_id)
            FROM spread AS news
            JOIN neighbours ON a = news.fullvisitorid
            JOIN recurring.spread AS known ON known.fullvisitorid = b
            WHERE news.person_id < known.person_id GROUP BY 1
        ),
        persons AS (SELECT * FROM spread)
    """


IDENTITY_STITCHING = f"""
    WITH RECURSIVE {_person_ctes("> 0")},
    sizes AS (
        SELECT person_id, count(DISTINCT fullvisitorid) AS person_visitors,
            count(DISTINCT account_id) AS person_accounts
        FROM persons JOIN links USING (fullvisitorid) GROUP BY 1
    )
    SELECT fullvisitorid, person_id, person_visitors, person_accounts FROM persons JOIN sizes USING (person_id)
"""

PERSON_SUMMARY = f"""
    WITH RECURSIVE {_person_ctes("<= 5")}, {SILVER_CTES}
    SELECT coalesce(persons.person_id, fullvisitorid) AS person_id, count(*) AS visitor_count,
        min(first_seen_date) AS first_seen_date, sum(totals_visits)::BIGINT AS totals_visits,
        sum(total_transactions)::BIGINT AS total_transactions, sum(total_revenue)::BIGINT AS total_revenue
    FROM summary LEFT JOIN persons USING (fullvisitorid) GROUP BY 1
"""

REVENUE_BRIDGE = f"""
    WITH {SILVER_CTES},
    sales AS (
        SELECT date_trunc('month', date)::DATE AS month, channelgrouping, greatest(transactionrevenue, 0) AS amount
        FROM clean
    ),
    months AS (SELECT month AS month_start FROM sales INTERSECT SELECT (month + INTERVAL 1 MONTH)::DATE FROM sales)
    SELECT month_start, channelgrouping,
        count(*) FILTER (month < month_start) AS previous_sessions, count(*) FILTER (month = month_start) AS sessions,
        count(*) FILTER (month < month_start AND amount > 0) AS previous_purchases,
        count(*) FILTER (month = month_start AND amount > 0) AS purchases,
        sum(if(month < month_start, amount, 0))::BIGINT AS previous_revenue,
        previous_revenue::DOUBLE * sessions / nullif(previous_sessions, 0) AS after_traffic,
        previous_revenue::DOUBLE * purchases / nullif(previous_purchases, 0) AS after_conversion,
        sum(if(month = month_start, amount, 0))::BIGINT AS revenue
    FROM months JOIN sales ON month BETWEEN month_start - INTERVAL 1 MONTH AND month_start
    GROUP BY 1, 2
"""

CONVERSION_PATHS = f"""
    WITH {_HISTORY_CTES},
    cut AS (
        SELECT *, coalesce(channelgrouping, '(none)') AS channel, coalesce(transactions > 0, false) AS buys,
            count(*) FILTER (buys) OVER (PARTITION BY fullvisitorid ORDER BY place) - buys::INTEGER AS journey
        FROM history
    ),
    journeys AS (
        SELECT fullvisitorid, bool_or(buys) AS bought, sum(transactionrevenue) FILTER (buys) AS amount,
            string_agg(channel, ' > ' ORDER BY place) FILTER (channel IS DISTINCT FROM before) AS path
        FROM (SELECT *, lag(channel) OVER (PARTITION BY fullvisitorid, journey ORDER BY place) AS before FROM cut)
        GROUP BY fullvisitorid, journey
    )
    SELECT path, count(*) AS journeys, count(*) FILTER (bought) AS purchases,
        count(DISTINCT fullvisitorid) FILTER (bought) AS buyers, coalesce(sum(amount), 0)::BIGINT AS revenue,
        purchases / count(*) AS conversion_rate
    FROM journeys GROUP BY path HAVING bool_or(bought)
"""
