"""The audits, stated in DuckDB's SQL for the tests to compare with."""

from footfall.operators.duckdb_sql import (
    DAILY_MEASURES,
    EXPORT_COLUMNS_SQL,
    RULE_NAMES,
    SILVER_CTES,
    parse_integer_sql,
    json_object_sql,
    json_text_sql,
    silver_ctes,
)
from footfall.plans.duckdb_sql import CORRECTIONS_MERGE, DAILY_KPIS

RULE_OUTCOME_REPORT = f"""
    WITH {SILVER_CTES},
    flagged AS (
        SELECT received_at::DATE AS load_date, [{", ".join(f"is_valid_{name}" for name in RULE_NAMES)}] AS flags
        FROM silver
    ),
    outcomes AS (
        SELECT load_date, unnest({list(RULE_NAMES)}) AS rule_name, unnest(flags) AS flag,
            len(list_filter(flags, lambda each: NOT each)) AS broken
        FROM flagged
    )
    SELECT load_date, rule_name, if(rule_name IN ('transactions', 'bounces'), 'WARN', 'FAIL') AS severity,
        count(*) FILTER (flag) AS passed_rows, count(*) FILTER (NOT flag) AS failed_rows,
        count(*) FILTER (flag IS NULL) AS unknown_rows, count(*) FILTER (NOT flag AND broken = 1) AS sole_failures,
        failed_rows / count(*) AS failure_rate
    FROM outcomes GROUP BY load_date, rule_name
"""

LATE_ARRIVAL_REPORT = f"""
    WITH {SILVER_CTES}
    SELECT date AS visit_date, (received_at::DATE - date)::INTEGER AS lag_days, count(*) AS row_count,
        (sum(count(*)) OVER (PARTITION BY date ORDER BY lag_days))::BIGINT AS rows_so_far,
        rows_so_far / sum(count(*)) OVER (PARTITION BY date) AS complete_share
    FROM clean GROUP BY date, lag_days
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT * FROM (
        WITH top AS (
            SELECT {name} AS value, count(*) AS n FROM raw_sessions WHERE {name} IS NOT NULL
            GROUP BY 1 ORDER BY n DESC, value LIMIT 1
        )
        SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
            count(*) FILTER (regexp_full_match({name}, ' *')) AS blank_count, count(DISTINCT {name}) AS distinct_count,
            min(length({name}))::INTEGER AS min_length, max(length({name}))::INTEGER AS max_length,
            (SELECT value FROM top) AS top_value, coalesce((SELECT n FROM top), 0) AS top_count
        FROM raw_sessions
    )
    """ for name in EXPORT_COLUMNS_SQL.split(", "))

JSON_KEY_PROFILE = f"""
    WITH texts AS (
        SELECT row_number() OVER () AS text_id, column_name, received_at::DATE AS day, {json_object_sql("text")} AS object
        FROM raw_sessions UNPIVOT (text FOR column_name IN (device, totals, geonetwork, trafficsource))
    ),
    keyed AS (SELECT *, unnest(list_distinct(json_keys(object))) AS json_key FROM texts),
    entries AS (
        SELECT column_name, day, json_key,
            CASE json_type(object, '/' || replace(replace(json_key, '~', '~0'), '/', '~1'))
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS value_type
        FROM keyed
        UNION ALL SELECT column_name, day, NULL, 'broken' FROM texts WHERE object IS NULL
    )
    SELECT column_name, json_key, value_type, count(*) AS row_count,
        min(day) AS first_received, max(day) AS last_received
    FROM entries GROUP BY ALL
"""

REVENUE_RECONCILIATION = f"""
    WITH {SILVER_CTES}
    SELECT date AS visit_date, CASE
            WHEN row_quality <> 'CLEAN' THEN lower(row_quality)
            WHEN transactionrevenue IS NOT NULL THEN 'published'
            WHEN TRY_CAST(stated AS INTEGER) IS NULL THEN 'too_large'
            ELSE 'quoted' END AS outcome,
        count(*) AS row_count, sum(stated)::BIGINT AS revenue
    FROM (SELECT *, {parse_integer_sql(json_text_sql("totals", "transactionRevenue"))} AS stated FROM silver)
    WHERE stated IS NOT NULL GROUP BY 1, 2
"""

SESSION_COUNT_RECONCILIATION = f"""
    WITH {SILVER_CTES},
    marked AS (
        SELECT *, min(fullvisitorid) OVER same_id <> max(fullvisitorid) OVER same_id AS shared
        FROM clean WINDOW same_id AS (PARTITION BY date, visitid)
    )
    SELECT date, count(*) AS clean_rows, count(*) - count(visitid) AS missing_id_rows,
        count(DISTINCT [fullvisitorid, visitid]) FILTER (visitid IS NOT NULL) AS visits,
        count(visitid) - count(DISTINCT [fullvisitorid, visitid]) FILTER (visitid IS NOT NULL) AS repeat_rows,
        count(DISTINCT visitid) AS distinct_ids, count(DISTINCT visitid) FILTER (shared) AS shared_ids
    FROM marked GROUP BY date
"""

VISIT_NUMBER_GAPS = f"""
    WITH {SILVER_CTES},
    numbers AS (SELECT DISTINCT fullvisitorid, {parse_integer_sql("visitnumber", "INTEGER")}::BIGINT AS number FROM clean),
    steps AS (
        SELECT *, lag(number) OVER (PARTITION BY fullvisitorid ORDER BY number) AS previous
        FROM numbers WHERE number IS NOT NULL
    )
    SELECT fullvisitorid, (previous + 1)::INTEGER AS first_missing, (number - 1)::INTEGER AS last_missing,
        number - previous - 1 AS missing_visits
    FROM steps WHERE number - previous > 1
"""

KPI_RESTATEMENT_IMPACT = f"""
    WITH visits AS (SELECT {EXPORT_COLUMNS_SQL} FROM ({CORRECTIONS_MERGE})),
    a AS ({DAILY_KPIS}),
    b AS (WITH {silver_ctes("visits")} SELECT date, {DAILY_MEASURES} FROM clean GROUP BY date)
    SELECT date,
        CASE WHEN a.total_users IS NULL THEN 'insert' WHEN b.total_users IS NULL THEN 'delete' ELSE 'update' END
            AS change_type,
        a.total_sessions AS old_sessions, b.total_sessions AS new_sessions,
        a.total_users AS old_users, b.total_users AS new_users,
        a.total_pageviews AS old_pageviews, b.total_pageviews AS new_pageviews,
        a.bounce_rate AS old_bounce_rate, b.bounce_rate AS new_bounce_rate,
        a.transactions AS old_transactions, b.transactions AS new_transactions,
        a.revenue AS old_revenue, b.revenue AS new_revenue
    FROM a FULL JOIN b USING (date)
    WHERE [old_sessions, old_users, old_pageviews, old_transactions, old_revenue]
        IS DISTINCT FROM [new_sessions, new_users, new_pageviews, new_transactions, new_revenue]
        OR old_bounce_rate IS DISTINCT FROM new_bounce_rate
"""
