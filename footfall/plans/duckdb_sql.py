"""DuckDB reference queries that define the expected output of the batch jobs in tests."""

from footfall.operators.duckdb_sql import (
    DAILY_MEASURES,
    EXPORT_COLUMNS_SQL,
    FACT_COLUMNS_SQL,
    LATEST_CHANGES_CTE,
    PERFORMANCE_MEASURES,
    RULE_NAMES,
    SILVER_CTES,
    STACKED_AGGREGATES,
    VISITOR_MEASURES,
    gold_totals_sql,
    silver_sql,
    csv_lines_ctes,
    silver_ctes,
)

CSV_QUARANTINE_INGEST = f"""
    WITH {csv_lines_ctes("export_csv_lines")}
    SELECT file_name, line_no, line_text, len(fields)::INTEGER AS field_count, CASE
        WHEN line_text = header_text THEN 'repeated_header'
        WHEN regexp_full_match(raw_fields[-1], '"(?:[^"]|"")*') THEN 'open_quote'
        WHEN len(fields) < 9 THEN 'too_few_fields'
        WHEN len(fields) > 9 THEN 'too_many_fields' END AS reason
    FROM data_lines WHERE reason IS NOT NULL
"""

SCHEMA_ENFORCED_INGEST = f"""
    WITH {csv_lines_ctes("mixed_csv_lines")},
    verdicts AS (
        SELECT file_name,
            string_split('{EXPORT_COLUMNS_SQL}', ', ') AS expected,
            list_distinct(coalesce(names, [])) AS found,
            list_sort(list_filter(expected, lambda name: NOT list_contains(found, name))) AS missing,
            list_sort(list_filter(found, lambda name: NOT list_contains(expected, name))) AS unexpected,
            len(missing) + len(unexpected) = 0 AS accepted
        FROM (SELECT DISTINCT file_name FROM mixed_csv_lines) LEFT JOIN headers USING (file_name)
    ),
    offered AS (
        SELECT file_name, count(*) AS n, count(DISTINCT fields[list_position(names, 'fullvisitorid')]) AS visitors
        FROM data_lines GROUP BY file_name
    )
    SELECT file_name, accepted,
        coalesce(array_to_string(missing, ','), '') AS missing_columns,
        coalesce(array_to_string(unexpected, ','), '') AS unexpected_columns,
        coalesce(n, 0) AS rows_offered,
        if(accepted, coalesce(n, 0), 0) AS rows_loaded,
        if(accepted, coalesce(visitors, 0), 0) AS visitors_loaded
    FROM verdicts LEFT JOIN offered USING (file_name)
"""

_WIDE_COLUMNS = (
    *EXPORT_COLUMNS_SQL.split(", "),
    "visitorid",
    "storefront",
    "consentstate",
)

SCHEMA_EVOLUTION_INGEST = f"""
    WITH {csv_lines_ctes("mixed_csv_lines")}
    SELECT file_name, {", ".join(f"fields[list_position(names, '{name}')] AS {name}" for name in _WIDE_COLUMNS)}
    FROM data_lines
"""

SILVER_REFINE = f"""
    WITH {SILVER_CTES}
    SELECT record_id, fullvisitorid, visitid, visitnumber, browser, operatingsystem, devicecategory,
        visits, hits, pageviews, bounces, transactions, transactionrevenue, visitstarttime_ts,
        {", ".join(f"is_valid_{name}" for name in RULE_NAMES)}, row_quality
    FROM silver
"""

SILVER_REFINE_STRICT = f"""
    WITH {SILVER_CTES}
    SELECT record_id, silver.row_quality AS default_quality, CASE
        WHEN (is_valid_fullvisitorid AND is_valid_visitid AND is_valid_visitnumber AND is_valid_timestamp) IS NOT TRUE
            THEN 'FAIL'
        WHEN (is_valid_transactions AND is_valid_bounces) IS NOT TRUE THEN 'WARN'
        ELSE 'CLEAN' END AS row_quality
    FROM silver
"""

SILVER_REFINE_LENIENT = f"""
    SELECT record_id, visitstarttime_ts, visits, hits, pageviews, bounces, transactions, transactionrevenue, row_quality
    FROM ({silver_sql("raw_sessions", lenient=True)})
"""

CUSTOM_RULE_VALIDATION = f"""
    WITH {SILVER_CTES}
    SELECT record_id,
        date <= received_at::DATE AS is_valid_arrival,
        hits >= pageviews AS is_valid_hits,
        devicecategory IN ('desktop', 'mobile', 'tablet') AS is_valid_category,
        CASE
            WHEN silver.row_quality = 'FAIL' OR NOT is_valid_arrival THEN 'FAIL'
            WHEN silver.row_quality = 'WARN' OR NOT is_valid_hits OR NOT is_valid_category THEN 'WARN'
            ELSE 'CLEAN' END AS row_quality
    FROM silver
"""

SESSION_QUARANTINE = f"""
    WITH {SILVER_CTES}
    SELECT record_id, fullvisitorid, visitid, visitnumber, visitstarttime, device, totals, row_quality,
        concat_ws(',', {", ".join(f"if(NOT is_valid_{name}, '{name}', NULL)" for name in RULE_NAMES)})
            AS broken_rules,
        concat_ws(',', {", ".join(f"if(is_valid_{name} IS NULL, '{name}', NULL)" for name in RULE_NAMES)})
            AS unknown_rules
    FROM silver WHERE row_quality <> 'CLEAN'
"""

LOAD_QUALITY_GATE = f"""
    WITH {SILVER_CTES}
    SELECT received_at::DATE AS load_date, count(*) AS row_count,
        count(*) FILTER (row_quality = 'CLEAN') AS clean_rows,
        count(*) FILTER (row_quality = 'WARN') AS warn_rows,
        count(*) FILTER (row_quality = 'FAIL') AS fail_rows,
        fail_rows / row_count AS fail_share, 5 * fail_rows > row_count AS held, if(held, 0, row_count) AS published_rows
    FROM silver GROUP BY load_date
"""

GOLD_PUBLISH = f"WITH {SILVER_CTES} {gold_totals_sql('silver')}"

DAILY_KPIS = (
    f"WITH {SILVER_CTES} SELECT date, {DAILY_MEASURES} FROM clean GROUP BY date"
)

VISITOR_SUMMARY = f"WITH {SILVER_CTES} SELECT * FROM summary"

DEVICE_PERFORMANCE = f"""
    WITH {SILVER_CTES}
    SELECT devicecategory AS device_category, browser, {PERFORMANCE_MEASURES} FROM clean GROUP BY 1, 2
"""

SESSION_FACTS = f"WITH {SILVER_CTES} SELECT {FACT_COLUMNS_SQL} FROM silver"

ORC_ARCHIVE = (
    f"WITH {SILVER_CTES} SELECT record_id, received_at, {FACT_COLUMNS_SQL} FROM silver"
)

CLEAN_CSV_EXPORT = rf"""
    WITH {SILVER_CTES}
    SELECT nullif(regexp_replace(COLUMNS(*), '[\r\n]', ' ', 'g'), '') FROM (SELECT {EXPORT_COLUMNS_SQL} FROM clean)
"""

FACTS_BY_DAY_WRITE = f"""
    WITH {SILVER_CTES}
    SELECT date AS visit_date, count(*) AS row_count, count(*) FILTER (row_quality = 'CLEAN') AS clean_rows,
        count(DISTINCT fullvisitorid) AS visitors, sum(transactionrevenue)::BIGINT AS revenue
    FROM silver GROUP BY date
"""

SINGLE_FILE_REPORT = f"SELECT *, 1 AS data_files FROM ({DEVICE_PERFORMANCE})"

SESSION_DEDUP = """
    SELECT *, count(*) OVER visit AS copies FROM raw_sessions
    WINDOW visit AS (PARTITION BY fullvisitorid, visitid, if(fullvisitorid IS NULL OR visitid IS NULL, record_id, NULL))
    QUALIFY row_number() OVER (visit ORDER BY received_at DESC, record_id DESC) = 1
"""

CORRECTIONS_MERGE = f"""
    WITH {LATEST_CHANGES_CTE}, stored AS ({SESSION_DEDUP}),
    merged AS (
        SELECT record_id, NULL::BIGINT AS change_id, {EXPORT_COLUMNS_SQL}
        FROM stored ANTI JOIN last_changes USING (fullvisitorid, visitid)
        UNION ALL
        SELECT record_id, change_id, {EXPORT_COLUMNS_SQL}
        FROM last_changes
        LEFT JOIN (SELECT record_id, fullvisitorid, visitid FROM stored) USING (fullvisitorid, visitid)
        WHERE change_type = 'upsert'
    )
    SELECT record_id, change_id, {EXPORT_COLUMNS_SQL}, row_quality FROM ({silver_sql("merged")})
"""

SESSION_VERSION_HISTORY = """
    WITH events AS (
        SELECT fullvisitorid, visitid, received_at AS valid_from, record_id, NULL AS change_id, totals, true AS opens
        FROM raw_sessions
        UNION
        SELECT fullvisitorid, visitid, changed_at, NULL, change_id, totals, change_type = 'upsert'
        FROM session_corrections WHERE change_type IN ('upsert', 'delete')
    )
    SELECT fullvisitorid, visitid, count(*) FILTER (opens) OVER visit AS version, record_id, change_id, totals,
        valid_from, lead(valid_from) OVER visit AS valid_to, valid_to IS NULL AS is_current
    FROM events WHERE fullvisitorid IS NOT NULL AND visitid IS NOT NULL
    WINDOW visit AS (PARTITION BY fullvisitorid, visitid ORDER BY valid_from, record_id NULLS LAST, change_id)
    QUALIFY opens
"""

KPI_RANGE_BACKFILL = f"""
    WITH {SILVER_CTES}
    SELECT date, {DAILY_MEASURES}, false AS backfilled FROM clean
    WHERE date NOT BETWEEN '2024-01-20' AND '2024-02-11' GROUP BY date
    UNION ALL
    SELECT date, {DAILY_MEASURES}, true FROM ({silver_sql("raw_sessions", lenient=True)})
    WHERE row_quality = 'CLEAN' AND date BETWEEN '2024-01-20' AND '2024-02-11' GROUP BY date
"""


def _lake_totals_sql(source: str) -> str:
    return f"""
        SELECT table_name, row_count, revenue FROM ({gold_totals_sql(source)})
        UNION ALL SELECT 'bronze', count(*), NULL FROM {source}
        UNION ALL SELECT 'silver', count(*), sum(transactionrevenue)::BIGINT FROM {source}
    """


VISITOR_ERASURE = f"""
    WITH {SILVER_CTES}, remaining AS (SELECT * FROM silver ANTI JOIN erasure_requests USING (fullvisitorid))
    SELECT table_name, earlier.row_count AS rows_before, later.row_count AS rows_after,
        earlier.revenue AS revenue_before, later.revenue AS revenue_after
    FROM ({_lake_totals_sql("silver")}) AS earlier JOIN ({_lake_totals_sql("remaining")}) AS later USING (table_name)
"""

QUARANTINE_RECOVERY = f"""
    WITH quarantine AS (SELECT * RENAME (row_quality AS former_quality) FROM ({SESSION_QUARANTINE}))
    SELECT record_id, former_quality, broken_rules, {FACT_COLUMNS_SQL} FROM ({silver_sql("quarantine", lenient=True)})
    WHERE row_quality = 'CLEAN'
"""

VISITS_AS_OF = f"""
    SELECT * FROM ({SESSION_VERSION_HISTORY})
    WHERE valid_from <= '2024-03-01' AND coalesce(valid_to > '2024-03-01', true)
"""

CORRECTIONS_TO_GOLD = f"""
    WITH visits AS (SELECT {EXPORT_COLUMNS_SQL} FROM ({CORRECTIONS_MERGE})), {silver_ctes("visits")} {STACKED_AGGREGATES}
"""

TIME_TRAVEL_PUBLISH = f"""
    WITH {SILVER_CTES}, earlier AS (SELECT * FROM silver WHERE received_at < '2024-03-01')
""" + " UNION ALL ".join(
    f"""
    SELECT {as_of}::BIGINT AS as_of,
        unnest(if(table_name = 'device_performance', [table_name, 'single_file_report'], [table_name])) AS output_name,
        {load_id}::BIGINT AS load_id, row_count, transactions, revenue
    FROM ({gold_totals_sql(source)})
    UNION ALL
    SELECT {as_of}, 'clean_csv_export', {load_id}, count(*), NULL, NULL FROM {source} WHERE row_quality = 'CLEAN'
    """ for as_of, load_id, source in [("25", 20, "earlier"), ("NULL", 30, "silver")]
)

SNAPSHOT_AS_OF = f"""
    WITH {SILVER_CTES}
    SELECT as_of::BIGINT AS as_of, load_id::BIGINT AS load_id, date, {DAILY_MEASURES}
    FROM (VALUES (10, 10, DATE '2024-01-01'), (25, 20, DATE '2024-03-01'), (99, 30, NULL))
        AS reads(as_of, load_id, till)
    JOIN clean ON till IS NULL OR received_at < till
    GROUP BY 1, 2, 3
"""

SNAPSHOT_DIFF = f"""
    WITH {SILVER_CTES},
    a AS (SELECT fullvisitorid, {VISITOR_MEASURES} FROM clean WHERE received_at < '2024-04-01' GROUP BY 1),
    b AS (SELECT * FROM summary ANTI JOIN erasure_requests USING (fullvisitorid))
    SELECT fullvisitorid,
        CASE WHEN a.totals_visits IS NULL THEN 'insert' WHEN b.totals_visits IS NULL THEN 'delete' ELSE 'update' END
            AS change_type,
        a.first_seen_date AS old_first_seen_date, b.first_seen_date AS new_first_seen_date,
        a.totals_visits AS old_visits, b.totals_visits AS new_visits,
        a.total_transactions AS old_transactions, b.total_transactions AS new_transactions,
        a.total_revenue AS old_revenue, b.total_revenue AS new_revenue
    FROM a FULL JOIN b USING (fullvisitorid)
    WHERE a.first_seen_date IS DISTINCT FROM b.first_seen_date OR a.totals_visits IS DISTINCT FROM b.totals_visits
        OR a.total_transactions IS DISTINCT FROM b.total_transactions
        OR a.total_revenue IS DISTINCT FROM b.total_revenue
"""

LOAD_NUMBER = """
    1 + (received_at >= '2024-04-01')::INTEGER + (received_at >= '2024-04-15')::INTEGER
      + (received_at >= '2024-05-01')::INTEGER
"""

INCREMENTAL_DAILY_KPIS = f"""
    WITH {SILVER_CTES} SELECT date, {DAILY_MEASURES}, max({LOAD_NUMBER}) AS last_load FROM clean GROUP BY date
"""
