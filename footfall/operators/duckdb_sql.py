"""DuckDB SQL fragments that implement validation and the gold tables.

They share no logic with the Spark code, and the tests compare the two. Each feed is a view of the same name.
"""

DAILY_MEASURES = """
    count(DISTINCT visitid) AS total_sessions,
    count(DISTINCT fullvisitorid) AS total_users,
    sum(pageviews)::BIGINT AS total_pageviews,
    ((20000 * count(*) FILTER (bounces = 1) + count(visitid)) // nullif(2 * count(visitid), 0)) / 10000 AS bounce_rate,
    sum(transactions)::BIGINT AS transactions,
    sum(transactionrevenue)::BIGINT AS revenue
"""

PERFORMANCE_MEASURES = """
    count(visitid) AS total_sessions,
    count(DISTINCT fullvisitorid) AS total_users,
    sign(sum(pageviews)) * ((200 * abs(sum(pageviews)) + count(pageviews)) // nullif(2 * count(pageviews), 0)) / 100
        AS avg_pageviews,
    ((20000 * count(*) FILTER (bounces = 1) + count(visitid)) // nullif(2 * count(visitid), 0)) / 10000 AS bounce_rate,
    sum(transactions)::BIGINT AS transactions,
    sum(transactionrevenue)::BIGINT AS revenue
"""

VISITOR_MEASURES = """
    min(date) AS first_seen_date,
    count(visitid) AS totals_visits,
    sum(transactions)::BIGINT AS total_transactions,
    sum(transactionrevenue)::BIGINT AS total_revenue
"""

EXPORT_COLUMNS_SQL = "fullvisitorid, visitid, visitnumber, visitstarttime, device, totals, channelgrouping, geonetwork, trafficsource"

FACT_COLUMNS_SQL = """
    fullvisitorid, visitid, visitstarttime_ts, visitnumber, devicecategory, browser, operatingsystem,
    pageviews, bounces, transactions, transactionrevenue, row_quality
"""

RULE_NAMES = (
    "fullvisitorid",
    "visitid",
    "visitnumber",
    "timestamp",
    "transactions",
    "bounces",
)


def parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    """Return a SQL expression that parses ``expr`` as an integer: digits with an optional sign."""
    return rf"TRY_CAST(nullif(regexp_extract({expr}, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS {sql_type})"


def json_object_sql(expr: str) -> str:
    """Return a SQL expression that evaluates to ``expr`` if it is a valid JSON object, otherwise null."""
    return rf"(CASE WHEN json_valid({expr}) AND regexp_matches({expr}, '^\s*\{{') THEN {expr} END)"


def json_text_sql(expr: str, path: str) -> str:
    """Return a SQL expression that extracts the string at ``path`` from a possibly malformed JSON object."""
    return f"json_extract_string({json_object_sql(expr)}, '$.{path}')"


def silver_sql(source: str, lenient: bool = False) -> str:
    """Return a query for the rows of ``source`` with parsed fields, ``date``, validation flags and quality label."""

    def parse_counter_sql(key: str) -> str:
        if lenient:
            return f"{parse_integer_sql(json_text_sql('totals', key))} AS {key.lower()}"
        json_literal = f"json_extract({json_object_sql('totals')}, '$.{key}')::VARCHAR"
        return f"{parse_integer_sql(json_literal, 'INTEGER')} AS {key.lower()}"

    counters = ", ".join(
        map(
            parse_counter_sql,
            (
                "visits",
                "hits",
                "pageviews",
                "bounces",
                "transactions",
                "transactionRevenue",
            ),
        )
    )
    lenient_timestamp_cases = """
        WHEN regexp_full_match(visitstarttime, '[0-9]{10}')
            THEN make_timestamp(TRY_CAST(visitstarttime AS BIGINT) * 1000000)
        WHEN regexp_full_match(visitstarttime, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND visitstarttime >= '0001'
            THEN try_strptime(visitstarttime, '%Y-%m-%d')
    """
    return f"""
        SELECT *, CASE
            WHEN NOT (is_valid_fullvisitorid AND is_valid_visitid AND is_valid_visitnumber AND is_valid_timestamp)
                THEN 'FAIL'
            WHEN NOT (is_valid_transactions AND is_valid_bounces) THEN 'WARN'
            ELSE 'CLEAN' END AS row_quality
        FROM (
            SELECT *,
                visitstarttime_ts::DATE AS date,
                coalesce(length(fullvisitorid) >= 6, false) AS is_valid_fullvisitorid,
                {parse_integer_sql("visitid")} > 0 AS is_valid_visitid,
                {parse_integer_sql("visitnumber", "INTEGER")} >= 1 AS is_valid_visitnumber,
                visitstarttime_ts IS NOT NULL AS is_valid_timestamp,
                if(transactions > 0, transactionrevenue > 0, true) AS is_valid_transactions,
                if(bounces = 1, pageviews = 1, true) AS is_valid_bounces
            FROM (
                SELECT *,
                    {json_text_sql("device", "browser")} AS browser,
                    {json_text_sql("device", "operatingSystem")} AS operatingsystem,
                    {json_text_sql("device", "deviceCategory")} AS devicecategory,
                    {counters},
                    CASE
                        WHEN regexp_full_match(visitstarttime, '[0-9]{{8}}') AND visitstarttime >= '0001'
                            THEN try_strptime(visitstarttime, '%Y%m%d')
                        {lenient_timestamp_cases if lenient else ""}
                    END AS visitstarttime_ts
                FROM {source}
            )
        )
    """


def silver_ctes(source: str = "raw_sessions") -> str:
    """Return the ``silver``, ``clean`` and ``summary`` CTEs over ``source``."""
    return f"""
        silver AS MATERIALIZED ({silver_sql(source)}),
        clean AS (SELECT * FROM silver WHERE row_quality = 'CLEAN'),
        summary AS (SELECT fullvisitorid, {VISITOR_MEASURES} FROM clean GROUP BY fullvisitorid)
    """


def csv_lines_ctes(source: str) -> str:
    """Return the ``headers``, ``data_lines`` and ``bronze`` CTEs over a table of CSV lines."""
    columns = ", ".join(
        f"fields[{n}] AS {name}"
        for n, name in enumerate(EXPORT_COLUMNS_SQL.split(", "), start=1)
    )
    return rf"""
        split_lines AS MATERIALIZED (
            SELECT *,
                row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS place,
                regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS raw_fields,
                list_transform(raw_fields, lambda field: nullif(
                    if(field LIKE '"%', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), ''
                )) AS fields
            FROM {source}
            WHERE regexp_matches(line_text, '[^\x09-\x0D ]')
        ),
        headers AS (
            SELECT file_name, line_text AS header_text, list_transform(fields, lambda name: lower(name)) AS names
            FROM split_lines WHERE place = 1
        ),
        data_lines AS (SELECT * FROM split_lines JOIN headers USING (file_name) WHERE place > 1),
        bronze AS (SELECT file_name, {columns} FROM data_lines)
    """


def gold_totals_sql(source: str) -> str:
    """Return a query for the size and sales totals of each gold table built from the silver rows in ``source``."""
    sales_measures = "sum(transactions)::BIGINT AS transactions, sum(transactionrevenue)::BIGINT AS revenue"
    clean_source = f"{source} WHERE row_quality = 'CLEAN'"
    return f"""
        SELECT 'daily_kpis' AS table_name, count(DISTINCT date) AS row_count, 7 AS column_count, {sales_measures} FROM {clean_source}
        UNION ALL SELECT 'visitor_summary', count(DISTINCT fullvisitorid), 5, {sales_measures} FROM {clean_source}
        UNION ALL SELECT 'device_performance', count(DISTINCT [devicecategory, browser]), 8, {sales_measures} FROM {clean_source}
        UNION ALL SELECT 'session_facts', count(*), 12, {sales_measures} FROM {source}
    """


SILVER_CTES = silver_ctes()

# Union of the three aggregate tables built from ``clean``.
STACKED_AGGREGATES = f"""
    SELECT table_name, date, fullvisitorid, device_category, browser, total_sessions, total_users, total_pageviews,
        avg_pageviews, bounce_rate, transactions, revenue, first_seen_date, totals_visits, total_transactions,
        total_revenue
    FROM (
        SELECT 'daily_kpis' AS table_name, date, {DAILY_MEASURES} FROM clean GROUP BY date
        UNION ALL BY NAME SELECT 'visitor_summary' AS table_name, * FROM summary
        UNION ALL BY NAME
        SELECT 'device_performance' AS table_name, devicecategory AS device_category, browser, {PERFORMANCE_MEASURES}
        FROM clean GROUP BY devicecategory, browser
    )
"""

LATEST_CHANGES_CTE = """
    last_changes AS (
        SELECT * FROM session_corrections
        WHERE change_type IN ('upsert', 'delete') AND fullvisitorid IS NOT NULL AND visitid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY fullvisitorid, visitid ORDER BY changed_at DESC, change_id DESC) = 1
    )
"""
