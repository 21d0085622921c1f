"""DuckDB reference queries for the ``ingest`` jobs."""

from martkit.plans.weblog_sql import HITS_CTE

EVENTS_CSV_INGEST = f"""
    WITH {HITS_CTE}
    SELECT url, referrer, browser_type AS browser_family, os_type AS os_family,
           device_type AS device_family, host, ts AS event_time, day AS event_date,
           year(day)::INT AS event_year
    FROM hits LEFT JOIN known USING (device_id)
"""

EVENTS_TYPED_VALIDATION = f"""
    WITH {HITS_CTE}
    SELECT load_date,
           CASE WHEN host IS NULL THEN 'missing_host' WHEN url IS NULL THEN 'missing_url'
                WHEN event_time IS NULL THEN 'missing_event_time'
                WHEN ts IS NULL THEN 'bad_event_time' ELSE 'accepted' END AS outcome,
           count(*) AS row_count
    FROM hits GROUP BY ALL
"""

AUDITED_DAILY_PUBLISH = f"""
    WITH {HITS_CTE}
    SELECT load_date, count(*) AS delivered_rows,
           count(*) FILTER (host IS NULL OR url IS NULL OR ts IS NULL) AS bad_rows,
           bad_rows * 50 <= delivered_rows AS passed,
           if(passed, delivered_rows - bad_rows, 0) AS published_rows,
           if(passed, bad_rows, delivered_rows) AS held_rows
    FROM hits GROUP BY load_date
"""

VISITOR_PSEUDONYMS = """
    SELECT md5(ip) AS visitor_id, count(*) AS hits, count(DISTINCT user_id) AS users
    FROM web_events GROUP BY ip
"""

# DuckDB's upper() maps characters one to one, so expand the sharp s explicitly to match Python.
EVENTS_DEVICE_ENRICHMENT = """
    SELECT user_id, device_id, upper(replace(browser_type, 'ß', 'ss')) AS browser_type, os_type,
           device_type, coalesce(referrer, 'unknow') AS referrer, host, url, event_time
    FROM web_events JOIN (SELECT DISTINCT * FROM devices) USING (device_id)
    WHERE user_id IS NOT NULL
"""

DEVICE_TRAFFIC_MIX = f"""
    SELECT os_type, device_type, count(DISTINCT device_id) AS devices, count(*) AS hits
    FROM ({EVENTS_DEVICE_ENRICHMENT}) GROUP BY os_type, device_type
"""
