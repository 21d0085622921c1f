"""DuckDB reference queries for ``web_events``, each computed as a single batch over all rows."""

from martkit.plans.growth_sql import GROWTH_ACCOUNTING_BACKFILL
from martkit.plans.weblog_sql import HITS_CTE

WEB_EVENTS_DEDUP_STREAM = f"""
    WITH {HITS_CTE}
    SELECT DISTINCT user_id, device_id, referrer, host, url, ip, ts AS event_time FROM dated
"""

HOST_ACTIVITY_STREAM = f"""
    WITH {HITS_CTE}
    SELECT host, day AS event_date, count(*) AS hits, count(DISTINCT user_id) AS unique_visitors
    FROM dated WHERE user_id IS NOT NULL AND host IS NOT NULL GROUP BY host, day
"""

USER_GROWTH_STREAM = f"""
    SELECT user_id, first_active_date, last_active_date, active_days, daily_active_state
    FROM ({GROWTH_ACCOUNTING_BACKFILL}) WHERE snapshot_date = DATE '2023-01-31'
"""
