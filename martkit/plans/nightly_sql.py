"""DuckDB reference queries for ``nightly``."""

from martkit.plans.weblog_sql import ACTIVE_DAYS_CTE, HITS_CTE

WEB_WAREHOUSE_NIGHTLY = f"""
    WITH {ACTIVE_DAYS_CTE},
    nights AS (SELECT unnest([DATE '2023-01-30', DATE '2023-01-31']) AS night),
    users AS (
        SELECT night, min(day) AS first_active_date, night - max(day) AS idle,
               count(DISTINCT coalesce(browser_type, 'Not Provided')) AS browsers,
               count(*) FILTER (day >= DATE '2023-01-01') AS hits
        FROM user_hits LEFT JOIN known USING (device_id) JOIN nights ON day <= night
        GROUP BY night, user_id
    )
    SELECT night AS snapshot_date, first_active_date, count(*) AS users,
           count(*) FILTER (idle < 1) AS dau, count(*) FILTER (idle < 7) AS wau,
           count(*) FILTER (idle < 28) AS mau_28d, count(*) FILTER (idle = 1) AS churned_users,
           count(*) FILTER (browsers > 1) AS multi_browser_users, sum(hits)::BIGINT AS month_hits
    FROM users GROUP BY night, first_active_date
"""

WAREHOUSE_DRIFT_AUDIT = f"""
    WITH {HITS_CTE},
    logged AS (
        SELECT *, load_date <= DATE '2023-01-15' OR load_date <= day AS loaded
        FROM dated WHERE day <= DATE '2023-01-31'
    ),
    entries AS (
        SELECT 'event_fact' AS table_name, day, bool_or(loaded) AS stored,
               min(user_id) IS DISTINCT FROM min(user_id) FILTER (loaded) AS differs
        FROM logged GROUP BY day, ip, device_id, ts
        UNION ALL
        SELECT unnest(['user_datelists', 'user_arrays']), day, bool_or(loaded),
               unnest([false, NOT bool_and(loaded)])
        FROM logged WHERE user_id IS NOT NULL GROUP BY day, user_id
    )
    SELECT table_name, day AS event_date, count(*) AS expected_entries,
           count(*) FILTER (stored) AS stored_entries,
           count(*) FILTER (NOT stored) AS missing_entries, 0::BIGINT AS surplus_entries,
           count(*) FILTER (stored AND differs) AS differing_entries,
           missing_entries + differing_entries = 0 AS passed
    FROM entries GROUP BY table_name, day
"""
