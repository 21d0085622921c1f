"""DuckDB reference queries for the ``growth`` jobs."""

from martkit.plans.weblog_sql import ACTIVE_DAYS_CTE, date_series_sql


def _build_user_days_sql(condition: str) -> str:
    """Build a query for each user's states on every day since their first active date.

    Only hits that match ``condition`` count as activity.
    """
    return f"""
    WITH {ACTIVE_DAYS_CTE},
    so_far AS (
        SELECT *, {date_series_sql("day", "DATE '2023-01-31'")} AS snapshot_date
        FROM (SELECT DISTINCT user_id, day FROM user_hits WHERE {condition})
    ),
    gaps AS (
        SELECT user_id, snapshot_date, min(day) AS first_active_date, max(day) AS last_active_date,
               max(day) = snapshot_date AS is_active, count(*)::INT AS active_days,
               snapshot_date - max(day) FILTER (day < snapshot_date) AS gap
        FROM so_far GROUP BY user_id, snapshot_date
    )
    SELECT user_id, snapshot_date, first_active_date, last_active_date,
           CASE WHEN first_active_date = snapshot_date THEN 'New'
                WHEN is_active AND gap = 1 THEN 'Retained' WHEN is_active THEN 'Resurrected'
                WHEN gap = 1 THEN 'Churned' ELSE 'Stale' END AS daily_active_state,
           CASE WHEN first_active_date = snapshot_date THEN 'New'
                WHEN is_active AND gap > 7 THEN 'Resurrected' WHEN gap < 8 THEN 'Retained'
                WHEN gap = 8 THEN 'Churned' ELSE 'Stale' END AS weekly_active_state,
           active_days
    FROM gaps"""


GROWTH_ACCOUNTING_BACKFILL = _build_user_days_sql("true")

GROWTH_ACCOUNTING_DAILY = f"""
    WITH {ACTIVE_DAYS_CTE},
    lists AS (
        SELECT user_id, string_agg(day::VARCHAR, ',' ORDER BY day) AS dates_active
        FROM active GROUP BY user_id
    )
    SELECT * EXCLUDE (active_days) FROM ({GROWTH_ACCOUNTING_BACKFILL}) JOIN lists USING (user_id)
    WHERE snapshot_date = DATE '2023-01-31'
"""

USER_GROWTH_LOOKUP = f"""
    SELECT * EXCLUDE (active_days) FROM ({GROWTH_ACCOUNTING_BACKFILL})
    QUALIFY user_id = min(user_id) OVER ()
"""

GROWTH_STATE_COUNTS = f"""
    SELECT snapshot_date, count(*) FILTER (daily_active_state = 'New') AS new_users,
           count(*) FILTER (daily_active_state = 'Retained') AS retained_users,
           count(*) FILTER (daily_active_state = 'Resurrected') AS resurrected_users,
           count(*) FILTER (daily_active_state = 'Churned') AS churned_users,
           count(*) FILTER (daily_active_state = 'Stale') AS stale_users,
           new_users + resurrected_users - churned_users AS net_growth
    FROM ({GROWTH_ACCOUNTING_BACKFILL}) GROUP BY snapshot_date
"""

LATE_EVENTS_RESTATEMENT = f"""
    SELECT user_id, snapshot_date, on_time.daily_active_state AS old_state,
           complete.daily_active_state AS new_state
    FROM ({GROWTH_ACCOUNTING_BACKFILL}) complete
    LEFT JOIN ({_build_user_days_sql("load_date <= day")}) on_time USING (user_id, snapshot_date)
    WHERE old_state IS DISTINCT FROM new_state
"""
