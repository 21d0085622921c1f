"""DuckDB reference queries for the ``retention`` plans that produce exact results."""

from martkit.plans.growth_sql import GROWTH_ACCOUNTING_BACKFILL
from martkit.plans.weblog_sql import HITS_CTE, date_series_sql

_COHORT_AGE = "(snapshot_date - first_active_date)::INT AS days_since_first_active"


def _build_retention_sql(group_exprs: str) -> str:
    active_count_expr = (
        "count(*) FILTER (daily_active_state IN ('New', 'Retained', 'Resurrected'))"
    )
    return f"""
    SELECT {group_exprs}, {active_count_expr} AS active_count, count(*) AS num_rows,
           {active_count_expr} / count(*) AS active_perc
    FROM ({GROWTH_ACCOUNTING_BACKFILL}) GROUP BY ALL"""


COHORT_RETENTION = _build_retention_sql("first_active_date, snapshot_date")

RETENTION_CURVE = _build_retention_sql(_COHORT_AGE)

RETENTION_BY_WEEKDAY = _build_retention_sql(
    f"dayofweek(first_active_date)::INT AS dow_activation, {_COHORT_AGE}"
)

RETENTION_DECAY_FIT = f"""
    SELECT dow_activation, count(*)::INT AS num_points,
           regr_intercept(ln(active_perc), ln(days_since_first_active)) AS intercept,
           regr_slope(ln(active_perc), ln(days_since_first_active)) AS slope,
           exp(intercept + slope * ln(90)) AS projected_day_90
    FROM ({RETENTION_BY_WEEKDAY}) WHERE days_since_first_active >= 1 AND active_perc > 0
    GROUP BY dow_activation HAVING num_points >= 2
"""

ENGAGEMENT_KPIS = f"""
    WITH {HITS_CTE},
    visits AS (
        SELECT user_id, day, day = min(day) OVER (PARTITION BY user_id) AS is_first
        FROM dated WHERE user_id IS NOT NULL GROUP BY user_id, day
    ),
    calendar AS (SELECT {date_series_sql("min(day)", "max(day)")} AS event_date FROM visits)
    SELECT event_date, count(*) FILTER (day = event_date) AS dau,
           count(DISTINCT user_id) FILTER (day > event_date - 7) AS wau,
           count(DISTINCT user_id) AS mau_28d,
           count(*) FILTER (day = event_date AND is_first) AS new_dau,
           count(*) FILTER (day > event_date - 7) / nullif(wau, 0) AS l7,
           dau / nullif(wau, 0) AS weekly_stickiness, dau / nullif(mau_28d, 0) AS monthly_stickiness
    FROM calendar LEFT JOIN visits ON day BETWEEN event_date - 27 AND event_date
    GROUP BY event_date
"""
