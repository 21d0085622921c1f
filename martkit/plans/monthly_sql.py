"""DuckDB reference queries for ``monthly``."""

from martkit.plans.weblog_sql import ACTIVE_DAYS_CTE, date_series_sql


def _build_daily_counts_sql(key: str) -> str:
    """Build CTEs that count hits and users per key for every day of the key's active months."""
    return f"""{ACTIVE_DAYS_CTE},
    keyed AS (SELECT {key} AS key, user_id, day FROM user_hits WHERE key IS NOT NULL),
    months AS (SELECT DISTINCT key, date_trunc('month', day)::DATE AS month_start FROM keyed),
    slots AS (SELECT *, {date_series_sql("month_start", "last_day(month_start)")} AS day FROM months),
    counts AS (
        SELECT key, month_start, day, count(user_id) AS hits, count(DISTINCT user_id) AS users
        FROM slots LEFT JOIN keyed USING (key, day) GROUP BY ALL
    )"""


ARRAY_METRICS_UPSERT = f"""
    WITH {_build_daily_counts_sql("user_id")}
    SELECT key AS user_id, month_start, 'site_hits' AS metric_name,
           string_agg(hits::VARCHAR, ',' ORDER BY day) AS metric_array
    FROM counts GROUP BY ALL
"""

HOST_ACTIVITY_REDUCED_UPSERT = f"""
    WITH {_build_daily_counts_sql("host")}
    SELECT month_start, key AS host, string_agg(hits::VARCHAR, ',' ORDER BY day) AS hit_array,
           string_agg(users::VARCHAR, ',' ORDER BY day) AS unique_visitors
    FROM counts GROUP BY ALL
"""

DAILY_TOTALS_FROM_ARRAYS = f"""
    WITH {_build_daily_counts_sql("'site_hits'")}
    SELECT key AS metric_name, day AS event_date, hits AS metric_sum FROM counts
"""

CHECK_METRIC_ARRAYS = f"""
    SELECT month_start, count(*) AS row_count, min(len(split(metric_array, ',')))::INT AS shortest,
           max(len(split(metric_array, ',')))::INT AS longest, shortest = longest AS passed
    FROM ({ARRAY_METRICS_UPSERT}) GROUP BY month_start
"""
