"""DuckDB reference query for ``readouts``."""

from martkit.plans.weblog_sql import date_series_sql

EXPERIMENT_STREAM_READOUT = f"""
    WITH entered AS (
        SELECT user_id, min(variant) AS variant, min(exposed_at) AS entered_at
        FROM experiment_exposures
        WHERE experiment = 'lesson_button' AND user_id IS NOT NULL
            AND variant IN ('blue', 'red', 'green', 'orange')
        GROUP BY user_id HAVING count(DISTINCT variant) = 1
    ),
    days AS (SELECT {date_series_sql("DATE '2023-01-01'", "DATE '2023-01-31'")} AS readout_date),
    cells AS (
        SELECT *, unnest(['visited_signup', 'signup', 'purchase']) AS metric
        FROM entered JOIN days ON entered_at::DATE <= readout_date
    ),
    counts AS (
        SELECT readout_date, variant, metric,
               count(*) FILTER (event_ts >= entered_at AND event_ts::DATE <= readout_date) AS value
        FROM cells LEFT JOIN (SELECT DISTINCT *, event_name AS metric FROM app_events)
            USING (user_id, metric)
        GROUP BY readout_date, variant, metric, user_id
    ),
    groups AS (
        SELECT readout_date, variant, metric, count(*) AS users, avg(value) AS mean,
               var_samp(value) / count(*) AS noise
        FROM counts GROUP BY ALL
    )
    SELECT readout_date, g.variant, metric, g.users, coalesce(c.users, 0) AS control_users,
           g.mean - c.mean AS lift, 1.959964 * sqrt(g.noise + c.noise) AS margin,
           metric != 'visited_signup' AND coalesce(lift < -margin, false) AS blocks_launch
    FROM groups g LEFT JOIN (FROM groups WHERE variant = 'blue') c USING (readout_date, metric)
    WHERE g.variant != 'blue'
"""
