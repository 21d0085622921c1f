"""DuckDB SQL reference queries for the ``enrolment`` plans."""

from martkit.plans.experiments_sql import bucket
from martkit.plans.weblog_sql import HITS_CTE

TARGETED_EXPERIMENT_ENROLMENT = f"""
    WITH {HITS_CTE},
    users AS (
        SELECT user_id, min(ts) FILTER (
            day >= DATE '2023-01-01' AND os_type IN ('Drovid', 'Pomos Touch')
        ) AS since
        FROM hits LEFT JOIN known USING (device_id) WHERE user_id IS NOT NULL GROUP BY user_id
    )
    SELECT user_id,
           CASE WHEN since IS NULL THEN 'ineligible'
                WHEN {bucket("enrol")} >= 8000 THEN 'not_allocated' ELSE 'enrolled' END AS status,
           CASE WHEN status = 'enrolled'
                THEN ['blue', 'red', 'green', 'orange'][{bucket("lesson_button")} // 2500 + 1]
           END AS variant,
           CASE WHEN status = 'enrolled' THEN since END AS enrolled_at
    FROM users
"""
