"""DuckDB SQL reference queries for the ``experiments`` plans."""

from martkit.plans.tasks_sql import TASKS_APPLY_CHANGES


def bucket(salt: str) -> str:
    return f"('0x' || md5('{salt}:' || user_id)[1:8])::BIGINT % 10000"


_ASSIGNED_CTE = f"""
    assigned AS (
        SELECT DISTINCT user_id, {bucket("enrol")} < 8000 AS enrolled,
               CASE WHEN enrolled
                    THEN ['blue', 'red', 'green', 'orange'][{bucket("lesson_button")} // 2500 + 1]
               END AS variant
        FROM app_events WHERE user_id IS NOT NULL
    )"""

_USER_METRICS_CTE = f"""{_ASSIGNED_CTE},
    per_user AS (
        SELECT variant, count(*) FILTER (event_name = 'visited_signup') AS visited_signup,
               count(*) FILTER (event_name = 'signup') AS signup,
               count(*) FILTER (event_name = 'purchase') AS purchase,
               count(DISTINCT event_ts::DATE) AS active_days
        FROM (SELECT DISTINCT * FROM app_events) JOIN assigned USING (user_id)
        WHERE enrolled GROUP BY user_id, variant
    )"""

EXPERIMENT_ASSIGNMENT = f"""
    WITH {_ASSIGNED_CTE}
    SELECT *, coalesce(variant, 'green') AS button_color,
           CASE variant WHEN 'blue' THEN 'Ocean wave' WHEN 'red' THEN 'Red wedding'
                WHEN 'orange' THEN 'Florida sunshine' ELSE 'Forest green' END AS paragraph_text
    FROM assigned
"""

VARIANT_TASK_CONTENT = f"""
    WITH audiences AS (
        SELECT button_color, count(*) AS viewers FROM ({EXPERIMENT_ASSIGNMENT}) GROUP BY ALL
    )
    SELECT button_color, task_id, viewers
    FROM audiences JOIN ({TASKS_APPLY_CHANGES})
        ON (button_color IN ('red', 'orange')) = (task_id % 2 = 0)
"""

FEATURE_GATE_HOLDOUT = f"""
    SELECT user_id,
           CASE WHEN bool_or(os_type IN ('Drovid', 'Pomos Touch')) IS NOT TRUE THEN 'ineligible'
                WHEN {bucket("holdout")} < 500 THEN 'holdout'
                WHEN {bucket("gate")} < 5000 THEN 'rollout' ELSE 'waiting' END AS reason,
           reason = 'rollout' AS gate_open
    FROM web_events LEFT JOIN devices USING (device_id) WHERE user_id IS NOT NULL GROUP BY user_id
"""

VARIANT_PRIMARY_METRICS = f"""
    WITH {_USER_METRICS_CTE}
    SELECT variant, count(*) AS users,
           sum(active_days) / (SELECT max(event_ts)::DATE - min(event_ts)::DATE + 1 FROM app_events)
               AS mean_dau,
           sum(visited_signup)::BIGINT AS visited_signup,
           count(*) FILTER (visited_signup > 0) AS signup_visitors,
           sum(visited_signup) / count(*) AS visits_per_user
    FROM per_user GROUP BY variant
"""

EXPERIMENT_LIFT = f"""
    WITH {_USER_METRICS_CTE},
    summaries AS (
        SELECT variant, metric, count(*) AS n, avg(figure) AS mean, var_samp(figure) AS var
        FROM (UNPIVOT per_user ON * EXCLUDE (variant) INTO NAME metric VALUE figure) GROUP BY ALL
    )
    SELECT t.variant, t.metric, t.n AS users, coalesce(c.n, 0) AS control_users,
           t.mean AS variant_mean, c.mean AS control_mean, t.mean - c.mean AS lift,
           lift - 1.959964 * sqrt(t.var / t.n + c.var / c.n) AS ci_low,
           lift + 1.959964 * sqrt(t.var / t.n + c.var / c.n) AS ci_high,
           (ci_low > 0 OR ci_high < 0) IS TRUE AS significant
    FROM summaries t LEFT JOIN summaries c ON c.metric = t.metric AND c.variant = 'blue'
    WHERE t.variant != 'blue'
"""

GUARDRAIL_VERDICT = f"""
    SELECT variant,
           coalesce(string_agg(metric, ',' ORDER BY metric)
               FILTER (ci_high < 0 AND metric IN ('purchase', 'signup')), '') AS failed_guardrails,
           coalesce(string_agg(metric, ',' ORDER BY metric) FILTER (ci_low > 0), '')
               AS improved_metrics,
           failed_guardrails = '' AS launch
    FROM ({EXPERIMENT_LIFT}) WHERE metric != 'active_days' GROUP BY variant
"""

EXPOSURE_DIAGNOSTICS = f"""
    WITH {_ASSIGNED_CTE},
    labelled AS (
        SELECT user_id, (user_id, event_name, event_value, metadata, event_ts) AS event,
               CASE WHEN user_id IS NULL THEN 'no_user' WHEN enrolled THEN variant
                    ELSE 'not_enrolled' END AS label,
               event_ts::DATE AS event_date,
               (min(event_ts) OVER (PARTITION BY user_id))::DATE AS first_date
        FROM app_events LEFT JOIN assigned USING (user_id)
    ),
    daily AS (
        SELECT label AS variant, event_date, count(*) AS logged_rows,
               count(DISTINCT event) AS distinct_events, count(DISTINCT user_id) AS users,
               count(DISTINCT user_id) FILTER (first_date = event_date) AS new_users
        FROM labelled GROUP BY label, event_date
    )
    SELECT *, (sum(new_users) OVER (PARTITION BY variant ORDER BY event_date))::BIGINT
                  AS cumulative_users
    FROM daily
"""

EXPERIMENT_SAMPLE_RATIO = f"""
    WITH {_ASSIGNED_CTE},
    counts AS (
        SELECT variant, count(user_id) AS users
        FROM (SELECT unnest(['blue', 'red', 'green', 'orange']) AS variant)
        LEFT JOIN assigned USING (variant) GROUP BY variant
    )
    SELECT *, avg(users) OVER () AS expected_users,
           (users - expected_users) / nullif(sqrt(0.75 * expected_users), 0) AS z_score,
           abs(z_score) <= 3.290527 AS passed
    FROM counts
"""

EXPOSURE_ASSIGNMENT_AUDIT = f"""
    WITH shown AS (
        SELECT DISTINCT * FROM experiment_exposures
        WHERE experiment = 'lesson_button' AND variant IS NOT NULL
    ),
    users AS (
        SELECT user_id, CASE WHEN {bucket("enrol")} < 8000
            THEN ['blue', 'red', 'green', 'orange'][{bucket("lesson_button")} // 2500 + 1]
        END AS assigned_variant
        FROM (SELECT user_id FROM shown UNION SELECT user_id FROM app_events)
        WHERE user_id IS NOT NULL
    )
    SELECT user_id, assigned_variant, count(variant) AS exposures,
           count(variant) FILTER (variant IS DISTINCT FROM assigned_variant) AS wrong_exposures,
           first(variant ORDER BY exposed_at, exposure_id) AS first_variant,
           min(exposed_at) AS first_exposed_at,
           CASE WHEN assigned_variant IS NULL AND exposures = 0 THEN 'not_enrolled'
                WHEN assigned_variant IS NULL THEN 'leaked'
                WHEN exposures = 0 THEN 'unexposed'
                WHEN wrong_exposures = 0 THEN 'matched'
                WHEN wrong_exposures = exposures THEN 'mismatched' ELSE 'mixed' END AS status
    FROM users LEFT JOIN shown USING (user_id) GROUP BY user_id, assigned_variant
"""
