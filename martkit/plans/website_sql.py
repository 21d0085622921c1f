"""DuckDB SQL reference queries for the ``website`` jobs."""

from martkit.plans.weblog_sql import ACTION_TYPE_EXPR, HITS_CTE

_EVENTS_CTE = f"""{HITS_CTE},
    kept AS (
        SELECT DISTINCT ON (ip, device_id, ts) * FROM dated ORDER BY user_id, host, url, referrer
    ),
    octets AS (
        SELECT DISTINCT ip, [try_cast(part AS UTINYINT)::BIGINT FOR part IN split(ip, '.')] AS o
        FROM kept
    ),
    countries AS (
        SELECT ip, last(country ORDER BY ip_from) AS country
        FROM octets JOIN ip_ranges
            ON ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] BETWEEN ip_from AND ip_to
        WHERE len(o) = 4 AND array_to_string(o, '.') = ip GROUP BY ip
    ),
    facts AS (SELECT *, {ACTION_TYPE_EXPR} AS action FROM kept LEFT JOIN countries USING (ip))"""

# DuckDB has no Murmur3 hash function, so this query omits logged_out_user_id.
WEBSITE_EVENTS_WITHOUT_VISITOR_ID = f"""
    WITH {_EVENTS_CTE}
    SELECT ip, device_id, ts AS event_timestamp, user_id, host AS dim_hostname,
           country AS dim_country, device_type AS dim_device, action AS dim_action_type,
           url AS prop_url, referrer AS prop_referrer, day::VARCHAR AS ds
    FROM facts LEFT JOIN known USING (device_id)
"""

WEBSITE_EVENTS_MART = f"""
    WITH {_EVENTS_CTE},
    periods AS (
        SELECT time_grain, date_trunc(time_grain, day)::DATE AS period_start, user_id,
               coalesce(host, 'N/A') AS h, coalesce(country, 'N/A') AS c, action AS a
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS time_grain FROM facts)
    )
    SELECT time_grain, period_start,
           CASE grouping(h, c, a) WHEN 0 THEN 'all_dims' WHEN 3 THEN 'hostname'
                WHEN 5 THEN 'country' WHEN 6 THEN 'action_type' ELSE 'overall' END
               AS aggregation_level,
           coalesce(h, 'Overall') AS dim_hostname, coalesce(c, 'Overall') AS dim_country,
           coalesce(a, 'Overall') AS dim_action_type, count(*) AS m_events,
           count(DISTINCT user_id) AS m_users
    FROM periods GROUP BY time_grain, period_start, GROUPING SETS ((h, c, a), (h), (c), (a), ())
"""
