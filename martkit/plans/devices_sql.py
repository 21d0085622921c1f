"""DuckDB SQL reference queries for the ``devices`` plans."""

EVENTS_AGGREGATED_STAGING = """
    SELECT user_id, device_id, count(*) AS event_counts,
           coalesce(string_agg(DISTINCT host, ',' ORDER BY host), '') AS host_array,
           '2023-01-01' AS ds
    FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id, device_id
"""

DEVICES_PER_USER = f"""
    SELECT user_id, max(event_counts) AS max_hits, count(device_id) AS device_count,
           coalesce(string_agg(device_id, ',' ORDER BY device_id), '') AS devices
    FROM ({EVENTS_AGGREGATED_STAGING}) GROUP BY user_id
"""

USERS_PER_DEVICE = """
    SELECT device_id, device_type, count(DISTINCT user_id) AS user_count,
           string_agg(DISTINCT user_id, ',' ORDER BY user_id) AS users
    FROM web_events JOIN devices USING (device_id) WHERE user_id IS NOT NULL
    GROUP BY device_id, device_type
"""

DEVICE_SHARING = f"""
    SELECT 'user' AS side, device_count AS links, count(*) AS entities
    FROM ({DEVICES_PER_USER}) GROUP BY links
    UNION ALL
    SELECT 'device', user_count, count(*) FROM ({USERS_PER_DEVICE}) GROUP BY user_count
"""
