"""DuckDB reference queries for the ``identity`` jobs."""

from martkit.plans.weblog_sql import HITS_CTE

_OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

GUEST_IDENTITY_STITCHING = f"""
    WITH {HITS_CTE},
    guests AS (SELECT DISTINCT ip, device_id, ts FROM dated WHERE user_id IS NULL),
    candidates AS (
        SELECT * FROM dated
        WHERE user_id IS NOT NULL AND regexp_full_match(ip, '{_OCTET_PATTERN}([.]{_OCTET_PATTERN}){{3}}')
    ),
    pairs AS (
        SELECT g.*, user_id, epoch_us(c.ts) - epoch_us(g.ts) AS gap
        FROM guests g LEFT JOIN candidates c USING (ip, device_id)
    )
    SELECT ip, device_id, ts AS event_timestamp,
           first(user_id ORDER BY abs(gap), gap, user_id) AS matched_user_id,
           first(gap ORDER BY abs(gap), gap) AS gap_micros,
           count(DISTINCT user_id) AS candidate_users
    FROM pairs GROUP BY ip, device_id, ts
"""
