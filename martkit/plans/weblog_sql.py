"""DuckDB SQL CTEs for the shared views over the web event log."""

HITS_CTE = r"""
    hits AS (
        SELECT *, ts::DATE AS day
        FROM (
            SELECT *, CASE
                WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
                    AND event_time[1:4] > '0000' AND event_time[12:13] < '24'
                THEN try_cast(event_time AS TIMESTAMP) END AS ts
            FROM web_events
        )
    ),
    dated AS (SELECT * FROM hits WHERE ts IS NOT NULL),
    known AS (SELECT DISTINCT * FROM devices)"""

ACTIVE_DAYS_CTE = f"""{HITS_CTE},
    user_hits AS (SELECT * FROM dated WHERE user_id IS NOT NULL AND day <= DATE '2023-01-31'),
    active AS (SELECT DISTINCT user_id, day FROM user_hits)"""

ACTION_TYPE_EXPR = """
    CASE WHEN url = '/' THEN 'hit-landing-page' WHEN url = '/signup' THEN 'sign-up'
         WHEN starts_with(url, '/watch/') THEN 'watch-video' ELSE 'other' END"""


def date_series_sql(start: str, end: str) -> str:
    """Return a SQL expression yielding one row per date from ``start`` to ``end``, inclusive."""
    return f"unnest(generate_series({start}, {end}, INTERVAL 1 DAY))::DATE"
