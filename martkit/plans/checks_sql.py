"""DuckDB SQL reference queries for the ``checks`` plans."""

from martkit.plans.weblog_sql import ACTION_TYPE_EXPR, HITS_CTE, date_series_sql

_CALENDAR_CTE = (
    f"calendar AS (SELECT {date_series_sql('min(day)', 'max(day)')} AS day FROM dated)"
)

_INVALID_IP_CONDITION = """
    len(split(ip, '.')) != 4 OR ip != array_to_string(
        [coalesce(try_cast(part AS UTINYINT), 0) FOR part IN split(ip, '.')], '.')"""
_INVALID_EVENT_NAME_CONDITION = """
    event_name NOT IN
        ('page_view', 'visited_signup', 'signup', 'watch_video', 'add_to_cart', 'purchase')"""

_COLUMN_RULES = [
    ("not_null", "web_events", "host", "host IS NULL"),
    ("not_null", "web_events", "url", "url IS NULL"),
    ("not_null", "web_events", "event_time", "event_time IS NULL"),
    ("not_null", "web_events", "load_date", "load_date IS NULL"),
    ("not_null", "app_events", "user_id", "user_id IS NULL"),
    ("not_null", "app_events", "event_name", "event_name IS NULL"),
    ("not_null", "app_events", "event_ts", "event_ts IS NULL"),
    ("format", "web_events", "ip", _INVALID_IP_CONDITION),
    ("format", "web_events", "event_time", "event_time IS NOT NULL AND ts IS NULL"),
    ("enum", "app_events", "event_name", _INVALID_EVENT_NAME_CONDITION),
]

CHECK_EVENT_COLUMNS = f"WITH {HITS_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{check}' AS check_name, '{table}.{column}' AS subject,
           count(*) FILTER ({violation_condition}) AS observed, count(*) AS row_count, observed = 0 AS passed
    FROM {"hits" if table == "web_events" else table}"""
    for check, table, column, violation_condition in _COLUMN_RULES
)

_PRIMARY_KEYS = {
    "web_events": "ip, device_id, event_time",
    "devices": "device_id",
    "player_seasons": "player_name, season",
    "actor_films": "actorid, filmid",
    "teams": "team_id",
    "games": "game_id",
    "game_details": "game_id, team_id, player_id",
    "arena_matches": "match_id",
    "match_details": "match_id, player_gamertag",
}

CHECK_PRIMARY_KEYS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           count(*) FILTER (copy IS NULL) AS null_key_rows,
           count(*) FILTER (copy = 2) AS duplicate_keys, count(*) FILTER (copy > 1) AS surplus_rows,
           null_key_rows + duplicate_keys = 0 AS passed
    FROM (
        SELECT if({key.replace(",", " IS NULL OR")} IS NULL, NULL,
                  row_number() OVER (PARTITION BY {key})) AS copy
        FROM {table}
    )""" for table, key in _PRIMARY_KEYS.items())

CHECK_MART_ROLLUP = f"""
    WITH {HITS_CTE},
    mart AS (
        SELECT day, ['host_url', 'host', 'url', 'overall'][grouping(host, url) + 1] AS level,
               count(*) AS hits, count(DISTINCT user_id) AS users
        FROM dated GROUP BY day, CUBE (host, url)
    ),
    figures AS (UNPIVOT mart ON hits, users INTO NAME measure VALUE figure)
    SELECT day AS event_date, fine.level AS aggregation_level, measure,
           whole.figure AS overall_value, max(fine.figure) AS largest_value,
           sum(fine.figure)::BIGINT AS summed_value, overall_value >= largest_value AS passed
    FROM figures fine JOIN figures whole USING (day, measure)
    WHERE fine.level != 'overall' AND whole.level = 'overall'
    GROUP BY day, fine.level, measure, whole.figure
"""

CHECK_SEASONALITY = f"""
    WITH {HITS_CTE}, {_CALENDAR_CTE},
    daily AS (SELECT day, count(ts) AS hits FROM calendar LEFT JOIN dated USING (day) GROUP BY day)
    SELECT day AS event_date, hits, lag(hits, 7) OVER (ORDER BY day) AS prior_hits,
           hits / nullif(prior_hits, 0) AS ratio, 2 * abs(hits - prior_hits) <= prior_hits AS passed
    FROM daily
"""

CHECK_MIN_VOLUME = f"""
    WITH {HITS_CTE}, {_CALENDAR_CTE},
    expected AS (
        SELECT day, unnest(['hit-landing-page', 'sign-up', 'watch-video', 'other', 'overall'])
                        AS subject
        FROM calendar
    ),
    actions AS (SELECT day, ts, unnest([{ACTION_TYPE_EXPR}, 'overall']) AS subject FROM dated)
    SELECT day AS event_date, subject, count(ts) AS observed, observed > 100 AS passed
    FROM expected LEFT JOIN actions USING (day, subject) GROUP BY day, subject
"""

CHECK_EXPECTED_SHARE = f"""
    WITH {HITS_CTE},
    tested AS (
        SELECT day, unnest(['host', 'device']) AS subject,
               unnest([host = 'www.fernwick.example', device_type IS NOT NULL]) AS fits
        FROM dated LEFT JOIN known USING (device_id)
    )
    SELECT day AS event_date, subject, count(*) AS hits, count(*) FILTER (fits) AS matching,
           matching / count(*) AS observed, 2 * matching > count(*) AS passed
    FROM tested GROUP BY day, subject
"""
