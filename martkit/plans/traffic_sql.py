"""DuckDB reference queries for the ``traffic`` plans."""

from string import ascii_lowercase, ascii_uppercase

from martkit.plans.weblog_sql import HITS_CTE

_REFERRER_CHANNEL_CTE = f"""
    referred AS (
        SELECT *, translate(referrer, '{ascii_uppercase}', '{ascii_lowercase}') AS lowered,
               CASE WHEN lowered IS NULL THEN 'Direct'
                    WHEN contains(lowered, 'fernwick') THEN 'Onsite'
                    WHEN contains(lowered, '//chirp.example') THEN 'Chirp'
                    WHEN contains(lowered, 'worklink') THEN 'Worklink'
                    WHEN contains(lowered, 'pixfeed') THEN 'Pixfeed' ELSE 'Other' END AS channel
        FROM web_events
    )"""


def _build_traffic_sql(group_by_clause: str) -> str:
    return f"""
    WITH {_REFERRER_CHANNEL_CTE},
    seen AS (
        SELECT channel AS c, coalesce(browser_type, 'N/A') AS b, coalesce(os_type, 'N/A') AS o, url
        FROM referred JOIN (SELECT DISTINCT * FROM devices) USING (device_id)
    )
    SELECT if(grouping(c, b, o) = 7, 'overall',
              concat_ws('_', if(grouping(c) = 0, 'channel', NULL),
                        if(grouping(b) = 0, 'browser', NULL), if(grouping(o) = 0, 'os', NULL)))
               AS aggregation_level,
           coalesce(c, 'Overall') AS channel, coalesce(b, 'Overall') AS browser_type,
           coalesce(o, 'Overall') AS os_type, count(*) AS number_of_site_hits,
           count(*) FILTER (url = '/signup') AS number_of_signup_visits,
           count(*) FILTER (url = '/contact') AS number_of_contact_visits,
           count(*) FILTER (url = '/login') AS number_of_login_visits,
           number_of_signup_visits / number_of_site_hits AS conversion_rate
    FROM seen GROUP BY {group_by_clause}"""


WEB_EVENTS_DASHBOARD = _build_traffic_sql(
    "GROUPING SETS ((c, b, o), (b), (o), ()) HAVING count(*) > 0"
)

WEB_EVENTS_ROLLUP = _build_traffic_sql("ROLLUP (c, b, o) HAVING count(*) > 0")

WEB_EVENTS_CUBE = _build_traffic_sql("CUBE (c, b, o) HAVING count(*) > 100")

TRAFFIC_BREAKDOWN = f"""
    WITH {_REFERRER_CHANNEL_CTE}
    SELECT channel,
           if(contains(lowered, '://'), regexp_extract(lowered, '://([^/?#]*)', 1), NULL) AS origin,
           count(*) AS hits, count(*) / (SELECT count(*) FROM web_events) AS hit_share
    FROM referred GROUP BY channel, origin
"""

CONVERSION_RATES = f"""
    WITH {HITS_CTE}
    SELECT day AS event_date, count(*) AS hits, count(*) FILTER (url = '/signup') AS signups,
           count(*) FILTER (url = '/checkout') AS purchases,
           signups / count(*) AS signup_conversion_rate,
           purchases / nullif(signups, 0) AS purchase_conversion_rate
    FROM dated GROUP BY day
"""

SIGNUP_PURCHASE_FUNNEL = f"""
    WITH {HITS_CTE},
    landings AS (
        SELECT user_id AS id, min(ts) AS landed_at FROM dated
        WHERE url = '/' AND user_id IS NOT NULL GROUP BY user_id
    ),
    signups AS (
        SELECT *, (SELECT min(ts) FROM dated
                   WHERE user_id = id AND url = '/signup' AND ts > landed_at) AS signed_at
        FROM landings
    ),
    purchases AS (
        SELECT *, (SELECT min(ts) FROM dated
                   WHERE user_id = id AND url = '/checkout' AND ts > signed_at) AS bought_at
        FROM signups
    )
    SELECT landed_at::DATE AS landing_date, count(*) AS landed, count(signed_at) AS signed_up,
           count(bought_at) AS purchased, signed_up / landed AS signup_rate,
           purchased / nullif(signed_up, 0) AS purchase_rate
    FROM purchases GROUP BY landing_date
"""

CONVERSION_ATTRIBUTION = f"""
    WITH {HITS_CTE}, {_REFERRER_CHANNEL_CTE},
    conversions AS (
        SELECT user_id, if(url = '/signup', 'signup', 'purchase') AS goal, min(ts) AS converted
        FROM dated WHERE user_id IS NOT NULL AND url IN ('/signup', '/checkout') GROUP BY ALL
    ),
    touches AS (
        SELECT DISTINCT user_id, ts, channel
        FROM dated JOIN (SELECT DISTINCT referrer, channel FROM referred) USING (referrer)
        WHERE channel != 'Onsite'
    ),
    paths AS (
        SELECT goal, list(coalesce(channel, 'Direct') ORDER BY ts, channel) AS path
        FROM conversions c LEFT JOIN touches t ON c.user_id = t.user_id AND ts <= converted
        GROUP BY c.user_id, goal
    )
    SELECT goal, channel, count(*) FILTER (path[1] = channel) AS first_touch,
           count(*) FILTER (path[-1] = channel) AS last_touch,
           sum(len([step FOR step IN path IF step = channel]) / len(path)) AS even_credit
    FROM (SELECT *, unnest(list_distinct(path)) AS channel FROM paths) GROUP BY goal, channel
"""
