"""DuckDB reference queries for ``activity``."""

from martkit.plans.weblog_sql import ACTIVE_DAYS_CTE

_SNAPSHOT_DATE = "DATE '2023-01-31'"
_DATE_LIST_DESC = "string_agg(day::VARCHAR, ',' ORDER BY day DESC)"

_BROWSER_DAYS_CTE = f"""{ACTIVE_DAYS_CTE},
    browsed AS (
        SELECT DISTINCT user_id, coalesce(browser_type, 'Not Provided') AS browser_type, day
        FROM user_hits LEFT JOIN known USING (device_id)
    )"""


def _bits(high_bit: int, window_days: int) -> str:
    return f"sum(if({_SNAPSHOT_DATE} - day < {window_days}, 2 ** ({high_bit} - ({_SNAPSHOT_DATE} - day)), 0))::BIGINT"


USERS_CUMULATED_DAILY = f"""
    WITH {ACTIVE_DAYS_CTE}
    SELECT user_id, {_DATE_LIST_DESC} AS dates_active, {_SNAPSHOT_DATE} AS snapshot_date
    FROM active GROUP BY user_id
"""

USER_DEVICES_CUMULATED_DAILY = f"""
    WITH {_BROWSER_DAYS_CTE}
    SELECT user_id, browser_type, {_DATE_LIST_DESC} AS device_activity_datelist,
           {_SNAPSHOT_DATE} AS snapshot_date
    FROM browsed GROUP BY user_id, browser_type
"""

HOSTS_CUMULATED_DAILY = f"""
    WITH {ACTIVE_DAYS_CTE}
    SELECT host, {_DATE_LIST_DESC} AS host_activity_datelist, {_SNAPSHOT_DATE} AS snapshot_date
    FROM (SELECT DISTINCT host, day FROM user_hits WHERE host IS NOT NULL) GROUP BY host
"""

USER_DEVICES_DATELIST_MAP = f"""
    SELECT user_id, count(*)::INT AS browser_count,
           string_agg(browser_type || '=' || device_activity_datelist, ';' ORDER BY browser_type)
               AS activity_map,
           snapshot_date
    FROM ({USER_DEVICES_CUMULATED_DAILY}) GROUP BY user_id, snapshot_date
"""

USER_ACTIVITY_BITMAP = f"""
    WITH {ACTIVE_DAYS_CTE}
    SELECT user_id, {_bits(31, 31)} AS datelist_int, lpad(bin(datelist_int), 32, '0') AS bit_map,
           max(day) > {_SNAPSHOT_DATE} - 31 AS dim_is_monthly_active,
           max(day) > {_SNAPSHOT_DATE} - 7 AS dim_is_weekly_active, max(day) = {_SNAPSHOT_DATE} AS dim_is_daily_active,
           {_bits(27, 28)} AS datelist_int_28
    FROM active GROUP BY user_id
"""

DEVICE_DATELIST_INT = f"""
    WITH {_BROWSER_DAYS_CTE}
    SELECT user_id, browser_type, {_bits(31, 31)} AS datelist_int,
           (count(*) FILTER (day >= DATE '2023-01-01'))::INT AS active_days
    FROM browsed GROUP BY user_id, browser_type
"""

ACTIVITY_FREQUENCY = f"""
    WITH {ACTIVE_DAYS_CTE},
    users AS (
        SELECT (count(*) FILTER (day > {_SNAPSHOT_DATE} - 28))::INT AS active_days, max(day) AS latest
        FROM active GROUP BY user_id
    )
    SELECT active_days, count(*) AS users, count(*) FILTER (latest > {_SNAPSHOT_DATE} - 7) AS weekly_active
    FROM users GROUP BY active_days
"""
