"""DuckDB reference queries for ``journeys``, computed exactly by brute force over all hit pairs."""

from martkit.plans.weblog_sql import HITS_CTE

_FROM_KNOWN_DEVICE_HITS = """
    FROM dated SEMI JOIN devices USING (device_id) WHERE user_id IS NOT NULL AND url IS NOT NULL"""

_PAIRS_CTE = """
    pairs AS (
        SELECT a.user_id, a.day, a.url AS from_url, b.url AS to_url,
               epoch_us(b.ts) - epoch_us(a.ts) AS micros
        FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.day = b.day AND a.ts < b.ts
    )"""

_JOURNEYS_CTE = f"""{HITS_CTE},
    visits AS (
        SELECT user_id, day, ts, min(url) AS url {_FROM_KNOWN_DEVICE_HITS}
        GROUP BY user_id, device_id, day, ts
    ),
    {_PAIRS_CTE},
    shortest AS (
        SELECT from_url, to_url, min(micros) AS micros FROM pairs GROUP BY user_id, from_url, to_url
    )"""

PAGE_TRANSITIONS = f"""
    WITH {HITS_CTE},
    visits AS (
        SELECT DISTINCT user_id, day, ts, url
        FROM dated WHERE user_id IS NOT NULL AND url IS NOT NULL
    )
    SELECT user_id, day AS session_date, (row_number() OVER visit)::INT AS hop_number,
           url AS from_url, lead(url) OVER visit AS to_url,
           epoch_us(lead(ts) OVER visit) - epoch_us(ts) AS elapsed_micros
    FROM visits WINDOW visit AS (PARTITION BY user_id, day ORDER BY ts, url)
    QUALIFY to_url IS NOT NULL
"""

BOT_SESSIONS = f"""
    WITH {HITS_CTE},
    gaps AS (
        SELECT user_id, day,
               epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id, day ORDER BY ts)) AS gap
        FROM (SELECT DISTINCT user_id, day, ts FROM dated WHERE user_id IS NOT NULL)
    )
    SELECT user_id, day AS session_date, count(*) AS num_gaps,
           median(gap::DOUBLE) AS median_gap_micros, median_gap_micros < 1e6 AS is_bot
    FROM gaps WHERE gap IS NOT NULL GROUP BY user_id, day
"""

SESSION_PAGE_PAIRS = f"""
    WITH {HITS_CTE}, visits AS (SELECT DISTINCT user_id, day, ts, url {_FROM_KNOWN_DEVICE_HITS}), {_PAIRS_CTE}
    SELECT user_id, day AS session_date, from_url, to_url, count(*) AS num_pairs,
           min(micros) AS min_micros, max(micros) AS max_micros
    FROM pairs GROUP BY ALL
"""

JOURNEY_STATS = f"""
    WITH {_JOURNEYS_CTE}
    SELECT from_url, to_url, count(*) AS num_users, min(micros) AS min_micros,
           max(micros) AS max_micros, avg(micros) AS avg_micros
    FROM shortest GROUP BY from_url, to_url HAVING num_users > 100
"""

JOURNEY_DURATION_DECILES = f"""
    WITH {_JOURNEYS_CTE},
    ranked AS (
        SELECT *, (ntile(10) OVER (PARTITION BY from_url, to_url ORDER BY micros))::INT AS decile
        FROM shortest QUALIFY count(*) OVER (PARTITION BY from_url, to_url) > 100
    )
    SELECT from_url, to_url, decile, count(*) AS num_users, min(micros) AS min_micros,
           max(micros) AS max_micros
    FROM ranked GROUP BY ALL
"""

JOURNEY_BEFORE_AFTER = f"""
    WITH {_JOURNEYS_CTE},
    per_user AS (
        SELECT from_url, to_url, day < DATE '2023-01-01' AS early, min(micros) / 1e6 AS secs
        FROM pairs GROUP BY user_id, from_url, to_url, early
    ),
    periods AS (
        SELECT from_url, to_url, early, count(*) AS n, avg(secs) AS mean, var_samp(secs) AS var
        FROM per_user GROUP BY ALL HAVING n >= 30
    )
    SELECT from_url, to_url, b.n AS users_before, a.n AS users_after, b.mean AS mean_before,
           a.mean AS mean_after,
           a.mean - b.mean - 1.959964 * sqrt(a.var / a.n + b.var / b.n) AS ci_low,
           a.mean - b.mean + 1.959964 * sqrt(a.var / a.n + b.var / b.n) AS ci_high,
           ci_low > 0 OR ci_high < 0 AS significant
    FROM periods b JOIN periods a USING (from_url, to_url) WHERE b.early AND NOT a.early
"""
