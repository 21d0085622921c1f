"""DuckDB reference queries for the ``layout`` results that do not depend on the file writer."""

from martkit.plans.weblog_sql import HITS_CTE

LAYOUT_CONTENTS = f"""
    WITH {HITS_CTE}
    SELECT unnest(['sorted', 'unsorted']) AS layout, count(*) AS row_count,
           count(DISTINCT (day, browser_type, host)) AS combinations
    FROM hits LEFT JOIN known USING (device_id)
"""

EVENTS_GLOBAL_SORT = f"""
    WITH {HITS_CTE},
    numbered AS (
        SELECT day, host, row_number() OVER (ORDER BY day NULLS FIRST, host NULLS FIRST) AS number
        FROM hits
    )
    SELECT day AS event_date, host, count(*) AS hits, min(number) AS first_position,
           max(number) AS last_position
    FROM numbered GROUP BY day, host
"""

EXACT_CARDINALITIES = """
    SELECT column_name, count(*) - count(value) AS null_count, count(DISTINCT value) AS exact
    FROM (SELECT COLUMNS(*)::VARCHAR FROM web_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
"""
