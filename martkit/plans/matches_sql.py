"""DuckDB reference queries for ``matches``."""

# Row and match counts per partition. File and byte counts depend on the writer and are omitted.
BUCKETED_PARTITION_COUNTS = """
    SELECT 'matches_bucketed' AS table_name, completion_date::DATE AS completion_day,
           count(*) AS row_count, count(DISTINCT match_id) AS match_count
    FROM arena_matches GROUP BY completion_day
    UNION ALL
    SELECT 'match_details_bucketed', NULL, count(*), count(DISTINCT match_id) FROM match_details
"""

MATCHES_BUCKETED_JOIN = """
    SELECT * FROM match_details JOIN arena_matches USING (match_id)
    WHERE completion_date::DATE = DATE '2016-01-01'
"""

MATCH_TOP_PLAYERS = """
    WITH totals AS (
        SELECT playlist_id, player_gamertag, count(DISTINCT match_id) AS match_count,
               sum(coalesce(player_total_kills, 0))::BIGINT AS kills,
               sum(coalesce(player_total_deaths, 0))::BIGINT AS deaths
        FROM (SELECT DISTINCT * FROM match_details) JOIN arena_matches USING (match_id)
        WHERE player_gamertag IS NOT NULL GROUP BY playlist_id, player_gamertag
    )
    SELECT playlist_id,
           (row_number() OVER (PARTITION BY playlist_id ORDER BY kills DESC, player_gamertag))::INT
               AS place,
           player_gamertag, match_count, kills, deaths,
           kills / if(deaths = 0, 1, deaths) AS kill_ratio
    FROM totals QUALIFY place <= 10
"""
