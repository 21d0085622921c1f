"""DuckDB reference queries for ``league``."""

from martkit.plans.games_sql import BOX_SCORE_TIEBREAK_ORDER

BOX_SCORES_KEYED_PUBLISH = """
    WITH lines AS (
        SELECT game_id, game_date_est,
               count(*) OVER (PARTITION BY game_date_est, team_id, player_id) AS same_fact,
               count(*) OVER (PARTITION BY game_id, player_id) AS same_edge
        FROM (SELECT DISTINCT * FROM game_details) LEFT JOIN games USING (game_id)
    )
    SELECT game_id,
           CASE WHEN max(game_date_est) IS NULL THEN 'null_key'
                WHEN max(same_fact) > 1 THEN 'duplicate_fact_key'
                WHEN max(same_edge) > 1 THEN 'duplicate_edge_key' ELSE 'published' END AS outcome,
           count(*) AS delivered_lines, if(outcome = 'published', count(*), 0) AS fact_rows,
           fact_rows AS edge_rows, delivered_lines - fact_rows AS refused_lines
    FROM lines GROUP BY game_id
"""

LEAGUE_WAREHOUSE_REPORT = f"""
    WITH lines AS (
        SELECT DISTINCT ON (game_id, player_id) * FROM game_details ORDER BY pts DESC, {BOX_SCORE_TIEBREAK_ORDER}
    ),
    facts AS (
        SELECT DISTINCT ON (game_id, team_id, player_id) *
        FROM game_details SEMI JOIN games USING (game_id) ORDER BY pts DESC, {BOX_SCORE_TIEBREAK_ORDER}
    ),
    named AS (
        SELECT player_id, max(player_name) AS player_name, max(pts) AS best_game_pts
        FROM lines GROUP BY player_id
    ),
    teammates AS (
        SELECT DISTINCT ON (a.player_id) a.player_id, b.player_id AS top_teammate_id
        FROM lines a JOIN lines b USING (game_id, team_abbreviation)
        WHERE a.player_id != b.player_id
        GROUP BY a.player_id, b.player_id ORDER BY count(*) DESC, b.player_id
    ),
    absences AS (
        SELECT player_id, count(*) FILTER (contains(comment_text, 'NWT')) / count(*) AS bailed_pct
        FROM facts GROUP BY player_id
    ),
    careers AS (
        SELECT player_name, first(pts ORDER BY season) AS first_pts,
               last(pts ORDER BY season) AS last_pts,
               CASE WHEN last_pts > 20 THEN 'star' WHEN last_pts > 15 THEN 'good'
                    WHEN last_pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class
        FROM player_seasons WHERE season BETWEEN 1996 AND 2022 GROUP BY player_name
    )
    SELECT player_id, player_name, best_game_pts, top_teammate_id, bailed_pct,
           last_pts / if(first_pts = 0, 1, first_pts) AS performance_coefficient, scoring_class
    FROM named LEFT JOIN teammates USING (player_id) LEFT JOIN absences USING (player_id)
        LEFT JOIN careers USING (player_name)
"""
