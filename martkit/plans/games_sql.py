"""DuckDB SQL reference queries for the ``games`` plans."""

_STAT_COLUMNS = "fgm fga fg3m fg3a ftm fta oreb dreb reb ast stl blk turnovers pf pts plus_minus".split()

BOX_SCORE_TIEBREAK_ORDER = f"""
    team_id, team_abbreviation, player_name, start_position, comment_text, min_played,
    {", ".join(_STAT_COLUMNS)}"""

GAME_DETAILS_DUPLICATE_KEYS = """
    SELECT game_id, team_id, player_id, count(*) AS copies, count(DISTINCT line) AS versions
    FROM game_details line GROUP BY game_id, team_id, player_id HAVING copies > 1
"""

GAME_DETAILS_DEDUP = f"""
    SELECT DISTINCT ON (game_id, team_id, player_id) *
    FROM game_details ORDER BY coalesce(pts, 0), {BOX_SCORE_TIEBREAK_ORDER}
"""

FCT_GAME_DETAILS_LOAD = f"""
    WITH lines AS (
        SELECT DISTINCT ON (game_id, team_id, player_id) *
        FROM game_details ORDER BY pts DESC, {BOX_SCORE_TIEBREAK_ORDER}
    )
    SELECT game_id AS dim_game_id, game_date_est AS dim_game_date, season AS dim_season,
           team_id AS dim_team_id, player_id AS dim_player_id, player_name AS dim_player_name,
           start_position AS dim_start_position, team_id = home_team_id AS dim_is_playing_at_home,
           (comment_text LIKE '%DNP%') IS TRUE AS dim_did_not_play,
           (comment_text LIKE '%DND%') IS TRUE AS dim_did_not_dress,
           (comment_text LIKE '%NWT%') IS TRUE AS dim_not_with_team,
           CASE WHEN regexp_full_match(min_played, '[0-9]+') THEN min_played::DOUBLE
                WHEN regexp_full_match(min_played, '[0-9]+:[0-9]+')
                THEN split_part(min_played, ':', 1)::DOUBLE
                     + split_part(min_played, ':', 2)::DOUBLE / 60 END AS m_minutes,
           {", ".join(f"{name} AS m_{name}" for name in _STAT_COLUMNS)}
    FROM lines JOIN games USING (game_id)
"""

PLAYER_ABSENCE_RATE = f"""
    SELECT dim_player_name, count(*) AS num_games,
           count(*) FILTER (dim_not_with_team) AS bailed_games,
           bailed_games / num_games AS bailed_pct
    FROM ({FCT_GAME_DETAILS_LOAD}) GROUP BY dim_player_name
"""

RECONCILE_GAME_POINTS = """
    WITH best AS (SELECT game_id, max(pts) AS pts FROM game_details GROUP BY game_id, player_id),
    details AS (SELECT game_id, sum(pts)::BIGINT AS detail_points FROM best GROUP BY game_id)
    SELECT coalesce(g.game_id, d.game_id) AS game_id,
           pts_home::BIGINT + pts_away AS header_points, detail_points,
           CASE WHEN g.game_id IS NULL THEN 'missing_header'
                WHEN d.game_id IS NULL THEN 'missing_details'
                WHEN header_points IS NOT DISTINCT FROM detail_points THEN 'equal'
                ELSE 'different' END AS status
    FROM games g FULL JOIN details d ON g.game_id = d.game_id
"""
