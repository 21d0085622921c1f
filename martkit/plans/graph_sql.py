"""DuckDB reference queries for the ``graph`` jobs."""

from martkit.plans.games_sql import BOX_SCORE_TIEBREAK_ORDER

_BOX_SCORES_CTE = f"""
    lines AS (
        SELECT DISTINCT ON (game_id, player_id) * FROM game_details ORDER BY pts DESC, {BOX_SCORE_TIEBREAK_ORDER}
    )"""

GRAPH_GAME_VERTICES = """
    SELECT game_id::VARCHAR AS identifier, 'game' AS vertex_type, pts_home, pts_away,
           CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END AS winning_team
    FROM games
"""

GRAPH_PLAYER_VERTICES = f"""
    WITH {_BOX_SCORES_CTE}
    SELECT player_id::VARCHAR AS identifier, 'player' AS vertex_type,
           max(player_name) AS player_name, count(*) AS number_of_games,
           sum(pts)::BIGINT AS total_points,
           array_to_string(list_sort(list(DISTINCT team_id)), ',') AS teams
    FROM lines GROUP BY player_id
"""

GRAPH_TEAM_VERTICES = """
    SELECT DISTINCT ON (team_id) team_id::VARCHAR AS identifier, 'team' AS vertex_type,
           abbreviation, nickname, city, arena, yearfounded AS year_founded
    FROM teams ORDER BY nickname, abbreviation, city, arena, yearfounded
"""

GRAPH_PLAYS_IN_EDGES = f"""
    WITH {_BOX_SCORES_CTE}
    SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
           game_id::VARCHAR AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
           start_position, pts, team_id, team_abbreviation
    FROM lines
"""

GRAPH_PLAYS_ON_EDGES = f"""
    WITH {_BOX_SCORES_CTE}
    SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
           team_id::VARCHAR AS object_identifier, 'team' AS object_type, 'plays_on' AS edge_type,
           count(*) AS num_games, sum(pts)::BIGINT AS total_points
    FROM lines GROUP BY player_id, team_id
"""

GRAPH_PLAYER_PAIR_EDGES = f"""
    WITH {_BOX_SCORES_CTE}
    SELECT a.player_id::VARCHAR AS subject_identifier, b.player_id::VARCHAR AS object_identifier,
           CASE WHEN a.team_abbreviation = b.team_abbreviation THEN 'shares_team'
                ELSE 'plays_against' END AS edge_type,
           count(*) AS num_games, sum(a.pts)::BIGINT AS subject_points,
           sum(b.pts)::BIGINT AS object_points
    FROM lines a JOIN lines b ON a.game_id = b.game_id AND a.player_id > b.player_id
    GROUP BY ALL
"""

GRAPH_PLAYER_BEST_GAME = f"""
    WITH {_BOX_SCORES_CTE}
    SELECT player_id::VARCHAR AS identifier, max(player_name) AS player_name,
           sum(pts)::BIGINT AS player_total_points, max(pts) AS most_points_scored,
           sum(pts)::BIGINT AS edge_total_points, true AS totals_agree
    FROM lines GROUP BY player_id
"""

GRAPH_PAIR_PERFORMANCE = f"""
    WITH players AS ({GRAPH_PLAYER_VERTICES}), pairs AS ({GRAPH_PLAYER_PAIR_EDGES})
    SELECT subject_identifier, object_identifier, edge_type, num_games,
           s.total_points AS subject_total_points, o.total_points AS object_total_points,
           num_games / if(s.total_points = 0, 1, s.total_points) AS subject_games_per_point,
           num_games / if(o.total_points = 0, 1, o.total_points) AS object_games_per_point,
           subject_points / num_games AS subject_edge_ppg,
           object_points / num_games AS object_edge_ppg,
           s.total_points / s.number_of_games AS subject_career_ppg,
           o.total_points / o.number_of_games AS object_career_ppg
    FROM pairs JOIN players s ON s.identifier = subject_identifier
               JOIN players o ON o.identifier = object_identifier
"""
