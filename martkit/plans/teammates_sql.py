"""DuckDB reference queries for the ``teammates`` plans, computed by brute force over all edges."""

_TEAMMATES_CTE = """
    players AS (SELECT DISTINCT player_id FROM game_details),
    links AS (
        SELECT DISTINCT a.player_id AS one, b.player_id AS other
        FROM game_details a JOIN game_details b USING (game_id, team_id)
    )"""

TEAMMATE_COMPONENTS = f"""
    WITH RECURSIVE {_TEAMMATES_CTE},
    reach(player_id, reached) AS (
        SELECT player_id, player_id FROM players
        UNION SELECT player_id, other FROM reach JOIN links ON reached = one
    )
    SELECT player_id, min(reached) AS component_id, count(*) AS component_size
    FROM reach GROUP BY player_id
"""

TEAMMATE_DISTANCE = f"""
    WITH RECURSIVE {_TEAMMATES_CTE},
    best AS (
        SELECT player_id, coalesce(max(pts), 0) AS pts FROM game_details GROUP BY player_id, game_id
    ),
    source AS (
        SELECT player_id FROM best GROUP BY player_id ORDER BY sum(pts) DESC, player_id LIMIT 1
    ),
    reach(player_id, hops) USING KEY (player_id) AS (
        SELECT player_id, 0 FROM source
        UNION ALL
        SELECT DISTINCT other, hops + 1 FROM reach JOIN links ON player_id = one
        WHERE other NOT IN (SELECT player_id FROM recurring.reach)
    )
    SELECT player_id, (SELECT player_id FROM source) AS source_id, hops
    FROM players LEFT JOIN reach USING (player_id)
"""

_PAGERANK_ITERATION_CTES = ",".join(f"""
    scores_{iteration + 1} AS MATERIALIZED (
        SELECT p.player_id, p.neighbours,
               (0.15 + 0.85 * (SELECT sum(if(neighbours = 0, score, 0)) FROM scores_{iteration}))
                   / (SELECT count(*) FROM players)
               + 0.85 * coalesce(sum(s.score * share), 0) AS score
        FROM players p LEFT JOIN links ON p.player_id = other
                       LEFT JOIN scores_{iteration} s ON s.player_id = one
        GROUP BY p.player_id, p.neighbours
    )""" for iteration in range(10))

PLAYER_INFLUENCE_RANK = f"""
    WITH lines AS (SELECT DISTINCT game_id, player_id FROM game_details),
    links AS (
        SELECT a.player_id AS one, b.player_id AS other,
               count(*) / sum(count(*)) OVER (PARTITION BY a.player_id) AS share
        FROM lines a JOIN lines b ON a.game_id = b.game_id AND a.player_id != b.player_id
        GROUP BY a.player_id, b.player_id
    ),
    players AS (
        SELECT player_id, count(other) AS neighbours
        FROM (SELECT DISTINCT player_id FROM lines) LEFT JOIN links ON player_id = one
        GROUP BY player_id
    ),
    scores_0 AS (SELECT *, 1 / count(*) OVER () AS score FROM players),
    {_PAGERANK_ITERATION_CTES}
    SELECT * FROM scores_10
"""
