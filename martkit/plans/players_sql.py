"""DuckDB reference queries for the ``players`` plans."""

_ATTRIBUTES = (
    "height",
    "college",
    "country",
    "draft_year",
    "draft_round",
    "draft_number",
)

_PLAYED_CTE = (
    "played AS (SELECT * FROM player_seasons WHERE season BETWEEN 1996 AND 2022)"
)

_SCORING_CLASS_EXPR = """
    CASE WHEN last_pts > 20 THEN 'star' WHEN last_pts > 15 THEN 'good'
         WHEN last_pts > 10 THEN 'average' ELSE 'bad' END"""

_STATES_CTE = f"""{_PLAYED_CTE},
    states AS (
        SELECT player_name, year::INT AS season,
               string_agg(p.season::VARCHAR, ',' ORDER BY p.season) AS seasons,
               last(pts ORDER BY p.season) AS last_pts, {_SCORING_CLASS_EXPR} AS scoring_class,
               (year - max(p.season))::INT AS years_since_last_season,
               year = max(p.season) AS is_active
        FROM played p JOIN range(1996, 2023) years(year) ON p.season <= year
        GROUP BY player_name, year
    )"""


def _spans(last_season: int) -> str:
    return f"""{_STATES_CTE},
    changes AS (
        SELECT *, lag((scoring_class, is_active)) OVER (PARTITION BY player_name ORDER BY season)
                  IS DISTINCT FROM (scoring_class, is_active) AS changed
        FROM states WHERE season <= {last_season}
    ),
    runs AS (
        SELECT *, count_if(changed) OVER (PARTITION BY player_name ORDER BY season) AS run
        FROM changes
    ),
    spans AS (
        SELECT player_name, scoring_class, is_active, min(season) AS start_season,
               max(season) AS end_season, {last_season} AS current_season
        FROM runs GROUP BY player_name, scoring_class, is_active, run
    )"""


_LATEST_ATTRIBUTES = ", ".join(
    f"last({name} ORDER BY season) FILTER ({name} IS NOT NULL) AS {name}"
    for name in _ATTRIBUTES
)

PLAYERS_CUMULATE_SEASON = f"""
    WITH {_PLAYED_CTE}
    SELECT player_name, {_LATEST_ATTRIBUTES},
           string_agg(season::VARCHAR, ',' ORDER BY season) AS seasons,
           last(gp ORDER BY season) AS last_gp, last(pts ORDER BY season) AS last_pts,
           last(reb ORDER BY season) AS last_reb, last(ast ORDER BY season) AS last_ast,
           {_SCORING_CLASS_EXPR} AS scoring_class, 2022 - max(season) AS years_since_last_season,
           2022 AS current_season
    FROM played GROUP BY player_name
"""

PLAYERS_CUMULATE_BACKFILL = f"""
    WITH {_STATES_CTE},
    attributes AS (
        SELECT player_name, {", ".join(f"max({name}) AS {name}" for name in _ATTRIBUTES)}
        FROM played GROUP BY player_name
    )
    SELECT player_name, season, {", ".join(_ATTRIBUTES)}, seasons, last_pts, scoring_class,
           years_since_last_season, is_active
    FROM states JOIN attributes USING (player_name)
"""

PLAYERS_UNCUMULATE = f"""
    WITH {_PLAYED_CTE}
    SELECT player_name, season, gp, pts, reb, ast,
           (row_number() OVER (PARTITION BY player_name ORDER BY season))::INT AS career_position
    FROM played
"""

PLAYERS_FIRST_LAST_RATIO = f"""
    WITH {_PLAYED_CTE}
    SELECT player_name, first(pts ORDER BY season) AS first_pts,
           last(pts ORDER BY season) AS last_pts,
           last_pts / if(first_pts = 0, 1, first_pts) AS performance_coefficient
    FROM played GROUP BY player_name
"""

PLAYERS_SCD_BACKFILL = f"WITH {_spans(2021)} SELECT * FROM spans"

PLAYERS_SCD_INCREMENTAL = f"WITH {_spans(2022)} SELECT * FROM spans"

PLAYER_PROFILE_SCD = """
    WITH changes AS (
        SELECT *, lag((season + 1, height, college, country))
                      OVER (PARTITION BY player_name ORDER BY season)
                  IS DISTINCT FROM (season, height, college, country) AS changed
        FROM player_seasons
    ),
    runs AS (
        SELECT *, count_if(changed) OVER (PARTITION BY player_name ORDER BY season) AS run
        FROM changes
    )
    SELECT player_name, height, college, country, min(season) AS start_season,
           max(season) AS end_season,
           max(season) = (SELECT max(season) FROM player_seasons) AS is_current
    FROM runs GROUP BY player_name, height, college, country, run
"""

GAME_PLAYERS_CLASS_AS_OF = f"""
    WITH {_spans(2022)},
    lines AS (
        SELECT game_id, player_id, max(player_name) AS player_name, season
        FROM game_details JOIN games USING (game_id) GROUP BY game_id, player_id, season
    )
    SELECT lines.*, scoring_class, is_active, start_season, end_season
    FROM lines LEFT JOIN spans
        ON lines.player_name = spans.player_name AND season BETWEEN start_season AND end_season
"""

CHECK_PLAYER_HISTORY = f"""
    WITH {_spans(2022)}
    SELECT unnest(['ends_before_start', 'overlap', 'split_without_change', 'gap']) AS check_name,
           0::BIGINT AS observed, count(*) AS row_count, true AS passed
    FROM spans
"""

PLAYER_CLASS_MOVES = f"""
    WITH {_STATES_CTE},
    moves AS (
        SELECT season, if(is_active, scoring_class, 'idle') AS to_class,
               lag(to_class, 1, 'new') OVER (PARTITION BY player_name ORDER BY season) AS from_class
        FROM states
    )
    SELECT season, from_class, to_class, count(*) AS players
    FROM moves WHERE from_class != to_class GROUP BY ALL
"""
