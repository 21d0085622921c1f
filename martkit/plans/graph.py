"""Load and query the property graph of players, teams and games.

All vertex types share one table and all edge types share another, with type-specific properties
stored as JSON. Each type is a separately loaded partition. Box scores are deduplicated to one row
per player and game, even if the player was logged under both teams. Games in which a player was
listed but did not play still count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numbers import safe_divide
from martkit.operators.dedup import select_columns_through, deduplicate_by_key
from martkit.operators.property_graph import (
    as_edges,
    as_vertices,
    build_cooccurrence_pairs,
    unpack_properties,
    join_endpoint_vertex,
)
from martkit.session import run_concurrently
from martkit.sources.constraints import Constraints
from martkit.sources.raw import RawTables
from martkit.sources.tables import Stage, Table
from martkit.sources.warehouse import Warehouse

PAIR_EDGE_TYPES = ("shares_team", "plays_against")

# Schema of the JSON properties column for each vertex and edge type.
VERTEX_PROPERTIES = {
    "game": {"pts_home": "int", "pts_away": "int", "winning_team": "bigint"},
    "player": {
        "player_name": "string",
        "number_of_games": "bigint",
        "total_points": "bigint",
        "teams": "array<bigint>",
    },
    "team": {
        "abbreviation": "string",
        "nickname": "string",
        "city": "string",
        "arena": "string",
        "year_founded": "int",
    },
}
_PAIR_PROPERTIES = {
    "num_games": "bigint",
    "subject_points": "bigint",
    "object_points": "bigint",
}
EDGE_PROPERTIES = {
    "plays_in": {
        "start_position": "string",
        "pts": "int",
        "team_id": "bigint",
        "team_abbreviation": "string",
    },
    "plays_on": {"num_games": "bigint", "total_points": "bigint"},
    "shares_team": _PAIR_PROPERTIES,
    "plays_against": _PAIR_PROPERTIES,
}

_PLAYER_ENDPOINT = ("player_id", "player")


def vertices_table(warehouse: Warehouse) -> Table:
    constraints = Constraints(
        required=["identifier"], allowed={"type": list(VERTEX_PROPERTIES)}
    )
    schema = "identifier string, type string, properties string"
    return warehouse.table("vertices", schema, "type", constraints)


def edges_table(warehouse: Warehouse) -> Table:
    schema = """
        subject_identifier string, subject_type string, object_identifier string,
        object_type string, edge_type string, properties string"""
    constraints = Constraints(allowed={"edge_type": list(EDGE_PROPERTIES)})
    return warehouse.table("edges", schema, "edge_type", constraints)


def read_vertices(warehouse: Warehouse, vertex_type: str) -> DataFrame:
    """Read the vertices of one type and unpack their JSON properties into columns."""
    vertices = vertices_table(warehouse).read_partitions([vertex_type])
    return unpack_properties(vertices, VERTEX_PROPERTIES[vertex_type])


def read_edges(warehouse: Warehouse, edge_types: Sequence[str]) -> DataFrame:
    """Read the edges of the given types and unpack their JSON properties into columns."""
    properties = {
        name: dtype
        for edge_type in edge_types
        for name, dtype in EDGE_PROPERTIES[edge_type].items()
    }
    return unpack_properties(
        edges_table(warehouse).read_partitions(edge_types), properties
    )


def load_game_vertices(warehouse: Warehouse) -> None:
    """Overwrite the game vertex partition."""
    winner_expr = (
        "if(home_team_wins = 1, home_team_id, visitor_team_id) AS winning_team"
    )
    games = warehouse.raw.read("games").selectExpr("*", winner_expr)
    _stage_vertices(warehouse, "game", games, "game_id").publish()


def stage_player_vertices(warehouse: Warehouse) -> Stage:
    by_player = _get_player_appearances(warehouse.raw, "player_name").groupBy(
        "player_id"
    )
    players = by_player.agg(
        F.expr("max(player_name) AS player_name"),
        F.expr("count(*) AS number_of_games"),
        F.expr("sum(pts) AS total_points"),
        F.expr("sort_array(collect_set(team_id)) AS teams"),
    )
    return _stage_vertices(warehouse, "player", players, "player_id")


def load_player_vertices(warehouse: Warehouse) -> None:
    """Overwrite the player vertex partition."""
    stage_player_vertices(warehouse).publish()


def load_team_vertices(warehouse: Warehouse) -> None:
    """Overwrite the team vertex partition."""
    teams = deduplicate_by_key(
        warehouse.raw.read("teams"), ["team_id"], ["nickname NULLS LAST"]
    )
    teams = teams.withColumnRenamed("yearfounded", "year_founded")
    _stage_vertices(warehouse, "team", teams, "team_id").publish()


def stage_plays_in_edges(warehouse: Warehouse, lines: DataFrame | None = None) -> Stage:
    """Stage one player-to-game edge for each box score row in ``lines``.

    Defaults to the highest-scoring row per player and game.
    """
    lines = (
        _get_player_appearances(warehouse.raw, "start_position")
        if lines is None
        else lines
    )
    edges = as_edges(
        lines, _PLAYER_ENDPOINT, ("game_id", "game"), EDGE_PROPERTIES["plays_in"]
    )
    edges = edges.withColumn("edge_type", F.lit("plays_in"))
    return edges_table(warehouse).stage_partitions(edges, ["plays_in"])


def load_plays_in_edges(warehouse: Warehouse) -> None:
    """Overwrite the player-to-game edge partition."""
    stage_plays_in_edges(warehouse).publish()


def load_plays_on_edges(warehouse: Warehouse) -> None:
    """Overwrite the player-to-team edge partition."""
    player_teams = _get_player_appearances(warehouse.raw, "player_id").groupBy(
        "player_id", "team_id"
    )
    player_teams = player_teams.agg(
        F.expr("count(*) AS num_games"), F.expr("sum(pts) AS total_points")
    )
    edges = as_edges(
        player_teams, _PLAYER_ENDPOINT, ("team_id", "team"), EDGE_PROPERTIES["plays_on"]
    )
    edges_table(warehouse).replace_partition(edges, "plays_on")


def stage_pair_edges(warehouse: Warehouse) -> Stage:
    appearances = _get_player_appearances(
        warehouse.raw, "team_abbreviation"
    ).selectExpr("game_id", "player_id AS id", "team_abbreviation AS team", "pts")
    edge_type = F.expr(
        "if(subject_team = object_team, 'shares_team', 'plays_against') AS edge_type"
    )
    by_pair = build_cooccurrence_pairs(appearances, "game_id", "id").groupBy(
        "subject_id", "object_id", edge_type
    )
    pairs = by_pair.agg(
        F.expr("count(*) AS num_games"),
        F.expr("sum(subject_pts) AS subject_points"),
        F.expr("sum(object_pts) AS object_points"),
    )
    edges = as_edges(
        pairs, ("subject_id", "player"), ("object_id", "player"), _PAIR_PROPERTIES
    )
    return edges_table(warehouse).stage_partitions(edges, PAIR_EDGE_TYPES)


def load_pair_edges(warehouse: Warehouse) -> None:
    """Overwrite the teammate and opponent edge partitions."""
    stage_pair_edges(warehouse).publish()


def graph_game_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the game vertices, with scores and the recorded winning team."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_game_vertices(warehouse)
    return _build_vertex_report(warehouse, "game")


def graph_player_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the player vertices, with career totals from deduplicated box scores."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_player_vertices(warehouse)
    return _build_vertex_report(warehouse, "player").withColumn(
        "teams", F.array_join("teams", ",")
    )


def graph_team_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the team vertices, keeping one whole row per team if duplicates conflict."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_team_vertices(warehouse)
    return _build_vertex_report(warehouse, "team")


def graph_plays_in_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return an edge from each player to each game listing them, with box score stats."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_plays_in_edges(warehouse)
    return read_edges(warehouse, ["plays_in"])


def graph_plays_on_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the player-to-team edges, with the player's games and points per team."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_plays_on_edges(warehouse)
    return read_edges(warehouse, ["plays_on"])


def graph_player_pair_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the player pair edges, with shared game counts and each player's points.

    Each pair is stored in one direction, with the larger id as the subject. The edge type is
    ``shares_team`` for games in which both players have the same team abbreviation and
    ``plays_against`` otherwise, so a pair can have both edges.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    load_pair_edges(warehouse)
    return read_edges(warehouse, PAIR_EDGE_TYPES).drop("subject_type", "object_type")


def graph_player_best_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's highest game score and whether their vertex and edge totals match."""
    warehouse = Warehouse.scratch(spark, data_dir)
    run_concurrently(
        spark,
        lambda: load_player_vertices(warehouse),
        lambda: load_plays_in_edges(warehouse),
    )
    return read_best_games(warehouse)


def read_best_games(warehouse: Warehouse) -> DataFrame:
    """Compute each player's highest score and totals from the stored vertices and game edges."""
    edge_stats = (
        read_edges(warehouse, ["plays_in"])
        .groupBy(
            F.expr("subject_identifier AS identifier"), F.expr("subject_type AS type")
        )
        .agg(
            F.expr("max(pts) AS most_points_scored"),
            F.expr("sum(pts) AS edge_total_points"),
        )
    )
    players = read_vertices(warehouse, "player").join(
        edge_stats, ["identifier", "type"], "left"
    )
    return players.selectExpr(
        "identifier",
        "player_name",
        "total_points AS player_total_points",
        "most_points_scored",
        "edge_total_points",
        "total_points <=> edge_total_points AS totals_agree",
    )


def graph_pair_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player pair's scoring in shared games with their career scoring."""
    warehouse = Warehouse.scratch(spark, data_dir)
    run_concurrently(
        spark,
        lambda: load_player_vertices(warehouse),
        lambda: load_pair_edges(warehouse),
    )
    return read_pair_performance(warehouse)


def read_pair_performance(warehouse: Warehouse) -> DataFrame:
    """Compute shared-game and career scoring from the stored player vertices and pair edges."""
    players = read_vertices(warehouse, "player")
    edges = read_edges(warehouse, PAIR_EDGE_TYPES)
    pairs = join_endpoint_vertex(
        join_endpoint_vertex(edges, players, "subject"), players, "object", bare=edges
    )

    endpoints = ("subject", "object")
    for endpoint in endpoints:
        total_col = f"{endpoint}_total_points"
        pairs = pairs.withColumns(
            {
                f"{endpoint}_games_per_point": safe_divide(
                    F.col("num_games"), F.col(total_col)
                ),
                f"{endpoint}_edge_ppg": F.expr(f"{endpoint}_points / num_games"),
                f"{endpoint}_career_ppg": F.expr(
                    f"{total_col} / {endpoint}_number_of_games"
                ),
            }
        )
    metrics = ("total_points", "games_per_point", "edge_ppg", "career_ppg")
    return pairs.selectExpr(
        "subject_identifier",
        "object_identifier",
        "edge_type",
        "num_games",
        *(f"{endpoint}_{metric}" for metric in metrics for endpoint in endpoints),
    )


def _get_player_appearances(raw: RawTables, last_column: str) -> DataFrame:
    """Deduplicate box scores to the highest-scoring row per player and game.

    Selects ``pts`` and the columns up to and including ``last_column``.
    """
    box_scores = select_columns_through(raw.read("game_details"), last_column, "pts")
    return deduplicate_by_key(
        box_scores, ["game_id", "player_id"], ["pts DESC NULLS LAST"]
    )


def _stage_vertices(
    warehouse: Warehouse, vertex_type: str, df: DataFrame, id_col: str
) -> Stage:
    vertices = as_vertices(df, id_col, VERTEX_PROPERTIES[vertex_type])
    vertices = vertices.withColumn("type", F.lit(vertex_type))
    return vertices_table(warehouse).stage_partitions(vertices, [vertex_type])


def _build_vertex_report(warehouse: Warehouse, vertex_type: str) -> DataFrame:
    return read_vertices(warehouse, vertex_type).withColumnRenamed(
        "type", "vertex_type"
    )
