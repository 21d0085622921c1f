"""Graphs of players who shared a team or game: connected components, shortest paths and PageRank.

Two players are teammates if both have a ``game_details`` row for the same game and team, whether
or not they played. Edges are undirected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.joins import with_group_aggregate
from martkit.operators.networks import (
    connected_components,
    shortest_path_lengths,
    count_neighbours,
    page_rank,
)
from martkit.session import run_concurrently
from martkit.sources.raw import RawTables
from martkit.sources.scratch import materialize

ROSTER_KEY = ("game_id", "team_id")


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and size of each player's connected component in the teammate graph."""
    game_details = RawTables(spark, data_dir).read("game_details")
    components = connected_components(
        _build_memberships(game_details, *ROSTER_KEY), ROSTER_KEY
    )
    components_with_size = with_group_aggregate(
        components, ["component"], "count(*)", "component_size"
    )
    return components_with_size.toDF("player_id", "component_id", "component_size")


def teammate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's shortest path length to the top career scorer, null if unreachable."""
    game_details = RawTables(spark, data_dir).read("game_details")
    rosters, source = run_concurrently(
        spark,
        lambda: _build_memberships(game_details, *ROSTER_KEY),
        lambda: materialize(_get_top_scorer(game_details)),
    )
    players = rosters.select("member").distinct()
    distances = players.join(
        shortest_path_lengths(rosters, ROSTER_KEY, source), "member", "left"
    )
    return distances.select(
        F.expr("member AS player_id"), source.scalar().alias("source_id"), "hops"
    )


def player_influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each player's PageRank and neighbour count in the graph of shared games."""
    memberships = _build_memberships(
        RawTables(spark, data_dir).read("game_details"), "game_id"
    )
    neighbour_counts, scores = run_concurrently(
        spark,
        lambda: materialize(count_neighbours(memberships, "game_id")),
        lambda: page_rank(memberships, "game_id", iterations, damping),
    )
    return neighbour_counts.join(scores, "member").withColumnRenamed(
        "member", "player_id"
    )


def _build_memberships(game_details: DataFrame, *group_cols: str) -> DataFrame:
    return materialize(
        game_details.selectExpr(*group_cols, "player_id AS member").distinct()
    )


def _get_top_scorer(game_details: DataFrame) -> DataFrame:
    return (
        game_details.groupBy("player_id", "game_id")
        .agg(F.expr("coalesce(max(pts), 0) AS pts"))
        .groupBy("player_id")
        .agg(F.expr("sum(pts) AS pts"))
        .orderBy(F.desc("pts"), "player_id")
        .limit(1)
        .selectExpr("player_id AS member")
    )
