"""Multi-table loads and the summary report for the league warehouse.

Each load stages all of its tables first and publishes them only if every write succeeds.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.joins import join_dimension
from martkit.operators.quality import raise_on_failed_checks
from martkit.plans import games, graph, players
from martkit.sources.raw import RAW_COLUMNS
from martkit.sources.scratch import materialize, release_materialized
from martkit.sources.tables import Table, stage_and_publish_all
from martkit.sources.warehouse import Warehouse

# Possible load outcomes for a game, in order of precedence.
OUTCOMES = ("null_key", "duplicate_fact_key", "duplicate_edge_key", "published")


def quarantine_table(warehouse: Warehouse) -> Table:
    schema = f"{RAW_COLUMNS['game_details']}, outcome string"
    return warehouse.table("game_details_quarantine", schema)


def publish_box_scores(warehouse: Warehouse, strict: bool = False) -> None:
    """Overwrite the fact table and game edges with the games that satisfy both key constraints.

    Exact duplicate rows are dropped. Conflicting rows are not resolved; their whole game is
    quarantined. If ``strict``, any rejected game fails the run and nothing is written.
    """
    raw = warehouse.raw
    box_scores = materialize(
        games.join_game_header(raw.read("game_details").distinct(), raw, "left")
    )
    rejected_games = materialize(_find_rejected_games(box_scores))
    if strict:
        raise_on_failed_checks(rejected_games.withColumn("passed", F.lit(False)))
    valid_rows = join_dimension(box_scores, rejected_games, ["game_id"], "left_anti")
    stage_and_publish_all(
        warehouse.spark,
        partial(games.fact_table(warehouse).stage, games.build_fact_rows(valid_rows)),
        partial(graph.stage_plays_in_edges, warehouse, valid_rows),
        partial(
            quarantine_table(warehouse).stage,
            join_dimension(box_scores, rejected_games, ["game_id"], "inner"),
        ),
    )
    release_materialized(box_scores, rejected_games)


def read_game_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each game's outcome and its row counts in the fact, edge and quarantine tables."""
    edges = graph.edges_table(warehouse).read_partitions(["plays_in"])
    sources = [
        games.fact_table(warehouse)
        .read()
        .selectExpr("dim_game_id AS game_id", "1 AS fact"),
        edges.selectExpr("bigint(object_identifier) AS game_id", "1 AS edge"),
        quarantine_table(warehouse).read().selectExpr("game_id", "outcome AS refusal"),
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
    return combined.groupBy("game_id").agg(
        F.expr(f"coalesce(max(refusal), '{OUTCOMES[-1]}') AS outcome"),
        F.expr("count(fact) + count(refusal) AS delivered_lines"),
        F.expr("count(fact) AS fact_rows"),
        F.expr("count(edge) AS edge_rows"),
        F.expr("count(refusal) AS refused_lines"),
    )


def load_league(warehouse: Warehouse, season: int = players.LAST_SEASON) -> None:
    """Load a season's player snapshot, the fact table, and the player vertices and edges."""
    stage_and_publish_all(
        warehouse.spark,
        partial(players.stage_players, warehouse, season),
        lambda: games.fact_table(warehouse).stage(games.game_facts(warehouse.raw)),
        partial(graph.stage_player_vertices, warehouse),
        partial(graph.stage_plays_in_edges, warehouse),
        partial(graph.stage_pair_edges, warehouse),
    )


def build_career_summaries(
    warehouse: Warehouse, season: int = players.LAST_SEASON
) -> DataFrame:
    """Build one row per player vertex from stored tables only, joining careers on player name."""
    best_games = graph.read_edges(warehouse, ["plays_in"])
    best_games = best_games.groupBy(F.expr("bigint(subject_identifier) AS player_id"))
    best_games = best_games.agg(F.expr("max(pts) AS best_game_pts"))

    endpoints = "bigint(subject_identifier)", "bigint(object_identifier)"
    bidirectional_expr = f"stack(2, {', '.join([*endpoints, *reversed(endpoints)])}) AS (player_id, other)"
    teammates = graph.read_edges(warehouse, ["shares_team"]).selectExpr(
        bidirectional_expr, "num_games"
    )
    teammates = teammates.groupBy("player_id")
    teammates = teammates.agg(
        F.expr("min((-num_games, other)).other AS top_teammate_id")
    )

    absences = (
        games.fact_table(warehouse).read().groupBy(F.expr("dim_player_id AS player_id"))
    )
    absences = absences.agg(
        F.expr("count_if(dim_not_with_team) / count(*) AS bailed_pct")
    )

    careers = players.with_improvement_ratio(
        players.players_table(warehouse).snapshot(season)
    )
    careers = careers.select("player_name", "performance_coefficient", "scoring_class")
    vertices = graph.read_vertices(warehouse, "player")
    vertices = vertices.selectExpr("bigint(identifier) AS player_id", "player_name")
    summaries = join_dimension(vertices, careers, ["player_name"])
    for metrics in (best_games, teammates, absences):
        summaries = summaries.join(metrics, "player_id", "left")
    metrics = ["best_game_pts", "top_teammate_id", "bailed_pct", *careers.columns[1:]]
    return summaries.select(*vertices.columns, *metrics)


def box_scores_keyed_publish(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report from the written tables whether each game was published or which key it violated."""
    warehouse = Warehouse.scratch(spark, data_dir)
    publish_box_scores(warehouse, strict)
    return read_game_outcomes(warehouse)


def league_warehouse_report(
    spark: SparkSession, data_dir: str, season: int = players.LAST_SEASON
) -> DataFrame:
    """Report each player's best game, most frequent teammate, absence rate and improvement."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_league(warehouse, season)
    return build_career_summaries(warehouse, season)


def _find_rejected_games(box_scores: DataFrame) -> DataFrame:
    """Return each ``game_id`` that violates a key constraint, with the first matching outcome."""
    fact_key = ["game_date_est", "team_id", "player_id"]
    duplicate_keys = (
        box_scores.groupBy(fact_key).count().where("count > 1").drop("count")
    )
    violations = [
        box_scores.where("game_date_est IS NULL"),
        join_dimension(box_scores, duplicate_keys, fact_key, "left_semi"),
        box_scores.groupBy("game_id", "player_id").count().where("count > 1"),
    ]
    ranked = [
        df.selectExpr("game_id", f"{rank} AS rank")
        for rank, df in enumerate(violations)
    ]
    outcome = F.lit(list(OUTCOMES))[F.min("rank")]
    return (
        reduce(DataFrame.union, ranked).groupBy("game_id").agg(outcome.alias("outcome"))
    )
