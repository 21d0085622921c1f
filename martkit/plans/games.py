"""Box-score duplicate detection, deduplication and the player-game fact table.

Duplicates can have conflicting stats, so one complete row is chosen by a total ordering and values
from different rows are never merged. In the fact table, ``dim_`` columns are dimensions and ``m_``
columns are additive measures. Rows without a game header have no date and are excluded from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.labels import contains_code
from martkit.functions.parsing import parse_minutes
from martkit.operators.dedup import (
    select_columns_through,
    duplicate_keys,
    deduplicate_by_key,
)
from martkit.operators.joins import join_dimension
from martkit.operators.quality import reconcile
from martkit.plans.audit import report_key_violations
from martkit.sources.raw import RawTables
from martkit.sources.tables import Table
from martkit.sources.warehouse import Warehouse

LINE_KEY = ("game_id", "team_id", "player_id")
FACT_KEY = ("dim_game_date", "dim_team_id", "dim_player_id")

FIGURES = "fgm fga fg3m fg3a ftm fta oreb dreb reb ast stl blk turnovers pf pts plus_minus".split()

# Maps each flag column to the absence reason code that appears in comment_text.
ABSENCE_CODES = {
    "dim_did_not_play": "DNP",
    "dim_did_not_dress": "DND",
    "dim_not_with_team": "NWT",
}


def fact_table(warehouse: Warehouse) -> Table:
    schema = f"""
        dim_game_id bigint, dim_game_date date, dim_season int, dim_team_id bigint,
        dim_player_id bigint, dim_player_name string, dim_start_position string,
        dim_is_playing_at_home boolean, dim_did_not_play boolean, dim_did_not_dress boolean,
        dim_not_with_team boolean, m_minutes double,
        {", ".join(f"m_{name} int" for name in FIGURES)}"""
    return warehouse.table("fct_game_details", schema)


def game_facts(raw: RawTables) -> DataFrame:
    """Build one typed fact row per game, team and player, keeping the highest-scoring duplicate."""
    return build_fact_rows(_deduplicate_box_scores(raw.read("game_details"), raw))


def join_game_header(box_scores: DataFrame, raw: RawTables, how: str) -> DataFrame:
    """Join the game date, season and home team onto each box-score row."""
    games = raw.read("games").select(
        "game_id", "game_date_est", "season", "home_team_id"
    )
    return join_dimension(box_scores, games, ["game_id"], how)


def build_fact_rows(box_scores: DataFrame) -> DataFrame:
    """Map box-score rows, already joined to their game header, to the fact table schema."""
    comment = F.col("comment_text")
    parsed_columns = {
        flag: contains_code(comment, code) for flag, code in ABSENCE_CODES.items()
    }
    parsed_columns["m_minutes"] = parse_minutes(F.col("min_played"))
    return box_scores.withColumns(parsed_columns).selectExpr(
        "game_id AS dim_game_id",
        "game_date_est AS dim_game_date",
        "season AS dim_season",
        "team_id AS dim_team_id",
        "player_id AS dim_player_id",
        "player_name AS dim_player_name",
        "start_position AS dim_start_position",
        "team_id = home_team_id AS dim_is_playing_at_home",
        *parsed_columns,
        *(f"{name} AS m_{name}" for name in FIGURES),
    )


def load_game_facts(warehouse: Warehouse, strict: bool = False) -> int:
    """Overwrite the fact table and return the number of duplicate or null (date, team, player) keys.

    If ``strict``, any key violation fails the load and leaves the table unchanged.
    """
    staged = fact_table(warehouse).stage(game_facts(warehouse.raw))
    return staged.publish(
        lambda facts: report_key_violations(
            warehouse, "fct_game_details", facts, FACT_KEY, strict
        )
    )


def read_absence_rate(warehouse: Warehouse) -> DataFrame:
    """Compute the not-with-team rate per player name from two columns of the stored fact table."""
    return _compute_absence_rate(fact_table(warehouse).read())


def game_details_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate box-score keys with their total and distinct row counts."""
    return duplicate_keys(RawTables(spark, data_dir).read("game_details"), LINE_KEY)


def game_details_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate box scores by game, team and player, keeping the row with the fewest points."""
    box_scores = RawTables(spark, data_dir).read("game_details")
    return deduplicate_by_key(box_scores, LINE_KEY, ["coalesce(pts, 0)"])


def fct_game_details_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the deduplicated fact table, with game dates and parsed flags and minutes."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_game_facts(warehouse)
    return fact_table(warehouse).read()


def player_absence_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of games in which each player was not with the team, highest first.

    Rows are grouped by exact player name, so players with the same name are combined.
    """
    raw = RawTables(spark, data_dir)
    is_not_with_team = contains_code(
        F.col("comment_text"), ABSENCE_CODES["dim_not_with_team"]
    )
    box_scores = _deduplicate_box_scores(
        select_columns_through(raw.read("game_details"), "comment_text", "pts"), raw
    )
    dim_columns = {
        "dim_player_name": F.col("player_name"),
        "dim_not_with_team": is_not_with_team,
    }
    return _compute_absence_rate(box_scores.withColumns(dim_columns))


def reconcile_game_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile final scores with box-score points, flagging games missing from either source."""
    raw = RawTables(spark, data_dir)
    headers = raw.read("games").selectExpr(
        "game_id", "CAST(pts_home AS bigint) + pts_away AS header_points"
    )
    details = (
        raw.read("game_details")
        .groupBy("game_id", "player_id")
        .agg(F.expr("max(pts) AS pts"))
        .groupBy("game_id")
        .agg(F.expr("sum(pts) AS detail_points"))
    )
    return reconcile(headers, details, ["game_id"], ("header", "details"))


def _deduplicate_box_scores(box_scores: DataFrame, raw: RawTables) -> DataFrame:
    """Inner join the game header and keep the highest-scoring row per game, team and player."""
    return deduplicate_by_key(
        join_game_header(box_scores, raw, "inner"), LINE_KEY, ["pts DESC NULLS LAST"]
    )


def _compute_absence_rate(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy("dim_player_name")
        .agg(
            F.expr("count(*) AS num_games"),
            F.expr("count_if(dim_not_with_team) AS bailed_games"),
        )
        .selectExpr("*", "bailed_games / num_games AS bailed_pct")
        .orderBy(F.desc("bailed_pct"), "dim_player_name")
    )
