"""The player dimension: cumulative career snapshots and the SCD Type 2 history of scoring classes.

A cumulative snapshot stores each player's whole career in one row, so career-level queries need no
shuffle and loading a season does not rescan older ones. The SCD Type 2 history compresses the
snapshots to one row per change. Inactive players keep the class of their last active season.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.labels import classify_by_thresholds
from martkit.functions.numbers import safe_divide
from martkit.operators.cumulative import CumulativeHistory
from martkit.operators.joins import join_dimension
from martkit.operators.scd import Type2History
from martkit.plans.audit import enforce_checks
from martkit.session import run_concurrently
from martkit.sources.raw import RawTables
from martkit.sources.scratch import materialize_if_large
from martkit.sources.tables import SnapshotTable, Stage
from martkit.sources.warehouse import Warehouse

FIRST_SEASON = 1996
LAST_SEASON = 2022

# Points per game that a player must exceed for each class. All other players are classed as "bad".
SCORING_CLASS_THRESHOLDS = {"star": 20, "good": 15, "average": 10}

PLAYER_CUMULATION = CumulativeHistory(
    keys=["player_name"],
    period="season",
    attributes=[
        "height",
        "college",
        "country",
        "draft_year",
        "draft_round",
        "draft_number",
    ],
    measures=["gp", "pts", "reb", "ast"],
    history="season_stats",
)
PLAYER_STATUS_SCD = Type2History(
    ["player_name"], ["scoring_class", "is_active"], "start_season", "end_season"
)
PLAYER_PROFILE_HISTORY = Type2History(
    ["player_name"], ["height", "college", "country"], "start_season", "end_season"
)


def players_table(warehouse: Warehouse) -> SnapshotTable:
    schema = """
        player_name string, height string, college string, country string, draft_year string,
        draft_round string, draft_number string,
        season_stats array<struct<season: int, gp: int, pts: double, reb: double, ast: double>>,
        scoring_class string, years_since_last_season int, is_active boolean, current_season int"""
    return warehouse.snapshots("players", schema, "current_season")


def history_table(warehouse: Warehouse) -> SnapshotTable:
    schema = """
        player_name string, scoring_class string, is_active boolean, start_season int,
        end_season int, current_season int"""
    return warehouse.snapshots("players_history", schema, "current_season")


def stage_players(warehouse: Warehouse, season: int) -> Stage:
    careers = PLAYER_CUMULATION.snapshot(_read_seasons_through(warehouse.raw, season))
    return _stage_snapshot(warehouse, careers, season)


def seed_players(warehouse: Warehouse, season: int) -> None:
    """Write the initial snapshot for incremental loads, using all seasons through ``season``."""
    stage_players(warehouse, season).publish()


def load_players(warehouse: Warehouse, season: int) -> None:
    """Incrementally load a season's snapshot from the previous snapshot and that season's rows."""
    previous_snapshot = players_table(warehouse).snapshot(season - 1)
    season_facts = warehouse.raw.read("player_seasons").where(f"season = {season}")
    _stage_snapshot(
        warehouse, PLAYER_CUMULATION.step(previous_snapshot, season_facts), season
    ).publish()


def rebuild_players(warehouse: Warehouse, season: int) -> None:
    """Overwrite the players table with the snapshots of all seasons through ``season``."""
    players_table(warehouse).rebuild(
        _build_all_snapshots(warehouse.raw, season), season
    )


def rebuild_history(warehouse: Warehouse, season: int) -> None:
    """Backfill and write the SCD Type 2 history as of ``season``."""
    history = PLAYER_STATUS_SCD.backfill(
        _build_all_snapshots(warehouse.raw, season), "current_season"
    )
    history_table(warehouse).write_snapshot(history, season)


def load_history(warehouse: Warehouse, season: int) -> None:
    """Incrementally update the SCD history from its previous state and the season's snapshot."""
    table = history_table(warehouse)
    players = players_table(warehouse).snapshot(season)
    table.write_snapshot(
        PLAYER_STATUS_SCD.step(table.snapshot(season - 1), players, season), season
    )


def with_improvement_ratio(players: DataFrame) -> DataFrame:
    """Add ``first_pts``, ``last_pts`` and the last-to-first ratio to a player snapshot."""
    first_pts, last_pts = (
        F.expr(f"element_at(season_stats, {index}).pts") for index in (1, -1)
    )
    ratio = safe_divide(last_pts, first_pts)
    return players.withColumns(
        {"first_pts": first_pts, "last_pts": last_pts, "performance_coefficient": ratio}
    )


def read_first_last_ratio(warehouse: Warehouse, season: int) -> DataFrame:
    """Return a stored snapshot's players, sorted by last-to-first points ratio, descending."""
    ratios = with_improvement_ratio(players_table(warehouse).snapshot(season))
    ratios = ratios.select(
        "player_name", "first_pts", "last_pts", "performance_coefficient"
    )
    return ratios.orderBy(F.desc_nulls_last("performance_coefficient"), "player_name")


def audit_history(warehouse: Warehouse, season: int, strict: bool = False) -> DataFrame:
    """Check the stored SCD history for overlaps, gaps, inverted ranges and redundant versions."""
    return enforce_checks(
        PLAYER_STATUS_SCD.check(history_table(warehouse).snapshot(season), dense=True),
        strict,
    )


def players_cumulate_season(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Return each player's career after incrementally loading one season.

    Active players have the season appended and are reclassified. The rest are carried forward.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    seed_players(warehouse, season - 1)
    load_players(warehouse, season)
    players = players_table(warehouse).snapshot(season)
    return players.selectExpr(
        "player_name",
        *PLAYER_CUMULATION.attributes,
        "array_join(season_stats.season, ',') AS seasons",
        *(
            f"element_at(season_stats, -1).{name} AS last_{name}"
            for name in PLAYER_CUMULATION.measures
        ),
        "scoring_class",
        "years_since_last_season",
        "current_season",
    )


def players_cumulate_backfill(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Return each player's snapshot for every season since their first, including inactive ones."""
    warehouse = Warehouse.scratch(spark, data_dir)
    rebuild_players(warehouse, season)
    players = players_table(warehouse).read()
    return players.selectExpr(
        "player_name",
        "current_season AS season",
        *PLAYER_CUMULATION.attributes,
        "array_join(season_stats.season, ',') AS seasons",
        "element_at(season_stats, -1).pts AS last_pts",
        "scoring_class",
        "years_since_last_season",
        "is_active",
    )


def players_uncumulate(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Flatten the cumulative table back to one row per player season, showing it is lossless."""
    warehouse = Warehouse.scratch(spark, data_dir)
    rebuild_players(warehouse, season)
    return PLAYER_CUMULATION.restore(
        players_table(warehouse).read(), "current_season", "career_position"
    )


def players_first_last_ratio(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Return each player's ratio of latest-season to first-season points, most improved first.

    Zero points in the first season is treated as one point to avoid division by zero.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    seed_players(warehouse, season)
    return read_first_last_ratio(warehouse, season)


def players_scd_backfill(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON - 1
) -> DataFrame:
    """Build the SCD Type 2 history of scoring class and active status with a full refresh."""
    warehouse = Warehouse.scratch(spark, data_dir)
    rebuild_history(warehouse, season)
    return history_table(warehouse).snapshot(season)


def players_scd_incremental(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Merge one snapshot into the previous season's SCD history, matching a full refresh."""
    return history_table(
        _run_incremental_history_load(spark, data_dir, season)
    ).snapshot(season)


def check_player_history(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Check an incrementally loaded SCD history for overlaps, gaps and redundant versions."""
    return audit_history(_run_incremental_history_load(spark, data_dir, season), season)


def player_class_moves(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Count scoring class transitions per season, treating ``new`` and ``idle`` as classes.

    An SCD Type 2 history has one row per change, so counting its rows counts the transitions.
    """
    history = PLAYER_STATUS_SCD.backfill(
        _build_all_snapshots(RawTables(spark, data_dir), season), "current_season"
    )
    from_class_expr = "if(previous.is_active, previous.scoring_class, if(previous IS NULL, 'new', 'idle'))"
    transitions = PLAYER_STATUS_SCD.with_previous(history).groupBy(
        F.expr("start_season AS season"),
        F.expr(f"{from_class_expr} AS from_class"),
        F.expr("if(is_active, scoring_class, 'idle') AS to_class"),
    )
    return transitions.agg(F.expr("count(*) AS players"))


def player_profile_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of height, college and country over consecutive seasons."""
    seasons = RawTables(spark, data_dir).read("player_seasons")
    latest_season = seasons.selectExpr("max(season)").scalar()
    history = PLAYER_PROFILE_HISTORY.backfill(seasons, "season")
    return history.withColumn("is_current", F.col("end_season") == latest_season)


def game_players_class_as_of(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Join each game appearance to the player's scoring class as of that game's season.

    The point-in-time join uses the player name as its key. Appearances with no matching history
    record are kept with nulls.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    rebuild_history(warehouse, season)
    game_players = warehouse.raw.read("game_details").groupBy("game_id", "player_id")
    game_players = materialize_if_large(
        game_players.agg(F.expr("max(player_name) AS player_name"))
    )
    games = warehouse.raw.read("games").select("game_id", "season")
    appearances = join_dimension(game_players, games, ["game_id"], "inner")
    return PLAYER_STATUS_SCD.as_of(
        appearances, history_table(warehouse).snapshot(season), "season"
    )


def _run_incremental_history_load(
    spark: SparkSession, data_dir: str, season: int
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, data_dir)
    run_concurrently(
        spark,
        lambda: rebuild_history(warehouse, season - 1),
        lambda: seed_players(warehouse, season),
    )
    load_history(warehouse, season)
    return warehouse


def _read_seasons_through(raw: RawTables, season: int) -> DataFrame:
    return raw.read("player_seasons").where(
        f"season BETWEEN {FIRST_SEASON} AND {season}"
    )


def _build_all_snapshots(raw: RawTables, season: int) -> DataFrame:
    return _with_player_status(
        PLAYER_CUMULATION.backfill(
            _read_seasons_through(raw, season), season, "current_season"
        )
    )


def _stage_snapshot(warehouse: Warehouse, careers: DataFrame, season: int) -> Stage:
    snapshot = _with_player_status(careers.withColumn("current_season", F.lit(season)))
    return players_table(warehouse).stage_partitions(snapshot, [season])


def _with_player_status(careers: DataFrame) -> DataFrame:
    latest_stats = "element_at(season_stats, -1)"
    return careers.withColumns(
        {
            "scoring_class": classify_by_thresholds(
                F.expr(f"{latest_stats}.pts"), SCORING_CLASS_THRESHOLDS, "bad"
            ),
            "years_since_last_season": F.expr(
                f"current_season - {latest_stats}.season"
            ),
            "is_active": F.expr(f"current_season = {latest_stats}.season"),
        }
    )
