"""Schemas and reader for the raw input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

RAW_COLUMNS = {
    "web_events": """
        user_id string, device_id string, referrer string, host string, url string,
        event_time string, ip string, load_date date""",
    "devices": "device_id string, browser_type string, os_type string, device_type string",
    "ip_ranges": "ip_from bigint, ip_to bigint, country string",
    "app_events": """
        user_id string, event_name string, event_value string, metadata string,
        event_ts timestamp_ntz""",
    "experiment_exposures": """
        exposure_id bigint, user_id string, experiment string, variant string,
        exposed_at timestamp_ntz""",
    "task_changes": """
        change_id bigint, task_id bigint, op string, title string, description string,
        done boolean, changed_at timestamp_ntz""",
    "player_seasons": """
        player_name string, height string, college string, country string, draft_year string,
        draft_round string, draft_number string, season int, gp int, pts double, reb double,
        ast double""",
    "teams": """
        team_id bigint, abbreviation string, nickname string, city string, arena string,
        yearfounded int""",
    "games": """
        game_id bigint, game_date_est date, season int, home_team_id bigint,
        visitor_team_id bigint, pts_home int, pts_away int, home_team_wins int""",
    "game_details": """
        game_id bigint, team_id bigint, player_id bigint, team_abbreviation string,
        player_name string, start_position string, comment_text string, min_played string,
        fgm int, fga int, fg3m int, fg3a int, ftm int, fta int, oreb int, dreb int, reb int,
        ast int, stl int, blk int, turnovers int, pf int, pts int, plus_minus int""",
    "actor_films": """
        actorid string, actor string, filmid string, film string, release_year int, votes int,
        rating double""",
    "arena_matches": """
        match_id string, is_team_game boolean, playlist_id string,
        completion_date timestamp_ntz""",
    "match_details": """
        match_id string, player_gamertag string, player_total_kills int,
        player_total_deaths int""",
}


@dataclass(frozen=True)
class RawTables:
    """Reader for raw tables stored under ``folder`` as ``<name>.parquet`` files or directories.

    ``conditions`` maps table names to SQL filter predicates, for example to select a single batch.
    """

    spark: SparkSession
    folder: str
    conditions: Mapping[str, str] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema if none is declared."""
        reader = self.spark.read
        if name in RAW_COLUMNS:
            reader = reader.schema(RAW_COLUMNS[name])
        df = reader.parquet(f"{self.folder}/{name}.parquet")
        return df.where(self.conditions[name]) if name in self.conditions else df
