"""Data quality checks on the raw tables. With ``strict``, failures raise ``DataQualityError``."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.parsing import IP_PATTERN, parse_day
from martkit.operators import quality
from martkit.operators.quality import (
    ColumnCheck,
    has_format,
    not_null,
    one_of,
    parses_with,
)
from martkit.operators.rollups import OVERALL_LEVEL, aggregate_levels, build_cube_levels
from martkit.plans.audit import enforce_checks
from martkit.plans.weblog import (
    ACTIONS,
    action_type,
    filter_by_event_date,
    join_device_attributes,
)
from martkit.sources.raw import RawTables
from martkit.sources.tables import Table
from martkit.sources.warehouse import Warehouse

EVENT_NAMES = (
    "page_view",
    "visited_signup",
    "signup",
    "watch_video",
    "add_to_cart",
    "purchase",
)
MAIN_HOSTS = ("www.fernwick.example",)

COLUMN_CHECKS = {
    "web_events": (
        not_null("host"),
        not_null("url"),
        not_null("event_time"),
        not_null("load_date"),
        has_format("ip", IP_PATTERN),
        parses_with("event_time", parse_day),
    ),
    "app_events": (
        not_null("user_id"),
        not_null("event_name"),
        not_null("event_ts"),
        one_of("event_name", EVENT_NAMES),
    ),
}

PRIMARY_KEYS = {
    "web_events": ("ip", "device_id", "event_time"),
    "devices": ("device_id",),
    "player_seasons": ("player_name", "season"),
    "actor_films": ("actorid", "filmid"),
    "teams": ("team_id",),
    "games": ("game_id",),
    "game_details": ("game_id", "team_id", "player_id"),
    "arena_matches": ("match_id",),
    "match_details": ("match_id", "player_gamertag"),
}


def page_mart_table(warehouse: Warehouse) -> Table:
    schema = """
        event_date date, aggregation_level string, host string, url string, hits bigint,
        users bigint"""
    return warehouse.table("daily_page_mart", schema)


def load_page_mart(warehouse: Warehouse) -> None:
    """Create or replace the mart of daily hits and users: overall, by host, by url and by both."""
    hits = filter_by_event_date(warehouse.raw.read("web_events"))
    mart = aggregate_levels(
        hits.groupBy("event_date", "user_id", "host", "url").count(),
        build_cube_levels({"host": "host", "url": "url"}),
        [F.expr("sum(count) AS hits"), F.expr("count(user_id) AS users")],
        by=["event_date"],
        member="user_id",
    )
    page_mart_table(warehouse).replace(mart)


def audit_page_mart(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Check the stored page mart for rollup consistency without rescanning the raw hits."""
    mart = page_mart_table(warehouse).read()
    return enforce_checks(
        quality.check_rollup(mart, ["event_date"], ["hits", "users"]), strict
    )


def check_event_columns(
    spark: SparkSession,
    data_dir: str,
    checks: Mapping[str, Sequence[ColumnCheck]] = COLUMN_CHECKS,
    strict: bool = False,
) -> DataFrame:
    """Count the event log rows that violate each not-null, format and allowed-value rule."""
    raw = RawTables(spark, data_dir)
    reports = [
        quality.check_columns(raw.read(name), name, rules)
        for name, rules in checks.items()
    ]
    return enforce_checks(reduce(DataFrame.union, reports), strict)


def check_primary_keys(
    spark: SparkSession,
    data_dir: str,
    keys: Mapping[str, Sequence[str]] = PRIMARY_KEYS,
    strict: bool = False,
) -> DataFrame:
    """Check that each primary key is unique and non-null, which file formats do not enforce."""
    raw = RawTables(spark, data_dir)
    reports = [
        quality.check_primary_key(raw.read(name), key).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, key in keys.items()
    ]
    return enforce_checks(reduce(DataFrame.union, reports), strict)


def check_mart_rollup(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that no finer-grained row in the page mart exceeds that day's overall totals."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_page_mart(warehouse)
    return audit_page_mart(warehouse, strict)


def check_seasonality(
    spark: SparkSession,
    data_dir: str,
    period: int = 7,
    tolerance: float = 0.5,
    strict: bool = False,
) -> DataFrame:
    """Compare daily hits with those ``period`` days earlier to detect outages and spikes."""
    hits = filter_by_event_date(RawTables(spark, data_dir).read("web_events"))
    return enforce_checks(
        quality.check_period_change(hits, "event_date", period, tolerance), strict
    )


def check_min_volume(
    spark: SparkSession,
    data_dir: str,
    subjects: Sequence[str] = (*ACTIONS, OVERALL_LEVEL),
    threshold: int = 100,
    strict: bool = False,
) -> DataFrame:
    """Check that the daily count of each expected action type exceeds ``threshold``."""
    hits = filter_by_event_date(RawTables(spark, data_dir).read("web_events"))
    hits = hits.withColumn("action", action_type(F.col("url")))
    action = F.col("action")
    conditions = {
        name: F.lit(True) if name == OVERALL_LEVEL else action == name
        for name in subjects
    }
    return enforce_checks(
        quality.check_daily_volume(hits, "event_date", conditions, threshold), strict
    )


def check_expected_share(
    spark: SparkSession,
    data_dir: str,
    hosts: Sequence[str] = MAIN_HOSTS,
    device_types: Sequence[str] | None = None,
    share: float = 0.5,
    strict: bool = False,
) -> DataFrame:
    """Check that the expected hosts and device types each exceed ``share`` of daily hits.

    If ``device_types`` is None, any non-null device type counts as expected.
    """
    raw = RawTables(spark, data_dir)
    is_main = F.col("host").isin(*hosts).alias("is_main")
    hits = (
        filter_by_event_date(raw.read("web_events"))
        .groupBy("event_date", "device_id", is_main)
        .count()
    )
    hits = join_device_attributes(hits, raw, ["device_type"])
    device_type = F.col("device_type")
    conditions = {
        "host": F.col("is_main"),
        "device": (
            device_type.isNotNull()
            if device_types is None
            else device_type.isin(*device_types)
        ),
    }
    report = quality.check_daily_share(
        hits, "event_date", conditions, share, weight="count"
    )
    return enforce_checks(report, strict)
