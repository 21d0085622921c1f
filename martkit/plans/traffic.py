"""Web traffic sources, conversion funnels and attribution.

Pages are matched by exact URL, and hits are not deduplicated. In tables with multiple aggregation
levels, rolled-up columns are labelled ``Overall`` and an unknown browser or OS is labelled ``N/A``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.labels import classify_referrer
from martkit.functions.parsing import url_origin
from martkit.operators.attribution import attribute_conversions
from martkit.operators.funnels import compute_funnel_progress
from martkit.operators.rollups import (
    OVERALL_LEVEL,
    Levels,
    aggregate_levels,
    build_cube_levels,
    build_rollup_levels,
)
from martkit.plans.weblog import (
    NOT_AVAILABLE,
    filter_by_event_date,
    user_hits,
    join_device_attributes,
)
from martkit.sources.raw import RawTables
from martkit.sources.tables import Table
from martkit.sources.warehouse import Warehouse

# Maps referrer substrings to channels, in order of precedence.
CHANNELS = {
    "fernwick": "Onsite",
    "//chirp.example": "Chirp",
    "worklink": "Worklink",
    "pixfeed": "Pixfeed",
}

KEY_PAGES = {"signup": "/signup", "contact": "/contact", "login": "/login"}
FUNNEL_PAGES = {"landed": "/", "signed_up": "/signup", "purchased": "/checkout"}
GOAL_PAGES = {"signup": "/signup", "purchase": "/checkout"}

DIMENSIONS = {"channel": "channel", "browser": "browser_type", "os": "os_type"}
DASHBOARD_LEVELS = {
    "channel_browser_os": ["channel", "browser_type", "os_type"],
    "browser": ["browser_type"],
    "os": ["os_type"],
    OVERALL_LEVEL: [],
}


def dashboard_table(warehouse: Warehouse) -> Table:
    schema = """
        aggregation_level string, channel string, browser_type string, os_type string,
        number_of_site_hits bigint, number_of_signup_visits bigint,
        number_of_contact_visits bigint, number_of_login_visits bigint, conversion_rate double"""
    return warehouse.table("web_events_dashboard", schema)


def aggregate_traffic(
    raw: RawTables, levels: Levels, channels: Mapping[str, str]
) -> DataFrame:
    """Aggregate hits, key page visits and signups per hit at each level, for known devices only.

    Hits are pre-aggregated by device and channel, so only the counts are joined and rolled up.
    """
    count_exprs = {"number_of_site_hits": "count(*)"}
    count_exprs |= {
        f"number_of_{k}_visits": f"count_if(url = '{v}')" for k, v in KEY_PAGES.items()
    }
    channel = classify_referrer(F.col("referrer"), channels).alias("channel")
    by_device = raw.read("web_events").groupBy("device_id", channel)
    by_device = by_device.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items())
    )
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in count_exprs]
    finest_grain = (
        join_device_attributes(by_device, raw, ["browser_type", "os_type"], "inner")
        .groupBy(*DIMENSIONS.values())
        .agg(*sum_exprs)
        .fillna(NOT_AVAILABLE)
    )
    totals = aggregate_levels(finest_grain, levels, sum_exprs)
    rate_expr = "number_of_signup_visits / number_of_site_hits AS conversion_rate"
    return totals.selectExpr("*", rate_expr)


def load_dashboard(
    warehouse: Warehouse, channels: Mapping[str, str] = CHANNELS
) -> None:
    """Create or replace the dashboard table."""
    dashboard_table(warehouse).replace(
        aggregate_traffic(warehouse.raw, DASHBOARD_LEVELS, channels)
    )


def web_events_dashboard(
    spark: SparkSession, data_dir: str, channels: Mapping[str, str] = CHANNELS
) -> DataFrame:
    """Build the dashboard table, pre-aggregated at four grains so charts only need to filter."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_dashboard(warehouse, channels)
    return dashboard_table(warehouse).read()


def web_events_rollup(
    spark: SparkSession, data_dir: str, channels: Mapping[str, str] = CHANNELS
) -> DataFrame:
    """Roll up traffic by channel, browser and OS, with subtotals and a grand total."""
    return aggregate_traffic(
        RawTables(spark, data_dir), build_rollup_levels(DIMENSIONS), channels
    )


def web_events_cube(
    spark: SparkSession,
    data_dir: str,
    channels: Mapping[str, str] = CHANNELS,
    hit_threshold: int = 100,
) -> DataFrame:
    """Cube traffic by channel, browser and OS, dropping groups too small for a reliable rate."""
    cube = aggregate_traffic(
        RawTables(spark, data_dir), build_cube_levels(DIMENSIONS), channels
    )
    return cube.where(f"number_of_site_hits > {hit_threshold}")


def traffic_breakdown(
    spark: SparkSession, data_dir: str, channels: Mapping[str, str] = CHANNELS
) -> DataFrame:
    """Return the hit count and share of total hits by channel and referrer origin."""
    events = RawTables(spark, data_dir).read("web_events")
    referrer = F.col("referrer")
    return (
        events.groupBy("referrer")
        .agg(F.expr("count(*) AS hits"))
        .withColumn("channel", classify_referrer(referrer, channels))
        .withColumn("origin", url_origin(referrer))
        .groupBy("channel", "origin")
        .agg(F.expr("sum(hits) AS hits"))
        .withColumn("hit_share", F.col("hits") / events.selectExpr("count(*)").scalar())
    )


def conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily signups per hit and purchases per signup. A drop can indicate a broken page."""
    return (
        filter_by_event_date(RawTables(spark, data_dir).read("web_events"))
        .groupBy("event_date")
        .agg(
            F.expr("count(*) AS hits"),
            F.expr(f"count_if(url = '{FUNNEL_PAGES['signed_up']}') AS signups"),
            F.expr(f"count_if(url = '{FUNNEL_PAGES['purchased']}') AS purchases"),
        )
        .selectExpr(
            "*",
            "signups / hits AS signup_conversion_rate",
            "try_divide(purchases, signups) AS purchase_conversion_rate",
        )
    )


def signup_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each step of the landing, signup and purchase funnel by first landing date.

    Each step must occur strictly after the previous one, but may be on a later day or follow
    visits to other pages.
    """
    steps = {step: F.col("url") == page for step, page in FUNNEL_PAGES.items()}
    return (
        compute_funnel_progress(
            user_hits(RawTables(spark, data_dir)), "user_id", "event_ts", steps
        )
        .groupBy(F.expr("CAST(entered_at AS date) AS landing_date"))
        .agg(*(F.expr(f"count_if(step = '{step}') AS {step}") for step in steps))
        .selectExpr(
            "*",
            "signed_up / landed AS signup_rate",
            "try_divide(purchased, signed_up) AS purchase_rate",
        )
    )


def conversion_attribution(
    spark: SparkSession, data_dir: str, channels: Mapping[str, str] = CHANNELS
) -> DataFrame:
    """Attribute signups and purchases to channels with first-touch, last-touch and linear models.

    Direct and onsite hits are not touchpoints. A conversion with no preceding external touchpoint
    is attributed to ``Direct``.
    """
    hits = user_hits(RawTables(spark, data_dir))
    touchpoints = hits.withColumn(
        "channel", classify_referrer(F.col("referrer"), channels)
    )
    touchpoints = touchpoints.where("channel NOT IN ('Onsite', 'Direct')")
    goals = {goal: F.col("url") == page for goal, page in GOAL_PAGES.items()}
    return attribute_conversions(hits, touchpoints, goals, fallback="Direct")
