"""Website event fact table, enriched with country and device, and the mart built from it.

The fact table includes both anonymous and signed-in users. Hits are deduplicated by IP address,
device and timestamp, and hits without a parseable timestamp are dropped.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numbers import murmur3_hash64
from martkit.functions.parsing import parse_ip
from martkit.functions.properties import to_property_map
from martkit.operators.dedup import deduplicate_by_key
from martkit.operators.joins import should_range_partition
from martkit.operators.quality import check_rollup, raise_on_failed_checks
from martkit.operators.ranges import range_lookup
from martkit.operators.rollups import (
    MEMBER_PARTITION_COL,
    OVERALL_LEVEL,
    aggregate_levels,
    repartition_by_member,
)
from martkit.plans.audit import report_key_violations
from martkit.plans.weblog import (
    ACTIONS,
    NOT_AVAILABLE,
    action_type,
    filter_by_event_date,
    join_device_attributes,
)
from martkit.sizing import is_broadcastable
from martkit.sources.constraints import Constraints
from martkit.sources.raw import RawTables
from martkit.sources.scratch import materialize
from martkit.sources.tables import Table
from martkit.sources.warehouse import Warehouse

EVENT_KEY = ("event_ts", "ip", "device_id")
FACT_KEY = ("logged_out_user_id", "event_timestamp")

MART_GRAINS = {
    "day": "event_date",
    "week": "trunc(event_date, 'week')",
    "month": "trunc(event_date, 'month')",
}
MART_PERIOD = ("time_grain", "period_start")
MART_LEVELS = {
    "all_dims": ["dim_hostname", "dim_country", "dim_action_type"],
    "hostname": ["dim_hostname"],
    "country": ["dim_country"],
    "action_type": ["dim_action_type"],
    OVERALL_LEVEL: [],
}

_MAX_IPV4_ADDRESS = 2**32 - 1

# Approximate number of user-level rows per event, across all time grains and aggregation levels.
_MART_EXPANSION_FACTOR = 8


def fact_table(warehouse: Warehouse) -> Table:
    schema_ddl = """
        ip string, device_id string, event_timestamp timestamp_ntz, user_id string,
        logged_out_user_id bigint, dim_hostname string, dim_country string, dim_device string,
        dim_action_type string, other_properties map<string, string>, ds string"""
    constraints = Constraints(allowed={"dim_action_type": ACTIONS})
    return warehouse.table("fct_website_events", schema_ddl, "ds", constraints)


def mart_table(warehouse: Warehouse) -> Table:
    schema_ddl = """
        time_grain string, period_start date, aggregation_level string, dim_hostname string,
        dim_country string, dim_action_type string, m_events bigint, m_users bigint"""
    return warehouse.table("website_events_mart", schema_ddl)


def build_website_events(hits_df: DataFrame, raw: RawTables) -> DataFrame:
    """Deduplicate parsed hits by timestamp, IP and device, and add country and action type."""
    hits_df = hits_df.drop("event_time", "event_date", "load_date")
    tiebreak_cols = ("user_id", "host", "url", "referrer")
    order_by = [
        f"{name} NULLS LAST" for name in tiebreak_cols if name in hits_df.columns
    ]
    events_df = deduplicate_by_key(hits_df, EVENT_KEY, order_by).withColumns(
        {"address": parse_ip(F.col("ip")), "dim_action_type": action_type(F.col("url"))}
    )
    ip_ranges_df = raw.read("ip_ranges").selectExpr(
        "ip_from", "ip_to", "country AS dim_country"
    )
    enriched_df = range_lookup(
        events_df, "address", ip_ranges_df, "ip_from", "ip_to", _MAX_IPV4_ADDRESS
    )
    return enriched_df.withColumnsRenamed(
        {"event_ts": "event_timestamp", "host": "dim_hostname"}
    )


def load_event_facts(
    warehouse: Warehouse, day: date | None = None, strict: bool = False
) -> int:
    """Overwrite the fact partition for ``day``, or for all days with events if it is omitted.

    Returns the number of key violations. If ``strict``, any violation fails the load and leaves
    the table unchanged.
    """
    raw = warehouse.raw
    hits_df = filter_by_event_date(raw.read("web_events"), day, day)
    # Range partitioning by timestamp co-locates duplicates and clusters rows by day in a single
    # shuffle, provided that no later join reshuffles them.
    range_partitioned = (
        day is None
        and is_broadcastable(raw.read("ip_ranges"))
        and should_range_partition(hits_df, EVENT_KEY)
    )
    hits_df = join_device_attributes(hits_df, raw, ["device_type"])
    if range_partitioned:
        hits_df = hits_df.repartitionByRange(*EVENT_KEY)
    facts_df = build_website_events(hits_df, raw).withColumns(
        {
            "logged_out_user_id": murmur3_hash64("ip", "device_id"),
            "dim_device": F.col("device_type"),
            "other_properties": to_property_map("url", "referrer"),
            "ds": F.expr("string(date(event_timestamp))"),
        }
    )
    stage = fact_table(warehouse).stage_partitions(
        facts_df, [day] if day else [], gather=not range_partitioned
    )
    return stage.publish(
        lambda df: report_key_violations(
            warehouse, "fct_website_events", df, FACT_KEY, strict
        )
    )


def build_event_mart(events_df: DataFrame) -> DataFrame:
    """Count events and exact distinct users for every time grain and aggregation level.

    Events are pre-aggregated to one row per user, day and dimension combination, then
    repartitioned by user so that the expansion into grains and levels happens after the shuffle.
    """
    dimensions = MART_LEVELS["all_dims"]
    stack_args = ", ".join(
        f"'{grain}', {start_expr}" for grain, start_expr in MART_GRAINS.items()
    )
    user_daily_df = (
        events_df.fillna(NOT_AVAILABLE, dimensions)
        .groupBy(F.expr("date(event_timestamp) AS event_date"), "user_id", *dimensions)
        .agg(F.expr("count(*) AS events"))
    )
    user_period_df = (
        repartition_by_member(user_daily_df, "user_id", _MART_EXPANSION_FACTOR)
        .selectExpr(
            "*",
            f"stack({len(MART_GRAINS)}, {stack_args}) AS ({', '.join(MART_PERIOD)})",
        )
        .groupBy(*MART_PERIOD, "user_id", MEMBER_PARTITION_COL, *dimensions)
        .agg(F.expr("sum(events) AS events"))
    )
    measures = [F.expr("sum(events) AS m_events"), F.expr("count(user_id) AS m_users")]
    return aggregate_levels(
        user_period_df, MART_LEVELS, measures, MART_PERIOD, member="user_id"
    )


def load_event_mart(warehouse: Warehouse, from_fact: bool = False) -> None:
    """Create or replace the mart after validating that no row exceeds its period's overall total.

    If ``from_fact``, read the stored fact table instead of rebuilding events from the raw hits.
    """
    if from_fact:
        events_df = fact_table(warehouse).read()
    else:
        # The referrer is only a deduplication tiebreaker and does not affect the mart's output.
        hits_df = filter_by_event_date(warehouse.raw.read("web_events")).drop(
            "referrer"
        )
        events_df = build_website_events(hits_df, warehouse.raw)
    mart_df = materialize(build_event_mart(events_df))
    raise_on_failed_checks(check_rollup(mart_df, MART_PERIOD, ["m_events", "m_users"]))
    mart_table(warehouse).replace(mart_df)


def fct_website_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the event fact table.

    The visitor ID is a hash of IP address and device, so anonymous users also have one.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    load_event_facts(warehouse)
    facts_df = fact_table(warehouse).read()
    return facts_df.selectExpr(
        "* EXCEPT (other_properties, ds)",
        "other_properties['url'] AS prop_url",
        "other_properties['referrer'] AS prop_referrer",
        "ds",
    )


def website_events_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the mart of event and user counts.

    Distinct user counts are non-additive, so each time grain has its own rows.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    load_event_mart(warehouse)
    return mart_table(warehouse).read()
