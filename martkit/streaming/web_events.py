"""Streaming jobs over page hits: deduplication, host activity and user growth."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.growth import build_growth_snapshot
from martkit.operators.joins import should_range_partition, find_new_rows
from martkit.plans.growth import ACTIVE_DATES
from martkit.plans.weblog import REPORT_DAY, filter_by_event_date, filter_signed_in
from martkit.sources.keyed import KeyedTable
from martkit.sources.tables import Table
from martkit.sources.warehouse import Warehouse
from martkit.streaming.files import (
    FileStream,
    foreach_batch_sink,
    foreach_batch_sink_with_id,
)

HIT_KEY = ("event_time", "user_id", "device_id", "referrer", "host", "url", "ip")
HOST_DAY_KEY = ("host", "event_date")


def clean_hits_table(warehouse: Warehouse) -> Table:
    columns = """
        user_id string, device_id string, referrer string, host string, url string, ip string,
        event_time timestamp_ntz, event_date date"""
    return warehouse.table("clean_hits", columns, "event_date")


def host_visitors_table(warehouse: Warehouse) -> Table:
    """Return the table of visitors per host and day, with the batch each first appeared in."""
    columns = "host string, user_id string, batch_id bigint, event_date date"
    return warehouse.table("host_visitors", columns, "event_date")


def host_activity_table(warehouse: Warehouse) -> Table:
    """Return the table of daily totals per host, with the last batch that updated each row."""
    columns = """
        host string, event_date date, hits bigint, unique_visitors bigint, batch_id bigint,
        month_start date"""
    return warehouse.table("host_daily_activity", columns, "month_start")


def user_dates_table(warehouse: Warehouse) -> KeyedTable:
    columns = "user_id string, dates_active array<date>"
    return warehouse.keyed_table("user_active_dates", columns, "user_id")


def add_unseen_hits(warehouse: Warehouse, events: DataFrame) -> None:
    """Append hits that are not already stored.

    Duplicates share an event date, so only the batch's date partitions are read.
    """
    table = clean_hits_table(warehouse)
    hits = filter_by_event_date(events).withColumn("event_time", F.col("event_ts"))
    hits = hits.selectExpr(*HIT_KEY, "event_date")
    existing_df = table.read_partitions(table.partitions_of(hits))
    # Range partitioning by time co-locates duplicates and clusters dates in a single shuffle.
    use_range_partitioning = should_range_partition(hits, HIT_KEY)
    table.append(
        find_new_rows(
            hits, existing_df, hits.columns, in_ranges=use_range_partitioning
        ),
        gather=not use_range_partitioning,
    )


def update_host_activity(
    warehouse: Warehouse, events: DataFrame, batch_id: int
) -> None:
    """Add a batch's hits and new visitors to the totals for the affected hosts and days."""
    hits = filter_by_event_date(filter_signed_in(events)).where("host IS NOT NULL")
    event_dates = host_visitors_table(warehouse).partitions_of(hits)
    new_visitors = _record_visitors(warehouse, hits, event_dates, batch_id)
    increments = _aggregate_host_totals(
        hits.selectExpr(*HOST_DAY_KEY, "1L AS hits", "0L AS unique_visitors")
        .union(new_visitors.selectExpr(*HOST_DAY_KEY, "0L", "1L"))
        .withColumn("batch_id", F.lit(batch_id))
    )

    def apply_increments(existing_df: DataFrame) -> DataFrame:
        unapplied_df = increments.join(
            existing_df, [*HOST_DAY_KEY, "batch_id"], "left_anti"
        )
        return _aggregate_host_totals(existing_df.unionByName(unapplied_df))

    host_activity_table(warehouse).merge(
        sorted({day.replace(day=1) for day in event_dates}), apply_increments
    )


def update_user_dates(warehouse: Warehouse, events: DataFrame) -> None:
    """Upsert a batch's users, merging their active dates into any existing date lists."""
    hits = filter_by_event_date(filter_signed_in(events))
    user_dates_table(warehouse).upsert(
        hits, lambda existing_df: ACTIVE_DATES.extend(existing_df, hits, "event_date")
    )


def user_growth(warehouse: Warehouse, day: date) -> DataFrame:
    """Compute each user's growth state on ``day``. States change over time, so are not stored."""
    dates_through_day = F.expr(f"filter(dates_active, day -> day <= DATE '{day}')")
    user_dates = (
        user_dates_table(warehouse).read().where(f"dates_active[0] <= DATE '{day}'")
    )
    return build_growth_snapshot(
        user_dates.withColumn("dates_active", dates_through_day), day
    ).selectExpr(
        "user_id",
        "first_active_date",
        "last_active_date",
        "size(dates_active) AS active_days",
        "daily_active_state",
    )


CLEAN_HITS = FileStream("clean_hits", "web_events", foreach_batch_sink(add_unseen_hits))
HOST_ACTIVITY = FileStream(
    "host_activity", "web_events", foreach_batch_sink_with_id(update_host_activity)
)
USER_DATES = FileStream(
    "user_dates", "web_events", foreach_batch_sink(update_user_dates)
)


def web_events_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream and return each hit exactly once, however late its duplicates arrive."""
    warehouse = Warehouse.scratch(spark, data_dir)
    CLEAN_HITS.replay(warehouse)
    return clean_hits_table(warehouse).read().drop("event_date")


def host_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream and return daily hit counts and exact distinct visitor counts per host."""
    warehouse = Warehouse.scratch(spark, data_dir)
    HOST_ACTIVITY.replay(warehouse)
    return host_activity_table(warehouse).read().drop("batch_id", "month_start")


def user_growth_stream(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Replay the stream and return each user's active day count and growth state as of ``day``."""
    warehouse = Warehouse.scratch(spark, data_dir)
    USER_DATES.replay(warehouse)
    return user_growth(warehouse, day)


def _record_visitors(
    warehouse: Warehouse, hits: DataFrame, event_dates: list[date], batch_id: int
) -> DataFrame:
    """Append new visitors per host and day, and return all visitors first seen in this batch."""
    table = host_visitors_table(warehouse)
    key_columns = [*HOST_DAY_KEY, "user_id"]
    new_visitors = find_new_rows(
        hits.selectExpr(*key_columns), table.read_partitions(event_dates), key_columns
    )
    table.append(new_visitors.withColumn("batch_id", F.lit(batch_id)))
    return table.read_partitions(event_dates).where(f"batch_id = {batch_id}")


def _aggregate_host_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*HOST_DAY_KEY).agg(
        F.expr("sum(hits) AS hits"),
        F.expr("sum(unique_visitors) AS unique_visitors"),
        F.expr("max(batch_id) AS batch_id"),
        F.expr("trunc(event_date, 'month') AS month_start"),
    )
