"""Shared filters and joins for the web event log.

A timestamp is valid if it exactly matches ``yyyy-MM-dd HH:mm:ss``, with up to six fractional
digits, and is a real date and time. Timestamps are in UTC and are stored without a time zone.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.labels import first_matching_label
from martkit.functions.parsing import TIME_PATTERN
from martkit.operators.joins import join_dimension
from martkit.sources.raw import RawTables

# Default run date for daily loads and reports.
REPORT_DAY = date(2023, 1, 31)
ONE_DAY = timedelta(days=1)

NOT_AVAILABLE = "N/A"

ACTIONS = ("hit-landing-page", "sign-up", "watch-video", "other")


def days_between(first: date, last: date) -> list[date]:
    """Return the dates from ``first`` to ``last``, inclusive."""
    return [first + offset * ONE_DAY for offset in range((last - first).days + 1)]


def action_type(url: Column) -> Column:
    """Classify a URL as one of ``ACTIONS``."""
    conditions = [url == "/", url == "/signup", url.startswith("/watch/")]
    return first_matching_label(zip(ACTIONS, conditions), ACTIONS[-1])


def filter_by_event_date(
    events: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return the hits with a valid timestamp from ``first`` to ``last``, inclusive.

    Adds ``event_ts`` and ``event_date``. Valid timestamps sort lexicographically, so the range
    filter is applied to the raw string column, where predicate pushdown can skip Parquet row groups.
    """
    raw_event_time = F.col("event_time")
    if first:
        events = events.where(raw_event_time >= first.isoformat())
    if last:
        events = events.where(raw_event_time < (last + ONE_DAY).isoformat())
    parsed = events.where(raw_event_time.rlike(TIME_PATTERN)).selectExpr(
        "*",
        "try_cast(event_time AS timestamp_ntz) AS event_ts",
        "try_cast(event_time AS date) AS event_date",
    )
    return parsed.where("event_date IS NOT NULL")


def filter_signed_in(events: DataFrame) -> DataFrame:
    """Return the hits from signed-in users."""
    return events.where("user_id IS NOT NULL")


def user_hits(
    raw: RawTables, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return signed-in hits with valid timestamps, which define "active" in all activity tables."""
    return filter_by_event_date(filter_signed_in(raw.read("web_events")), first, last)


def join_device_attributes(
    events: DataFrame, raw: RawTables, attributes: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join device attributes to hits, deduplicating the device rows first to avoid fan-out."""
    devices = raw.read("devices").select("device_id", *attributes).distinct()
    return join_dimension(events, devices, ["device_id"], how)


def filter_known_devices(events: DataFrame, raw: RawTables) -> DataFrame:
    """Return the hits whose ``device_id`` exists in the devices table."""
    return join_dimension(
        events, raw.read("devices").select("device_id"), ["device_id"], "left_semi"
    )
