"""Cumulative activity tables: active dates per user, browser and host, as date lists and bitmaps.

Building on the previous day's snapshot lets a monthly metric scan one day of hits instead of
thirty. Only hits from signed-in users with parseable timestamps are included. Hits are assigned
to dates by event time, regardless of arrival time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.bitmaps import is_active_within, to_bit_string, dates_to_bitmap
from martkit.operators.datelists import DateList
from martkit.plans.weblog import (
    ONE_DAY,
    REPORT_DAY,
    days_between,
    user_hits,
    join_device_attributes,
)
from martkit.sources.raw import RawTables
from martkit.sources.tables import MissingSnapshotError, SnapshotTable, Table
from martkit.sources.warehouse import Warehouse

UNKNOWN_BROWSER = "Not Provided"
ACTIVITY_WINDOW_DAYS = 28


@dataclass(frozen=True)
class DateListTableSpec:
    """Specification of a daily snapshot table of date lists.

    ``keyed`` transforms user hits into rows with the table's non-null string key columns.
    """

    name: str
    lists: DateList
    keyed: Callable[[DataFrame, RawTables], DataFrame]

    def table(self, warehouse: Warehouse) -> SnapshotTable:
        key_schema = ", ".join(f"{key} string" for key in self.lists.keys)
        schema = f"{key_schema}, {self.lists.column} array<date>, snapshot_date date"
        return warehouse.snapshots(self.name, schema, "snapshot_date")

    def as_of(self, raw: RawTables, day: date) -> DataFrame:
        """Build the date lists for the ``day`` snapshot from all hits through that day."""
        return self.lists.build(self.keyed(user_hits(raw, last=day), raw), "event_date")


def _with_browser(hits: DataFrame, raw: RawTables) -> DataFrame:
    visits = hits.select("user_id", "device_id", "event_date").distinct()
    return join_device_attributes(visits, raw, ["browser_type"]).fillna(
        {"browser_type": UNKNOWN_BROWSER}
    )


DATE_LIST_SPECS = {
    "users": DateListTableSpec(
        "users_cumulated", DateList(["user_id"], "dates_active"), lambda hits, raw: hits
    ),
    "browsers": DateListTableSpec(
        "user_devices_cumulated",
        DateList(["user_id", "browser_type"], "device_activity_datelist"),
        _with_browser,
    ),
    "hosts": DateListTableSpec(
        "hosts_cumulated",
        DateList(["host"], "host_activity_datelist"),
        lambda hits, raw: hits.where("host IS NOT NULL"),
    ),
}


def browser_map_table(warehouse: Warehouse) -> Table:
    schema = "user_id string, activity map<string, array<date>>, snapshot_date date"
    return warehouse.table("user_browser_activity", schema, "snapshot_date")


def seed_activity(warehouse: Warehouse, day: date, subject: str = "users") -> None:
    """Write the initial users, browsers or hosts snapshot that incremental loads build on."""
    spec = DATE_LIST_SPECS[subject]
    spec.table(warehouse).write_snapshot(spec.as_of(warehouse.raw, day), day)


def load_activity(warehouse: Warehouse, day: date, subject: str = "users") -> None:
    """Incrementally load a day's snapshot from its hits and the prior snapshot, which must exist."""
    spec = DATE_LIST_SPECS[subject]
    table = spec.table(warehouse)
    previous_snapshot = table.snapshot(day - ONE_DAY)
    hits = spec.keyed(user_hits(warehouse.raw, day, day), warehouse.raw)
    table.write_snapshot(spec.lists.extend(previous_snapshot, hits, "event_date"), day)


def catch_up(
    warehouse: Warehouse, end_date: date, subject: str = "users"
) -> list[date]:
    """Backfill missing daily snapshots in order through ``end_date`` and return the dates loaded.

    Safe to rerun after an interruption: completed days are skipped and an incomplete one reloaded.
    """
    table = DATE_LIST_SPECS[subject].table(warehouse)
    completed_days = {date.fromisoformat(period) for period in table.periods()}
    if not completed_days:
        raise MissingSnapshotError(
            f"{table.location.path} has no snapshot to continue from"
        )
    missing_days = [
        day
        for day in days_between(min(completed_days), end_date)
        if day not in completed_days
    ]
    for day in missing_days:
        load_activity(warehouse, day, subject)
    return missing_days


def load_browser_map(warehouse: Warehouse, day: date) -> None:
    """Write one row per user with a map from browser to active dates, as of ``day``."""
    spec = DATE_LIST_SPECS["browsers"]
    browser_maps = spec.lists.nest(
        spec.as_of(warehouse.raw, day), "browser_type", "activity"
    )
    browser_map_table(warehouse).replace_partition(browser_maps, day)


def read_user_bitmaps(warehouse: Warehouse, day: date, width: int = 32) -> DataFrame:
    """Return each user's month-to-date activity bitmap from the day's snapshot, without a shuffle.

    The most significant bit represents ``day``. ``datelist_int_28`` covers the trailing 28 days
    instead of the calendar month, so that every weekday is weighted equally.
    """
    bitmap = F.col("datelist_int")
    return (
        DATE_LIST_SPECS["users"]
        .table(warehouse)
        .snapshot(day)
        .withColumn("datelist_int", _build_month_bitmap("dates_active", day, width))
        .withColumns(
            {
                "bit_map": to_bit_string(bitmap, width),
                "dim_is_monthly_active": is_active_within(bitmap, width, width),
                "dim_is_weekly_active": is_active_within(bitmap, 7, width),
                "dim_is_daily_active": is_active_within(bitmap, 1, width),
                "datelist_int_28": dates_to_bitmap(
                    "dates_active", day, ACTIVITY_WINDOW_DAYS
                ),
            }
        )
        .drop("dates_active", "snapshot_date")
    )


def read_browser_bitmaps(warehouse: Warehouse, day: date, width: int = 32) -> DataFrame:
    """Return the month-to-date activity bitmap per user and browser from the day's snapshot."""
    spec = DATE_LIST_SPECS["browsers"]
    return (
        spec.table(warehouse)
        .snapshot(day)
        .withColumn("datelist_int", _build_month_bitmap(spec.lists.column, day, width))
        .selectExpr(
            *spec.lists.keys, "datelist_int", "bit_count(datelist_int) AS active_days"
        )
    )


def read_activity_frequency(warehouse: Warehouse, day: date) -> DataFrame:
    """Count users by their number of active days in the last 28, from the day's snapshot."""
    is_weekly_active = is_active_within(
        F.col("datelist_int_28"), 7, ACTIVITY_WINDOW_DAYS
    )
    user_bitmaps = read_user_bitmaps(warehouse, day)
    return user_bitmaps.groupBy(
        F.expr("bit_count(datelist_int_28) AS active_days")
    ).agg(
        F.expr("count(*) AS users"), F.count_if(is_weekly_active).alias("weekly_active")
    )


def users_cumulated_daily(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each user's active dates, newest first, after an incremental daily load."""
    return _load_and_read_snapshot(Warehouse.scratch(spark, data_dir), day, "users")


def user_devices_cumulated_daily(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the active dates per user and browser after an incremental daily load."""
    return _load_and_read_snapshot(Warehouse.scratch(spark, data_dir), day, "browsers")


def hosts_cumulated_daily(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the dates each host had signed-in visitors, after an incremental daily load."""
    return _load_and_read_snapshot(Warehouse.scratch(spark, data_dir), day, "hosts")


def user_devices_datelist_map(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each user's map from browser to active dates, serialized as ``browser=dates;...``."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_browser_map(warehouse, day)
    format_entry_expr = "entry -> concat(entry.key, '=', array_join(entry.value, ','))"
    browser_maps = browser_map_table(warehouse).read_partitions([day])
    return browser_maps.selectExpr(
        "user_id",
        "size(activity) AS browser_count",
        f"array_join(transform(sort_array(map_entries(activity)), {format_entry_expr}), ';') AS activity_map",
        "snapshot_date",
    )


def user_activity_bitmap(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY, width: int = 32
) -> DataFrame:
    """Return each user's month-to-date activity bitmap, with active flags derived by bit shifts."""
    return read_user_bitmaps(
        _create_seeded_warehouse(spark, data_dir, day, "users"), day, width
    )


def device_datelist_int(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY, width: int = 32
) -> DataFrame:
    """Return the month-to-date activity bitmap and active day count per user and browser."""
    return read_browser_bitmaps(
        _create_seeded_warehouse(spark, data_dir, day, "browsers"), day, width
    )


def activity_frequency(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count known users active on exactly N of the last 28 days, and how many are weekly active.

    Unlike a plain active user count, this distinguishes regular users from occasional visitors.
    """
    return read_activity_frequency(
        _create_seeded_warehouse(spark, data_dir, day, "users"), day
    )


def _create_seeded_warehouse(
    spark: SparkSession, data_dir: str, day: date, subject: str
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, data_dir)
    seed_activity(warehouse, day, subject)
    return warehouse


def _load_and_read_snapshot(warehouse: Warehouse, day: date, subject: str) -> DataFrame:
    seed_activity(warehouse, day - ONE_DAY, subject)
    load_activity(warehouse, day, subject)
    spec = DATE_LIST_SPECS[subject]
    dates_col = spec.lists.column
    return (
        spec.table(warehouse)
        .snapshot(day)
        .withColumn(dates_col, F.array_join(dates_col, ","))
    )


def _build_month_bitmap(dates_col: str, day: date, width: int) -> Column:
    return dates_to_bitmap(dates_col, day, width, days=day.day)
