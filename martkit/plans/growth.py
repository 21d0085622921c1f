"""Growth accounting: daily snapshots of every known user's daily and weekly activity state.

A user is New on their first active date. After that they are Retained if active on both the
snapshot date and the previous day, Resurrected if active only on the snapshot date, Churned if
active only on the previous day, and Stale otherwise. The weekly state allows seven inactive days
before a user counts as churned.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.datelists import DateList
from martkit.operators.growth import (
    build_growth_history,
    compute_growth_accounting,
    build_growth_snapshot,
)
from martkit.operators.joins import prefilter_by_hash
from martkit.plans.weblog import ONE_DAY, REPORT_DAY, days_between, user_hits
from martkit.sizing import rebalance_by, is_broadcastable, repartition_by_keys
from martkit.sources.raw import RawTables
from martkit.sources.scratch import materialize
from martkit.sources.tables import SnapshotTable
from martkit.sources.warehouse import Warehouse

ACTIVE_DATES = DateList(["user_id"], "dates_active", newest_first=False)
GROWTH_KEY = ["user_id", "snapshot_date"]

# Approximate size of the full snapshot history relative to the input hits.
_HISTORY_EXPANSION_FACTOR = 2


def growth_table(warehouse: Warehouse) -> SnapshotTable:
    schema = """
        user_id string, snapshot_date date, first_active_date date, last_active_date date,
        daily_active_state string, weekly_active_state string, dates_active array<date>"""
    return warehouse.snapshots("user_growth", schema, "snapshot_date")


def collect_active_dates(raw: RawTables, end_date: date | None = None) -> DataFrame:
    """Collect each user's active dates in ascending order, through ``end_date`` if given."""
    return ACTIVE_DATES.build(user_hits(raw, last=end_date), "event_date")


def seed_growth(warehouse: Warehouse, day: date) -> None:
    """Write the initial snapshot for incremental loads, built from all hits through ``day``."""
    snapshot = build_growth_snapshot(collect_active_dates(warehouse.raw, day), day)
    growth_table(warehouse).write_snapshot(snapshot, day)


def load_growth(warehouse: Warehouse, day: date) -> None:
    """Incrementally load one day's snapshot from the previous snapshot and that day's hits."""
    table = growth_table(warehouse)
    table.recover()
    hits = user_hits(warehouse.raw, day, day)
    date_lists = ACTIVE_DATES.extend(table.snapshot(day - ONE_DAY), hits, "event_date")
    table.write_snapshot(build_growth_snapshot(date_lists, day), day)


def rebuild_growth(warehouse: Warehouse, day: date, on_time_only: bool = False) -> None:
    """Overwrite the table with a full backfill of all snapshots through ``day``.

    ``on_time_only`` excludes hits that arrived after their event date, which reproduces the
    output of daily incremental loads.
    """
    hits = user_hits(warehouse.raw, last=day)
    if on_time_only:
        hits = hits.where("load_date <= event_date")
    date_lists = repartition_by_keys(
        ACTIVE_DATES.build(hits, "event_date"), ["user_id"], _HISTORY_EXPANSION_FACTOR
    )
    growth_table(warehouse).rebuild(build_growth_history(date_lists, day), day)


def restate_growth(
    warehouse: Warehouse, day: date, min_load_date: date | None = None
) -> DataFrame:
    """Merge late-arriving hits into the snapshots through ``day`` and return the changed states.

    Only users who gain an active date are recomputed, and only from that date on. For large
    tables, the other users' rows are rewritten without a shuffle. ``min_load_date`` limits the
    search for late hits to batches loaded on or after that date.
    """
    table = growth_table(warehouse)
    table.recover()
    late_hits = user_hits(warehouse.raw, last=day).where("load_date > event_date")
    if min_load_date:
        late_hits = late_hits.where(F.col("load_date") >= min_load_date)
    changed_date_lists = materialize(
        ACTIVE_DATES.changes(table.snapshot(day), late_hits, "event_date")
    )
    days = _get_days_to_restate(table, changed_date_lists, day)

    restated = build_growth_history(changed_date_lists, day).where(
        "snapshot_date >= since"
    )
    restated = restated.where(F.col("snapshot_date").isin(days))
    affected_users = changed_date_lists.select("user_id", "since")
    old_snapshots = table.read_partitions(days)
    is_large = not is_broadcastable(old_snapshots)
    candidates = (
        _prefilter_by_users(old_snapshots, affected_users, "left_semi")
        if is_large
        else old_snapshots
    )
    changes = materialize(_find_changed_states(candidates, affected_users, restated))

    def upsert_restated(existing: DataFrame) -> DataFrame:
        is_unaffected = "since IS NULL OR snapshot_date < since"
        unaffected = existing.join(affected_users, "user_id", "left").where(
            is_unaffected
        )
        return unaffected.unionByName(restated)

    def upsert_with_prefilter(existing: DataFrame) -> DataFrame:
        upserted = upsert_restated(
            _prefilter_by_users(existing, affected_users, "left_semi")
        ).drop("since")
        return _prefilter_by_users(existing, affected_users, "left_anti").unionByName(
            rebalance_by(upserted, "snapshot_date")
        )

    table.merge(
        days,
        upsert_with_prefilter if is_large else upsert_restated,
        gather=not is_large,
    )
    return changes


def read_user_history(warehouse: Warehouse, user_id: str) -> DataFrame:
    """Read one user's rows from the growth table, ordered by snapshot date."""
    snapshots = growth_table(warehouse).read()
    return snapshots.where(F.col("user_id") == user_id).orderBy("snapshot_date")


def growth_accounting_daily(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Seed the previous day, load ``day``, and return each user's states and active dates."""
    warehouse = Warehouse.scratch(spark, data_dir)
    seed_growth(warehouse, day - ONE_DAY)
    load_growth(warehouse, day)
    snapshot = growth_table(warehouse).snapshot(day)
    return snapshot.withColumn("dates_active", F.array_join("dates_active", ","))


def growth_accounting_backfill(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Backfill in a single run and return each user's states for every day since first activity."""
    warehouse = Warehouse.scratch(spark, data_dir)
    rebuild_growth(warehouse, day)
    snapshots = growth_table(warehouse).read()
    return snapshots.selectExpr(
        "* EXCEPT (dates_active)", "size(dates_active) AS active_days"
    )


def user_growth_lookup(
    spark: SparkSession,
    data_dir: str,
    user_id: str | None = None,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Return one user's state history for metric drill-down. Defaults to the smallest user id."""
    hits = user_hits(RawTables(spark, data_dir), last=day)
    if user_id is None:
        user_id = hits.selectExpr("min(user_id)").first()[0]
    date_lists = ACTIVE_DATES.build(
        hits.where(F.col("user_id") == user_id), "event_date"
    )
    return (
        build_growth_history(date_lists, day)
        .drop("dates_active")
        .orderBy("snapshot_date")
    )


def growth_state_counts(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the number of users in each daily state and the net growth for each day."""
    return compute_growth_accounting(
        collect_active_dates(RawTables(spark, data_dir), day), day
    )


def late_events_restatement(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Build the table without late hits, merge them in, and return the changed daily states."""
    warehouse = Warehouse.scratch(spark, data_dir)
    rebuild_growth(warehouse, day, on_time_only=True)
    return restate_growth(warehouse, day)


def _get_days_to_restate(
    table: SnapshotTable, changed_date_lists: DataFrame, end_date: date
) -> list[date]:
    """Return the affected dates that have a snapshot or precede the earliest known activity."""
    start_date = changed_date_lists.selectExpr("min(since)").first()[0]
    if start_date is None:
        return []
    first_active_date = (
        table.snapshot(end_date).selectExpr("min(first_active_date)").first()[0]
        or end_date
    )
    existing_days = set(table.periods())
    return [
        day
        for day in days_between(start_date, end_date)
        if day < first_active_date or str(day) in existing_days
    ]


def _prefilter_by_users(df: DataFrame, users: DataFrame, how: str) -> DataFrame:
    """Keep rows that may match ``users`` by id hash (``left_semi``) or the rest (``left_anti``)."""
    user_hash = F.expr("xxhash64(user_id) AS _hash")
    return prefilter_by_hash(
        df.select("*", user_hash), users.select(user_hash), "_hash", how
    ).drop("_hash")


def _find_changed_states(
    existing: DataFrame, users: DataFrame, restated: DataFrame
) -> DataFrame:
    affected = existing.join(users, "user_id", "left_semi")
    old_states = affected.selectExpr(*GROWTH_KEY, "daily_active_state AS old_state")
    new_states = restated.selectExpr(*GROWTH_KEY, "daily_active_state AS new_state")
    return old_states.join(new_states, GROWTH_KEY, "right").where(
        "NOT old_state <=> new_state"
    )
