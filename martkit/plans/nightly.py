"""Nightly load, cohort report and drift audit for the website warehouse."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.quality import compare_entries
from martkit.plans import activity, growth, monthly, website
from martkit.plans.audit import enforce_checks
from martkit.plans.weblog import (
    ONE_DAY,
    REPORT_DAY,
    filter_by_event_date,
    days_between,
    user_hits,
)
from martkit.session import run_concurrently
from martkit.sources.scratch import materialize
from martkit.sources.tables import MissingSnapshotError, Table
from martkit.sources.warehouse import Warehouse

# Lookback window in days for each active-user metric.
ACTIVE_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau_28d": 28}


def cohort_report_table(warehouse: Warehouse) -> Table:
    schema = """
        snapshot_date date, first_active_date date, users bigint, dau bigint, wau bigint,
        mau_28d bigint, churned_users bigint, multi_browser_users bigint, month_hits bigint"""
    return warehouse.table("cohort_report", schema, "snapshot_date")


def findings_table(warehouse: Warehouse) -> Table:
    schema = """
        table_name string, event_date date, entry string, expected bigint, stored bigint,
        expected_value string, stored_value string"""
    return warehouse.table("drift_findings", schema)


def seed_nightly_tables(warehouse: Warehouse, day: date) -> None:
    """Seed the user and browser date lists, growth states and hit arrays through ``day``."""
    run_concurrently(
        warehouse.spark,
        partial(activity.seed_activity, warehouse, day, "users"),
        partial(activity.seed_activity, warehouse, day, "browsers"),
        partial(growth.seed_growth, warehouse, day),
        partial(monthly.rebuild_arrays, warehouse, day),
    )


def run_nightly_load(warehouse: Warehouse, run_date: date) -> None:
    """Incrementally load one day's hits into the four nightly tables, then write the cohort report.

    Each step overwrites only the data for ``run_date``, so an interrupted load is safe to rerun.
    """
    run_concurrently(
        warehouse.spark,
        partial(activity.load_activity, warehouse, run_date, "users"),
        partial(activity.load_activity, warehouse, run_date, "browsers"),
        partial(growth.load_growth, warehouse, run_date),
        partial(monthly.load_arrays, warehouse, run_date),
    )
    cohort_report_table(warehouse).replace_partition(
        cohort_report(warehouse, run_date), run_date
    )


def cohort_report(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Aggregate activity by first active date. All four nightly tables must cover ``run_date``."""
    hits_fact = monthly.REDUCED_FACTS["users"]
    if not hits_fact.holds(warehouse, run_date):
        raise MissingSnapshotError(f"the hit arrays do not hold {run_date}")
    idle_days = f"datediff(DATE '{run_date}', array_max(dates_active))"
    date_lists = activity.DATE_LIST_SPECS["users"].table(warehouse).snapshot(run_date)
    browsers = activity.DATE_LIST_SPECS["browsers"].table(warehouse).snapshot(run_date)
    hit_arrays = hits_fact.table(warehouse).read_partitions([run_date.replace(day=1)])
    month_to_date_expr = " + ".join(
        f"metric_array[{index}]" for index in range(run_date.day)
    )

    users = growth.growth_table(warehouse).snapshot(run_date)
    for metrics in (
        date_lists.selectExpr("user_id", f"{idle_days} AS idle_days"),
        browsers.groupBy("user_id").agg(F.expr("count(*) AS browsers")),
        hit_arrays.selectExpr("user_id", f"{month_to_date_expr} AS hits"),
    ):
        users = users.join(metrics, "user_id", "left")
    return users.groupBy("snapshot_date", "first_active_date").agg(
        F.expr("count(*) AS users"),
        *(
            F.expr(f"count_if(idle_days < {n}) AS {name}")
            for name, n in ACTIVE_WINDOW_DAYS.items()
        ),
        F.expr("count_if(daily_active_state = 'Churned') AS churned_users"),
        F.expr("count_if(browsers > 1) AS multi_browser_users"),
        F.expr("zeroifnull(sum(hits)) AS month_hits"),
    )


def audit_drift(warehouse: Warehouse, day: date, strict: bool = False) -> DataFrame:
    """Reconcile the event fact, date list snapshot and hit arrays with the hit log through ``day``.

    Mismatches are written to the findings table; the audited tables are not modified. If
    ``strict``, any mismatch raises after the findings are written.
    """
    compared = reduce(DataFrame.union, _build_drift_comparisons(warehouse, day))
    # A single aggregation counts matching entries per date and retains individual mismatches.
    is_mismatch = "expected != stored OR differs"
    finding = F.expr(
        f"if({is_mismatch}, (entry, expected_value, stored_value), NULL) AS finding"
    )
    metrics = {
        "expected_entries": "sum(expected)",
        "stored_entries": "sum(stored)",
        "missing_entries": "count_if(stored = 0)",
        "surplus_entries": "sum(greatest(stored - expected, 0))",
        "differing_entries": "count_if(differs)",
    }
    counts = compared.groupBy("table_name", "event_date", finding)
    counts = materialize(
        counts.agg(*(F.expr(f"{v} AS {k}") for k, v in metrics.items()))
    )
    findings_table(warehouse).replace(
        counts.where("finding IS NOT NULL").selectExpr(
            "*", "finding.*", "expected_entries AS expected", "stored_entries AS stored"
        )
    )
    report = counts.groupBy("table_name", "event_date").agg(
        *(F.sum(k).alias(k) for k in metrics)
    )
    passed_expr = "missing_entries + surplus_entries + differing_entries = 0 AS passed"
    return enforce_checks(report.selectExpr("*", passed_expr), strict)


def web_warehouse_nightly(
    spark: SparkSession,
    data_dir: str,
    first_day: date = REPORT_DAY - ONE_DAY,
    last_day: date = REPORT_DAY,
) -> DataFrame:
    """Seed all earlier history, run the nightly load for each day and return the cohort reports."""
    warehouse = Warehouse.scratch(spark, data_dir)
    seed_nightly_tables(warehouse, first_day - ONE_DAY)
    for run_date in days_between(first_day, last_day):
        run_nightly_load(warehouse, run_date)
    return cohort_report_table(warehouse).read()


def warehouse_drift_audit(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    last_rebuild: date = date(2023, 1, 15),
    strict: bool = False,
) -> DataFrame:
    """Report drift per date for a warehouse that missed all late-arriving hits since its rebuild."""
    warehouse = Warehouse.scratch(spark, data_dir)
    is_loaded = (
        f"load_date <= greatest(DATE '{last_rebuild}', try_cast(event_time AS date))"
    )
    filtered_warehouse = warehouse.seeing(
        "web_events", f"{is_loaded} AND event_time < '{day + ONE_DAY}'"
    )
    run_concurrently(
        spark,
        partial(website.load_event_facts, filtered_warehouse),
        partial(activity.seed_activity, filtered_warehouse, day),
        partial(monthly.rebuild_arrays, filtered_warehouse, day),
    )
    return audit_drift(warehouse, day, strict)


def _build_drift_comparisons(warehouse: Warehouse, day: date) -> list[DataFrame]:
    """Compare each audited table's entries with the expected entries derived from the hit log."""
    event_keys = ["ip", "device_id", "event_ts"]
    user_keys = ["user_id"]
    hits = filter_by_event_date(warehouse.raw.read("web_events"), last=day)
    events = hits.selectExpr("event_date", *event_keys, "user_id AS value")
    daily_hits = user_hits(warehouse.raw, last=day).groupBy("event_date", *user_keys)
    daily_hits = daily_hits.agg(F.expr("count(*) AS value"))

    facts = website.fact_table(warehouse).read().where(f"ds <= '{day}'")
    facts = facts.selectExpr(
        "*", "event_timestamp AS event_ts", "date(ds) AS event_date", "user_id AS value"
    )
    date_lists = activity.DATE_LIST_SPECS["users"].table(warehouse).snapshot(day)
    date_lists = date_lists.selectExpr(
        "user_id", "explode(dates_active) AS event_date", "'' AS value"
    )
    array_entries = monthly.REDUCED_FACTS["users"].table(warehouse).read()
    array_entries = array_entries.selectExpr(
        "user_id", "month_start", "posexplode(metric_array) AS (slot, value)"
    )
    array_entries = array_entries.withColumn(
        "event_date", F.expr("date_add(month_start, slot)")
    )
    array_entries = array_entries.where(
        f"NOT value <=> 0 AND event_date <= DATE '{day}'"
    )

    return [
        compare_entries(
            expected, stored, [*keys, "event_date"], keys is event_keys
        ).selectExpr(
            f"'{name}' AS table_name",
            "event_date",
            f"to_json(struct({', '.join(f'string({key}) AS {key}' for key in keys)})) AS entry",
            "expected",
            "stored",
            "string(expected_value)",
            "string(stored_value)",
            "differs",
        )
        for name, expected, stored, keys in (
            ("event_fact", events, facts, event_keys),
            (
                "user_datelists",
                daily_hits.withColumn("value", F.lit("")),
                date_lists,
                user_keys,
            ),
            ("user_arrays", daily_hits, array_entries, user_keys),
        )
    ]
