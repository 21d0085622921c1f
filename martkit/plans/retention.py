"""User retention: retention curves, active user counts and return propensity.

A user is active on any date on which they have a hit with a valid timestamp. A cohort is the set
of users with the same first active date.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numbers import weekday_from_sunday
from martkit.operators.engagement import (
    estimate_active_users,
    compute_active_user_kpis,
    build_daily_sketches,
)
from martkit.operators.joins import upsert
from martkit.operators.propensity import (
    HORIZON_DAYS,
    train_return_model,
    build_user_features,
)
from martkit.operators.retention import (
    compute_cohort_activity,
    fit_decay,
    compute_retention_by_age,
)
from martkit.plans.growth import collect_active_dates, growth_table
from martkit.plans.weblog import REPORT_DAY, user_hits
from martkit.sources.raw import RawTables
from martkit.sources.scratch import materialize
from martkit.sources.tables import Table
from martkit.sources.warehouse import Warehouse

HORIZON = timedelta(days=HORIZON_DAYS)


def user_sketches_table(warehouse: Warehouse) -> Table:
    schema = "event_date date, sketch binary, month_start date"
    return warehouse.table("daily_user_sketches", schema, "month_start")


def load_sketches(warehouse: Warehouse, day: date | None = None) -> None:
    """Upsert the distinct-user sketch for ``day``, or rebuild all sketches if it is omitted."""
    table = user_sketches_table(warehouse)
    sketches = build_daily_sketches(
        user_hits(warehouse.raw, day, day), "event_date", "user_id"
    )
    sketches = sketches.selectExpr("*", "trunc(event_date, 'month') AS month_start")
    if day is None:
        table.replace(sketches)
    else:
        table.merge(
            [day.replace(day=1)],
            lambda existing: upsert(existing, sketches, ["event_date"]),
        )


def read_cohort_retention(warehouse: Warehouse, day: date) -> DataFrame:
    """Return cohort sizes and daily retention rates, reading only the day's growth snapshot."""
    return compute_cohort_activity(
        growth_table(warehouse).snapshot(day).select("dates_active"), day
    )


def read_retention_curve(
    warehouse: Warehouse, day: date, by_weekday: bool = False
) -> DataFrame:
    """Return the retention curve from the day's growth snapshot, optionally by cohort weekday."""
    cohorts = read_cohort_retention(warehouse, day)
    return (
        _retention_curve_by_weekday(cohorts)
        if by_weekday
        else compute_retention_by_age(cohorts)
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each cohort's size and its retention rate on every subsequent date."""
    return compute_cohort_activity(
        collect_active_dates(RawTables(spark, data_dir), day), day
    )


def retention_curve(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return day-N retention rates, counting only cohorts that are at least N days old."""
    return compute_retention_by_age(cohort_retention(spark, data_dir, day))


def retention_by_weekday(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the retention curve by weekday of first activity (Sunday = 0)."""
    return _retention_curve_by_weekday(cohort_retention(spark, data_dir, day))


def retention_decay_fit(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY, horizon: int = 90
) -> DataFrame:
    """Fit a power law to each weekday's retention curve and extrapolate it to day ``horizon``."""
    return fit_decay(
        retention_by_weekday(spark, data_dir, day), ["dow_activation"], horizon
    )


def engagement_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, WAU and 28-day MAU for every date, along with new users and stickiness.

    ``l7`` is the mean number of active days per weekly active user. Weekly stickiness is DAU / WAU
    and monthly stickiness is DAU / MAU.
    """
    return compute_active_user_kpis(collect_active_dates(RawTables(spark, data_dir)))


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate DAU, WAU and 28-day MAU from stored sketches of a few kilobytes each."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_sketches(warehouse)
    return estimate_active_users(user_sketches_table(warehouse).read(), "event_date")


def return_propensity_model(
    spark: SparkSession, data_dir: str, cutoff: date = REPORT_DAY - HORIZON
) -> DataFrame:
    """Predict each user's probability of returning in the week after the cutoff.

    The actual outcome is included as ``returned``. Training uses no data after the cutoff, so the
    model can be evaluated against it without leakage.
    """
    active_dates = materialize(
        collect_active_dates(RawTables(spark, data_dir), cutoff + HORIZON)
    )
    model = train_return_model(active_dates, cutoff)
    predictions = build_user_features(active_dates, [cutoff]).withColumn(
        "probability", model.probability()
    )
    return predictions.select("user_id", "days_idle", "returned", "probability")


def _retention_curve_by_weekday(cohorts: DataFrame) -> DataFrame:
    weekday = weekday_from_sunday(F.col("first_active_date"))
    return compute_retention_by_age(
        cohorts.withColumn("dow_activation", weekday), ["dow_activation"]
    )
