"""Cohort retention analysis, with users grouped into cohorts by first active date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.periods import forward_fill_periods

_ACTIVE_RATIO_EXPR = "active_count / num_rows AS active_perc"


def compute_cohort_activity(date_lists: DataFrame, end_date: date) -> DataFrame:
    """Return each cohort's size and daily active users from its first date through ``end_date``.

    ``date_lists`` has one row per user with their distinct ``dates_active``. Active dates are
    aggregated first and gaps filled per cohort, so no rows are generated for inactive users.
    """
    counts = (
        date_lists.selectExpr(
            "array_min(dates_active) AS first_active_date", "dates_active"
        )
        .selectExpr("first_active_date", "explode(dates_active) AS day")
        .groupBy("first_active_date", "day")
        .agg(F.expr("count(*) AS users"))
        .selectExpr("*", "max(users) OVER (PARTITION BY first_active_date) AS num_rows")
    )
    filled = forward_fill_periods(
        counts, ["first_active_date"], "day", end_date, "snapshot_date"
    )
    return filled.selectExpr(
        "first_active_date",
        "snapshot_date",
        "if(day = snapshot_date, users, 0) AS active_count",
        "num_rows",
    ).selectExpr("*", _ACTIVE_RATIO_EXPR)


def compute_retention_by_age(
    cohorts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of ``compute_cohort_activity`` by days since the first active date."""
    cohort_age = F.expr(
        "datediff(snapshot_date, first_active_date) AS days_since_first_active"
    )
    return (
        cohorts.groupBy(*group_cols, cohort_age)
        .agg(
            F.expr("sum(active_count) AS active_count"),
            F.expr("sum(num_rows) AS num_rows"),
        )
        .selectExpr("*", _ACTIVE_RATIO_EXPR)
    )


def fit_decay(curves: DataFrame, group_cols: Sequence[str], horizon: int) -> DataFrame:
    """Fit ``retention = exp(intercept) * age ** slope`` per curve and project it to ``horizon``.

    The fit is a log-log least squares regression, so it only uses points with positive age and
    retention. Curves with fewer than two such points are dropped.
    """
    regression_args = "ln(active_perc), ln(days_since_first_active)"
    return (
        curves.where("days_since_first_active > 0 AND active_count > 0")
        .groupBy(*group_cols)
        .agg(
            F.expr("CAST(count(*) AS int) AS num_points"),
            F.expr(f"regr_intercept({regression_args}) AS intercept"),
            F.expr(f"regr_slope({regression_args}) AS slope"),
        )
        .where("num_points >= 2")
        .selectExpr(
            "*", f"exp(intercept + slope * ln({horizon})) AS projected_day_{horizon}"
        )
    )
