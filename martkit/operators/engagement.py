"""Daily, weekly and 28-day active users, counted exactly or estimated from daily sketches."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from martkit.operators.periods import fill_missing_dates

WEEK_DAYS = 7
MONTH_DAYS = 28
ACTIVITY_WINDOWS = {"dau": 1, "wau": WEEK_DAYS, "mau_28d": MONTH_DAYS}

# 2 ** 14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def compute_active_user_kpis(date_lists: DataFrame) -> DataFrame:
    """Compute exact active users, new users and stickiness for every date in the observed range.

    ``date_lists`` has one row per user with their distinct ``dates_active``, oldest first. Each
    window counts a user only on their latest visit, so a visit counts until the next one occurs.
    This turns distinct counts into sums of visits grouped by date and days until the next visit.
    """
    gap_sql = (
        f"least(datediff(get(dates_active, index + 1), day), {MONTH_DAYS}) AS wait"
    )
    visits = (
        date_lists.selectExpr(
            "dates_active", "posexplode(dates_active) AS (index, day)"
        )
        .groupBy("day", F.expr(gap_sql))
        .agg(F.expr("count(*) AS users"), F.expr("count_if(index = 0) AS newcomers"))
    )
    daily = _group_by_window_end(visits, "day").agg(
        *(
            F.expr(f"sum(if(age < least(wait, {days}), users, 0)) AS {name}")
            for name, days in ACTIVITY_WINDOWS.items()
        ),
        F.expr("sum(if(age = 0, newcomers, 0)) AS new_dau"),
        F.expr(f"sum(if(age < {WEEK_DAYS}, users, 0)) AS visits_in_week"),
    )
    return fill_missing_dates(daily, "event_date", observed="dau > 0").selectExpr(
        "* EXCEPT (visits_in_week)",
        "try_divide(visits_in_week, wau) AS l7",
        "try_divide(dau, wau) AS weekly_stickiness",
        "try_divide(dau, mau_28d) AS monthly_stickiness",
    )


def build_daily_sketches(events: DataFrame, date_col: str, user_col: str) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of users per day."""
    sketch_sql = f"hll_sketch_agg(xxhash64({user_col}), {SKETCH_PRECISION}) AS sketch"
    return events.groupBy(date_col).agg(F.expr(sketch_sql))


def estimate_active_users(sketches: DataFrame, date_col: str) -> DataFrame:
    """Estimate active users for every date in the observed range from ``build_daily_sketches``."""
    daily = _group_by_window_end(
        sketches.withColumnRenamed(date_col, "day"), "day"
    ).agg(
        *(
            F.expr(
                f"hll_sketch_estimate(hll_union_agg(if(age < {days}, sketch, NULL))) AS {name}"
            )
            for name, days in ACTIVITY_WINDOWS.items()
        )
    )
    return fill_missing_dates(daily, "event_date", observed="dau > 0")


def _group_by_window_end(df: DataFrame, date_col: str) -> GroupedData:
    """Group rows by each ``event_date`` whose longest window includes them, with ``age`` in days."""
    window_ends_sql = f"posexplode(sequence({date_col}, {date_col} + {MONTH_DAYS - 1})) AS (age, event_date)"
    return df.selectExpr("*", window_ends_sql).groupBy("event_date")
