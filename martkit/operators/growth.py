"""Growth accounting: classify users as new, retained, resurrected, churned or stale.

All functions take date lists as input: one row per user, with their distinct active dates in
``dates_active``, oldest first.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ``_gap`` is the number of days since the last active date strictly before the snapshot date.
_DAILY_STATE_SQL = """
    CASE WHEN _gap IS NULL THEN 'New'
         WHEN _is_active THEN if(_gap = 1, 'Retained', 'Resurrected')
         ELSE if(_gap = 1, 'Churned', 'Stale') END"""
_WEEKLY_STATE_SQL = """
    CASE WHEN _gap IS NULL THEN 'New'
         WHEN _gap <= 7 THEN 'Retained'
         WHEN _is_active THEN 'Resurrected'
         ELSE if(_gap = 8, 'Churned', 'Stale') END"""


def build_growth_snapshot(date_lists: DataFrame, snapshot_date: date) -> DataFrame:
    """Return each user's first and last active dates and growth states as of ``snapshot_date``.

    The input must not contain dates after ``snapshot_date``.
    """
    return _with_growth_states(
        date_lists.withColumn("snapshot_date", F.lit(snapshot_date))
    )


def build_growth_history(date_lists: DataFrame, end_date: date) -> DataFrame:
    """Build each user's daily growth snapshots from their first active date through ``end_date``.

    Rows match ``build_growth_snapshot`` and are exploded from the date lists without a shuffle.
    """
    interval_end_sql = f"least(get(dates_active, _index + 1) - 1, DATE '{end_date}')"
    user_days = (
        date_lists.selectExpr("*", "posexplode(dates_active) AS (_index, _day)")
        .where(f"_day <= DATE '{end_date}'")
        .selectExpr(
            "*", f"explode(sequence(_day, {interval_end_sql})) AS snapshot_date"
        )
        .withColumn("dates_active", F.expr("slice(dates_active, 1, _index + 1)"))
    )
    return _with_growth_states(user_days.drop("_index", "_day"))


def compute_growth_accounting(date_lists: DataFrame, end_date: date) -> DataFrame:
    """Compute user counts per daily state and net growth for every day through ``end_date``.

    Only active days are aggregated, and the inactive states are derived from them: users active the
    previous day but not retained are churned, and all other inactive known users are stale.
    """
    daily = (
        date_lists.selectExpr(
            "dates_active", "posexplode(dates_active) AS (index, day)"
        )
        .where(f"day <= DATE '{end_date}'")
        .groupBy("day")
        .agg(
            F.expr("count(*) AS active"),
            F.expr("count_if(index = 0) AS new"),
            F.expr("count_if(get(dates_active, index - 1) = day - 1) AS retained"),
        )
    )
    totals = (
        daily.selectExpr(
            "*", f"posexplode(sequence(day, DATE '{end_date}')) AS (age, snapshot_date)"
        )
        .groupBy("snapshot_date")
        .agg(
            F.expr("sum(new) AS known"),
            F.expr("sum(if(age = 0, new, 0)) AS new"),
            F.expr("sum(if(age = 0, retained, 0)) AS retained"),
            F.expr("sum(if(age = 0, active, 0)) AS active"),
            F.expr("sum(if(age = 1, active, 0)) AS active_before"),
        )
    )
    return totals.selectExpr(
        "snapshot_date",
        "new AS new_users",
        "retained AS retained_users",
        "active - new - retained AS resurrected_users",
        "active_before - retained AS churned_users",
        "known - active - (active_before - retained) AS stale_users",
        "active - active_before AS net_growth",
    )


def _with_growth_states(df: DataFrame) -> DataFrame:
    is_active_sql = "element_at(dates_active, -1) = snapshot_date"
    gap_sql = f"datediff(snapshot_date, try_element_at(dates_active, if({is_active_sql}, -2, -1)))"
    return df.selectExpr(
        "*", f"{is_active_sql} AS _is_active", f"{gap_sql} AS _gap"
    ).selectExpr(
        "* EXCEPT (_is_active, _gap)",
        "element_at(dates_active, 1) AS first_active_date",
        "element_at(dates_active, -1) AS last_active_date",
        f"{_DAILY_STATE_SQL} AS daily_active_state",
        f"{_WEEKLY_STATE_SQL} AS weekly_active_state",
    )
