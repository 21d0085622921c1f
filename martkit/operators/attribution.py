"""Marketing attribution: assign conversion credit to the channels that preceded each conversion."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.joins import join_dimension


def attribute_conversions(
    events: DataFrame, touches: DataFrame, goals: Mapping[str, Column], fallback: str
) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution per ``goal`` and ``channel``.

    Both inputs need ``user_id`` and ``event_ts``; ``touches`` also needs ``channel``. A user
    converts at their first event that matches a goal's condition. Distinct touches up to that time
    share the credit, with timestamp ties broken by channel. Conversions with no such touch are
    attributed to ``fallback``. Touches are aggregated per user, goal and channel before sorting.
    """
    goal_structs = [
        F.struct(
            F.lit(goal).alias("goal"),
            F.min(F.when(is_met, F.col("event_ts"))).alias("at"),
        )
        for goal, is_met in goals.items()
    ]
    goal_events = events.where(F.array_contains(F.array(*goals.values()), True))
    conversions = goal_events.groupBy("user_id").agg(
        F.array(goal_structs).alias("goals")
    )
    distinct_touches = touches.select("user_id", "event_ts", "channel").distinct()
    eligible_touches = (
        join_dimension(distinct_touches, conversions, ["user_id"], "inner")
        .selectExpr("*", "inline(goals)")
        .where("event_ts <= at")
    )
    fallback_rows = conversions.select(
        "user_id", F.inline("goals"), F.lit(fallback).alias("channel")
    )
    channel_stats = (
        eligible_touches.unionByName(
            fallback_rows.where("at IS NOT NULL"), allowMissingColumns=True
        )
        .groupBy("user_id", "goal", "channel")
        .agg(
            F.expr("count(event_ts) AS touches"),
            F.expr("min(event_ts) AS first"),
            F.expr("max(event_ts) AS last"),
        )
    )
    window_sql = "PARTITION BY user_id, goal"
    ranked_channels = channel_stats.selectExpr(
        "*",
        f"sum(touches) OVER ({window_sql}) AS total",
        f"rank() OVER ({window_sql} ORDER BY first NULLS LAST, channel) = 1 AS is_first",
        f"rank() OVER ({window_sql} ORDER BY last DESC NULLS LAST, channel DESC) = 1 AS is_last",
    )
    return (
        ranked_channels.where("touches > 0 OR total = 0")
        .groupBy("goal", "channel")
        .agg(
            F.expr("count_if(is_first) AS first_touch"),
            F.expr("count_if(is_last) AS last_touch"),
            F.expr("sum(if(total = 0, 1, touches / total)) AS even_credit"),
        )
    )
