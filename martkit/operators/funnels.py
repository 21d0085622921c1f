"""Ordered funnels: track each user's progress through a sequence of steps."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.joins import join_dimension


def compute_funnel_progress(
    events: DataFrame, user_col: str, time_col: str, steps: Mapping[str, Column]
) -> DataFrame:
    """Return one row per user and ``step`` reached, with ``entered_at`` and ``reached_at`` times.

    ``steps`` maps step names to event conditions, in funnel order. A user reaches a step at their
    earliest matching event strictly after reaching the previous step. Each step is a join and a min
    aggregate, which avoids sorting or collecting a user's events.
    """
    (first_step, is_first_step), *remaining_steps = steps.items()
    reached = (
        events.where(is_first_step)
        .groupBy(user_col)
        .agg(F.expr(f"min({time_col}) AS entered_at"))
    )
    reached = reached.selectExpr("*", "entered_at AS reached_at")
    step_dfs = [reached.withColumn("step", F.lit(first_step))]
    for step, is_step in remaining_steps:
        reached = (
            join_dimension(
                events.where(is_step).select(user_col, time_col),
                reached,
                [user_col],
                "inner",
            )
            .where(f"{time_col} > reached_at")
            .groupBy(user_col, "entered_at")
            .agg(F.expr(f"min({time_col}) AS reached_at"))
        )
        step_dfs.append(reached.withColumn("step", F.lit(step)))
    return reduce(DataFrame.unionByName, step_dfs)
