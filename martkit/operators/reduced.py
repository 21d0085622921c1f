"""Reduced fact tables: one row per key and month, with one array element per day of the month."""

import calendar
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_DAYS_IN_MONTH = 31


@dataclass(frozen=True)
class MonthlyArrays:
    """Daily count arrays keyed by non-null ``keys`` and ``month_start``, with 0 for inactive days.

    ``counts`` maps each array column to the SQL aggregate that computes its daily count.
    """

    keys: Sequence[str]
    counts: Mapping[str, str]

    def build(self, events: DataFrame, date_col: str) -> DataFrame:
        """Build the monthly arrays for every month present in the events' ``date_col``."""
        daily_count_maps = [
            F.expr(
                f"map_from_entries(collect_list((day({date_col}), {name}))) AS {name}"
            )
            for name in self.counts
        ]
        month_days_expr = "sequence(1, day(last_day(month_start)))"
        array_exprs = [
            f"transform({month_days_expr}, slot -> coalesce({name}[slot], 0)) AS {name}"
            for name in self.counts
        ]
        return (
            self._count(events, date_col)
            .groupBy(*self.keys, F.expr(f"trunc({date_col}, 'month') AS month_start"))
            .agg(*daily_count_maps)
            .selectExpr(*self.keys, "month_start", *array_exprs)
        )

    def upsert_day(
        self, month_df: DataFrame, events: DataFrame, day: date
    ) -> DataFrame:
        """Upsert one day's event counts into a month's existing rows, adding rows for new keys.

        Only that day's array element is overwritten, so days can be reloaded or loaded out of order.
        """
        days_in_month = calendar.monthrange(day.year, day.month)[1]
        array_exprs = []
        for name in self.counts:
            existing = f"coalesce(old.{name}, array_repeat(0L, {days_in_month}))"
            prefix = f"slice({existing}, 1, {day.day - 1})"
            suffix = f"slice({existing}, {day.day + 1}, size({existing}))"
            array_exprs.append(
                f"concat({prefix}, array(coalesce(new.{name}, 0)), {suffix}) AS {name}"
            )
        joined = month_df.alias("old").join(
            self._count(events).alias("new"), list(self.keys), "full"
        )
        return joined.selectExpr(
            *self.keys, f"DATE '{day.replace(day=1)}' AS month_start", *array_exprs
        )

    def _count(self, events: DataFrame, *group_cols: str) -> DataFrame:
        agg_exprs = [
            F.expr(f"{agg_sql} AS {name}") for name, agg_sql in self.counts.items()
        ]
        return events.groupBy(*self.keys, *group_cols).agg(*agg_exprs)


def aggregate_daily_totals(
    reduced_df: DataFrame,
    group_cols: Sequence[str],
    array_col: str,
    date_col: str,
    total_col: str,
) -> DataFrame:
    """Sum monthly arrays element-wise and return one row per group and date.

    Aggregating before exploding avoids multiplying the input rows by the days in the month.
    """
    sum_exprs = ", ".join(
        f"sum(get({array_col}, {index}))" for index in range(MAX_DAYS_IN_MONTH)
    )
    return (
        reduced_df.groupBy(*group_cols, "month_start")
        .agg(F.expr(f"slice(array({sum_exprs}), 1, max(size({array_col}))) AS sums"))
        .selectExpr(
            *group_cols, "month_start", f"posexplode(sums) AS (slot, {total_col})"
        )
        .selectExpr(
            *group_cols, f"date_add(month_start, slot) AS {date_col}", total_col
        )
    )
