"""Cumulative dimensions: one snapshot per period, with a row for every entity seen to date."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.dedup import get_latest_per_key
from martkit.operators.periods import forward_fill_periods
from martkit.sizing import repartition_by_keys

# Approximate size of all snapshots, including their history arrays, as a multiple of the fact size.
_BACKFILL_GROWTH = 8


@dataclass(frozen=True)
class CumulativeHistory:
    """A dimension that stores each entity's full history as an array, oldest period first.

    Facts must have one row per key and period. ``history`` names the array column, whose elements
    hold the period and the ``measures``. ``attributes`` describe the entity and are stored once.
    """

    keys: Sequence[str]
    period: str
    attributes: Sequence[str]
    measures: Sequence[str]
    history: str

    def snapshot(self, facts: DataFrame) -> DataFrame:
        """Build the final snapshot directly, equivalent to calling ``step`` for every period."""
        attribute_aggs = [
            F.expr(f"max_by({name}, if({name} IS NULL, NULL, {self.period})) AS {name}")
            for name in self.attributes
        ]
        history_agg = F.expr(
            f"sort_array(collect_list({self._entry})) AS {self.history}"
        )
        return facts.groupBy(*self.keys).agg(*attribute_aggs, history_agg)

    def step(self, previous: DataFrame, facts: DataFrame) -> DataFrame:
        """Advance the snapshot by one period, keeping each attribute's latest non-null value."""
        current = facts.selectExpr("*", f"array({self._entry}) AS {self.history}")
        old_history = f"old.{self.history}"
        new_history = f"new.{self.history}"
        return _full_join_snapshots(previous, current, self.keys).selectExpr(
            *self.keys,
            *_coalesce_latest(self.attributes),
            f"coalesce(concat({old_history}, {new_history}), {old_history}, {new_history}) AS {self.history}",
        )

    def backfill(self, facts: DataFrame, end_period: object, into: str) -> DataFrame:
        """Build all snapshots through ``end_period`` in a single shuffle.

        The snapshot period is written to the ``into`` column. Attributes take their maximum over
        the full history, so they are identical in all of an entity's snapshots.
        """
        window = Window.partitionBy(*self.keys).orderBy(self.period)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {name: F.max(name).over(full_window) for name in self.attributes}
        columns[self.history] = F.collect_list(F.expr(self._entry)).over(running_window)
        facts = facts.where(F.col(self.period) <= F.lit(end_period))
        cumulative = repartition_by_keys(
            facts, self.keys, _BACKFILL_GROWTH
        ).withColumns(columns)
        filled = forward_fill_periods(
            cumulative, self.keys, self.period, end_period, into
        )
        return filled.selectExpr(*self.keys, *columns, into)

    def restore(
        self, snapshots: DataFrame, snapshot_period_col: str, position_col: str
    ) -> DataFrame:
        """Rebuild the facts from each key's latest snapshot, numbered from 1 in ``position_col``.

        History arrays are read only for periods that are the latest for some key, usually just one.
        """
        max_periods = snapshots.groupBy(*self.keys).agg(
            F.max(snapshot_period_col).alias(snapshot_period_col)
        )
        periods = [
            row[0]
            for row in max_periods.select(snapshot_period_col).distinct().collect()
        ]
        pruned = snapshots.where(
            F.col(snapshot_period_col).isin(periods) | F.isnull(snapshot_period_col)
        )
        latest = get_latest_per_key(
            repartition_by_keys(pruned, self.keys), self.keys, snapshot_period_col
        )
        entries = latest.selectExpr(
            *self.keys, f"posexplode({self.history}) AS (_index, _entry)"
        )
        return entries.selectExpr(
            *self.keys, "_entry.*", f"_index + 1 AS {position_col}"
        )

    @property
    def _entry(self) -> str:
        return f"struct({', '.join([self.period, *self.measures])})"


@dataclass(frozen=True)
class CumulativeLatest:
    """A dimension that stores the latest non-null value of each column in ``columns``.

    Facts must have one row per key and period. ``is_active`` indicates whether the key has a fact
    in the snapshot's period.
    """

    keys: Sequence[str]
    period: str
    columns: Sequence[str]

    def step(self, previous: DataFrame, facts: DataFrame) -> DataFrame:
        """Build the next snapshot from the previous snapshot and one period of facts."""
        return _full_join_snapshots(previous, facts, self.keys).selectExpr(
            *self.keys,
            *_coalesce_latest(self.columns),
            f"new.{self.period} IS NOT NULL AS is_active",
        )

    def backfill(self, facts: DataFrame, end_period: object, into: str) -> DataFrame:
        """Build all snapshots through ``end_period`` in one shuffle, with the period in ``into``."""
        window = Window.partitionBy(*self.keys).orderBy(self.period)
        filled = facts.withColumns(
            {name: F.last(name, True).over(window) for name in self.columns}
        )
        return forward_fill_periods(
            filled, self.keys, self.period, end_period, into
        ).selectExpr(
            *self.keys, *self.columns, f"{self.period} = {into} AS is_active", into
        )


def _full_join_snapshots(
    previous: DataFrame, current: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return previous.alias("old").join(current.alias("new"), list(keys), "full")


def _coalesce_latest(columns: Sequence[str]) -> list[str]:
    return [f"coalesce(new.{name}, old.{name}) AS {name}" for name in columns]
