"""Date lists: each key's active dates, stored as one array per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateList:
    """A table with one row per non-null key and its distinct active dates in the array ``column``.

    List size is bounded by the number of calendar days, and partial aggregation emits one list per
    key from each input partition, so hot keys do not skew the shuffle.
    """

    keys: Sequence[str]
    column: str
    newest_first: bool = True

    def build(self, events: DataFrame, date_col: str) -> DataFrame:
        """Collect the distinct values of ``date_col`` into a sorted array per key."""
        dates = F.sort_array(F.collect_set(date_col), asc=not self.newest_first)
        return events.groupBy(*self.keys).agg(dates.alias(self.column))

    def extend(
        self, previous: DataFrame, events: DataFrame, date_col: str
    ) -> DataFrame:
        """Merge the event dates into the lists, retaining inactive keys and inserting new ones."""
        return self._beside(previous, events, date_col, "full").selectExpr(
            *self.keys, self._united
        )

    def changes(
        self, previous: DataFrame, events: DataFrame, date_col: str
    ) -> DataFrame:
        """Return only the lists ``extend`` would change, with the earliest new date in ``since``."""
        new_dates_sql = (
            f"array_except(new.{self.column}, coalesce(old.{self.column}, array()))"
        )
        return (
            self._beside(previous, events, date_col, "right")
            .selectExpr(
                *self.keys, self._united, f"array_min({new_dates_sql}) AS since"
            )
            .where("since IS NOT NULL")
        )

    def nest(self, date_lists: DataFrame, key: str, into: str) -> DataFrame:
        """Collapse the ``key`` column into a sorted map from its values to their date lists."""
        entries_sql = f"sort_array(collect_list(({key}, {self.column})))"
        group_keys = [name for name in self.keys if name != key]
        return date_lists.groupBy(*group_keys).agg(
            F.expr(f"map_from_entries({entries_sql}) AS {into}")
        )

    def _beside(
        self, previous: DataFrame, events: DataFrame, date_col: str, how: str
    ) -> DataFrame:
        new_lists = self.build(events, date_col)
        return previous.alias("old").join(new_lists.alias("new"), list(self.keys), how)

    @property
    def _united(self) -> str:
        arrays_sql = ", ".join(
            f"coalesce({side}.{self.column}, array())" for side in ("old", "new")
        )
        return f"sort_array(array_union({arrays_sql}), {not self.newest_first}) AS {self.column}"
