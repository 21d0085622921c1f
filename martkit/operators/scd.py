"""Type 2 slowly changing dimensions (SCD): one row per version of a key, with a validity range."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.joins import join_dimension


@dataclass(frozen=True)
class Type2History:
    """SCD Type 2 history of the ``tracked`` columns, each version valid ``start`` through ``end``.

    Comparisons are null-safe, and a period without a row closes the version. ``untracked``
    columns never create a new version and take their value from the version's last period.
    """

    keys: Sequence[str]
    tracked: Sequence[str]
    start: str
    end: str
    untracked: Sequence[str] = ()

    def backfill(self, snapshots: DataFrame, period_col: str) -> DataFrame:
        """Build the full history from snapshots with at most one row per key and period.

        Uses gaps and islands: among rows with the same key and tracked values, the period minus
        the row number is constant across consecutive periods, so it identifies the version.
        """
        state_window = Window.partitionBy(*self.keys, *self.tracked).orderBy(period_col)
        return (
            snapshots.withColumn(
                "_span", F.col(period_col) - F.row_number().over(state_window)
            )
            .groupBy(*self.keys, *self.tracked, "_span")
            .agg(
                *(
                    F.expr(f"max_by({name}, {period_col}) AS {name}")
                    for name in self.untracked
                ),
                F.expr(f"min({period_col}) AS {self.start}"),
                F.expr(f"max({period_col}) AS {self.end}"),
            )
            .drop("_span")
        )

    def step(
        self, history: DataFrame, snapshot: DataFrame, period: object
    ) -> DataFrame:
        """Merge the snapshot for ``period`` into a history that ends at the previous period.

        Only open versions are joined; closed versions pass through without a shuffle.
        """
        current_period = F.lit(period)
        is_open = F.col(self.end) == current_period - 1
        open_df = history.where(is_open).selectExpr(*self.keys, f"{self._span} AS old")
        incoming_df = snapshot.withColumns(
            {self.start: current_period, self.end: current_period}
        )
        incoming_df = incoming_df.selectExpr(*self.keys, f"{self._span} AS new")

        equality_conditions = [f"old.{name} <=> new.{name}" for name in self.tracked]
        is_unchanged = F.expr(
            " AND ".join(["old IS NOT NULL", "new IS NOT NULL", *equality_conditions])
        )
        extended_version = F.col("new").withField(
            self.start, F.col(f"old.{self.start}")
        )
        versions = F.when(is_unchanged, F.array(extended_version)).otherwise(
            F.expr("array(old, new)")
        )
        merged_df = (
            open_df.join(incoming_df, list(self.keys), "full")
            .select(*self.keys, F.inline(versions))
            .where(f"{self.start} IS NOT NULL")
        )
        return merged_df.unionByName(
            history.where(~is_open).selectExpr(*merged_df.columns)
        )

    def as_of(self, facts: DataFrame, history: DataFrame, period_col: str) -> DataFrame:
        """Point-in-time join each fact to the version valid at its ``period_col``, or to nulls."""
        versions = history.groupBy(*self.keys).agg(
            F.expr(f"collect_list({self._span}) AS _spans")
        )
        valid_versions_expr = f"filter(_spans, s -> {period_col} >= s.{self.start} AND {period_col} <= s.{self.end})"
        return (
            join_dimension(facts, versions, self.keys)
            .withColumn("_span", F.expr(f"get({valid_versions_expr}, 0)"))
            .selectExpr(*facts.columns, "_span.*")
        )

    def with_previous(self, history: DataFrame) -> DataFrame:
        """Add the preceding version as the struct ``previous``, null for a key's first version."""
        window_spec = (
            f"PARTITION BY {', '.join(self.keys)} ORDER BY {self.start}, {self.end}"
        )
        return history.selectExpr(
            "*", f"lag({self._span}) OVER ({window_spec}) AS previous"
        )

    def check(self, history: DataFrame, dense: bool) -> DataFrame:
        """Count the versions that violate each SCD integrity rule.

        Gaps are violations only if the history was built from ``dense`` snapshots.
        """
        is_contiguous = f"{self.start} = previous.{self.end} + 1"
        equality_conditions = [f"{name} <=> previous.{name}" for name in self.tracked]
        violations = {
            "ends_before_start": f"{self.end} < {self.start}",
            "overlap": f"{self.start} <= previous.{self.end}",
            "split_without_change": " AND ".join([is_contiguous, *equality_conditions]),
        }
        if dense:
            violations["gap"] = f"{self.start} > previous.{self.end} + 1"
        stack_args = ", ".join(
            f"'{name}', count_if({condition}), count(*)"
            for name, condition in violations.items()
        )
        report = self.with_previous(history).selectExpr(
            f"stack({len(violations)}, {stack_args}) AS (check_name, observed, row_count)"
        )
        return report.selectExpr("*", "observed = 0 AS passed")

    @property
    def _span(self) -> str:
        return f"struct({', '.join([*self.tracked, *self.untracked, self.start, self.end])})"
