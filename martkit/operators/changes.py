"""Change data capture (CDC): apply a log of creates, partial updates and deletes to a table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.joins import join_dimension
from martkit.operators.ordered import with_preceding_aggregates

_IS_LIVE_SQL = "coalesce(created_seq > deleted_seq, created_seq IS NOT NULL)"


@dataclass(frozen=True)
class ChangeLog:
    """A CDC log whose rows have a ``key``, a unique integer ``sequence`` and an ``op``.

    A ``create`` resets the record, provided the ``required`` field is set; ``fields`` maps each
    field to the SQL expression for its non-null initial value. An ``update`` applies its non-null
    fields to an existing record, and a ``delete`` removes the record.

    For each key, the state stores every field's latest value and the sequence number that wrote it.
    Deleted keys are retained as tombstones. Every state column is a max aggregate over the log, so
    merging is idempotent and order-independent, and hot keys are pre-aggregated before the shuffle.
    """

    key: str
    sequence: str
    fields: Mapping[str, str]
    required: str

    def fold(self, changes: DataFrame, state: DataFrame | None = None) -> DataFrame:
        """Merge the changes into ``state``, or into an empty state if none is given."""
        state_rows = self._effects(changes)
        if state is not None:
            state_rows = state_rows.unionByName(state.selectExpr(*state_rows.columns))
        agg_exprs = [
            f"max_by({name}, {name}_seq)" if name in self.fields else f"max({name})"
            for name in state_rows.columns[1:]
        ]
        merged = state_rows.groupBy(self.key).agg(*map(F.expr, agg_exprs))
        return merged.toDF(*state_rows.columns)

    def live(self, state: DataFrame) -> DataFrame:
        """Return the live records, each with the sequence number of its last create or update."""
        return state.where(_IS_LIVE_SQL).selectExpr(
            self.key, *self.fields, f"written_seq AS last_{self.sequence}"
        )

    def rejects(self, changes: DataFrame, state: DataFrame) -> DataFrame:
        """Return the changes that cannot be applied to the state, each with a ``reason``.

        Unknown ops and incomplete creates are always rejected. A late-arriving update is rejected
        only if its key was never created, because the state holds no further history to check.
        """
        key_state = state.selectExpr(
            self.key, "seen_seq", "created_seq", f"{_IS_LIVE_SQL} AS was_live"
        )
        ops = changes.selectExpr(
            self.key, self.sequence, "op", f"{self._creates} AS creates"
        )
        joined = join_dimension(ops.distinct(), key_state, [self.key])
        joined = joined.selectExpr(
            "*", f"coalesce({self.sequence} <= seen_seq, false) AS is_late"
        )
        is_live_after = F.expr(
            "if(NOT is_late AND (creates OR op = 'delete'), creates, NULL)"
        )
        exists_sql = (
            "if(is_late, created_seq IS NOT NULL, coalesce(is_live, was_live, false))"
        )
        reason_sql = f"""
            CASE WHEN op NOT IN ('create', 'update', 'delete') THEN 'unknown_op'
                 WHEN op = 'create' AND NOT creates THEN 'missing_{self.required}'
                 WHEN op = 'update' AND NOT {exists_sql} THEN 'not_found'
            END"""
        return (
            with_preceding_aggregates(
                joined, [self.key], [self.sequence], latest={"is_live": is_live_after}
            )
            .selectExpr(self.sequence, self.key, "op", f"{reason_sql} AS reason")
            .where("reason IS NOT NULL")
        )

    @property
    def _creates(self) -> str:
        return f"op = 'create' AND {self.required} IS NOT NULL"

    def _effects(self, changes: DataFrame) -> DataFrame:
        """Convert each change to the state row it would produce in isolation."""
        field_exprs = [
            f"CASE WHEN {self._creates} THEN {initial} WHEN op = 'update' THEN {name} END AS {name}"
            for name, initial in self.fields.items()
        ]
        state_rows = changes.selectExpr(
            self.key,
            *field_exprs,
            f"if({self._creates}, {self.sequence}, NULL) AS created_seq",
            f"if({self._creates} OR op = 'update', {self.sequence}, NULL) AS written_seq",
            f"if(op = 'delete', {self.sequence}, NULL) AS deleted_seq",
            f"{self.sequence} AS seen_seq",
        )
        return state_rows.selectExpr(
            "*",
            *(
                f"if({name} IS NULL, NULL, seen_seq) AS {name}_seq"
                for name in self.fields
            ),
        )
