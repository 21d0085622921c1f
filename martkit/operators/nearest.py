"""Nearest-match (bidirectional as-of) join that avoids a per-key cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.ordered import with_preceding_aggregates
from martkit.sources.scratch import materialize_if_large


def nearest_join(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` and ``gap`` from the same-key candidate that is nearest by ``order_col``.

    ``gap`` is the candidate's position minus the row's. Ties are broken by earliest position, then
    smallest value. Unmatched rows get nulls. The keys and the integer ``order_col`` must be
    non-null and together must be unique in ``df``. Skewed keys are processed in slices.
    """
    deduped = candidates.groupBy(*keys, order_col).agg(
        F.min(value_col).alias(value_col)
    )
    candidate_structs = deduped.select(
        *keys, order_col, F.struct(order_col, value_col).alias("_offer")
    )
    combined = df.unionByName(candidate_structs, allowMissingColumns=True)
    combined = combined.selectExpr(
        "*", f"-{order_col} AS _backwards", "_offer IS NULL AS _is_row"
    )
    for match_col, sort_col in (("_before", order_col), ("_after", "_backwards")):
        combined = materialize_if_large(combined)
        combined = with_preceding_aggregates(
            combined, keys, [sort_col, "_is_row"], latest={match_col: F.col("_offer")}
        )
    is_after_nearer = (
        f"_after.{order_col} - {order_col} < {order_col} - _before.{order_col}"
    )
    nearest = f"if(_before IS NULL OR {is_after_nearer}, _after, _before)"
    return combined.where("_is_row").selectExpr(
        *df.columns,
        f"{nearest}.{value_col} AS {value_col}",
        f"{nearest}.{order_col} - {order_col} AS gap",
    )
