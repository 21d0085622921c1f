"""Range lookups, such as matching IP addresses to blocks, implemented as a bucketed equi-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.joins import join_dimension
from martkit.sizing import is_broadcastable

_NUM_BUCKETS = 65_536


def range_lookup(
    facts: DataFrame,
    lookup_col: str,
    ranges: DataFrame,
    low_col: str,
    high_col: str,
    max_value: int,
) -> DataFrame:
    """Enrich each fact with the attributes of the inclusive range that contains ``lookup_col``.

    Lookup values run from 0 to ``max_value``. If ranges nest or overlap, the one with the highest
    lower bound takes precedence. Unmatched facts get nulls.
    """
    bucket_width = max_value // _NUM_BUCKETS + 1
    disjoint_ranges = _split_into_disjoint_ranges(
        ranges, low_col, high_col, max_value, bucket_width
    )
    join_condition = F.expr(
        f"{lookup_col} DIV {bucket_width} = _block AND {lookup_col} >= _from AND {lookup_col} < _until"
    )
    # Splitting yields at most one disjoint range per bucket plus two per input range.
    if is_broadcastable(ranges):
        return facts.join(F.broadcast(disjoint_ranges), join_condition, "left").drop(
            "_block", "_from", "_until"
        )
    # Look up each distinct value once, and keep null keys out of the join to avoid skew.
    non_null_facts = facts.where(f"{lookup_col} IS NOT NULL")
    matches = (
        non_null_facts.select(lookup_col)
        .distinct()
        .join(disjoint_ranges, join_condition)
    )
    enriched = join_dimension(
        non_null_facts, matches.drop("_block", "_from", "_until"), [lookup_col]
    )
    return facts.where(f"{lookup_col} IS NULL").unionByName(
        enriched, allowMissingColumns=True
    )


def _split_into_disjoint_ranges(
    ranges: DataFrame, low_col: str, high_col: str, max_value: int, bucket_width: int
) -> DataFrame:
    """Split ranges into equal-width buckets, then resolve overlaps into disjoint intervals."""
    value_cols = [name for name in ranges.columns if name not in (low_col, high_col)]
    buckets = (
        ranges.selectExpr("*", f"greatest({low_col}, 0) AS _first")
        .selectExpr("*", f"least({high_col}, {max_value}) AS _last")
        .where("_first <= _last")
        .selectExpr(
            "*",
            f"explode(sequence(_first DIV {bucket_width}, _last DIV {bucket_width})) AS _block",
        )
        .selectExpr(
            "*",
            f"greatest(_first, _block * {bucket_width}) AS _start",
            f"least(_last + 1, (_block + 1) * {bucket_width}) AS _stop",
        )
        .groupBy("_block")
        .agg(
            F.collect_list(F.struct(low_col, "_start", "_stop", *value_cols)).alias(
                "spans"
            )
        )
    )
    best_match = (
        "array_max(filter(spans, span -> span._start <= _from AND _from < span._stop))"
    )
    return (
        buckets.selectExpr(
            "*", "sort_array(array_union(spans._start, spans._stop)) AS edges"
        )
        .selectExpr("*", "posexplode(edges) AS (edge, _from)")
        .where("edge + 1 < size(edges)")
        .selectExpr(
            "_block",
            "_from",
            "get(edges, edge + 1) AS _until",
            f"{best_match} AS winner",
        )
        .selectExpr(
            "_block", "_from", "_until", *(f"winner.{name}" for name in value_cols)
        )
    )
