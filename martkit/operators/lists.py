"""Skew-safe aggregation of each key's members into sorted lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.ordered import SLICE_COLUMN, split_skewed_groups


def collect_member_lists(
    df: DataFrame, keys: Sequence[str], member_col: str, into: str, *measures: Column
) -> DataFrame:
    """Collect each key's non-null ``member_col`` values into sorted arrays named ``into``.

    Most keys produce a single row. A skewed key produces several, each built by its own task.
    Concatenating them in ``list_part`` order gives the full sorted list.
    """
    df = split_skewed_groups(df, keys, member_col)
    part_expr = f"coalesce({SLICE_COLUMN}, 0L)" if SLICE_COLUMN in df.columns else "0L"
    return (
        df.withColumn("list_part", F.expr(part_expr))
        .groupBy(*keys, "list_part")
        .agg(F.expr(f"sort_array(collect_list({member_col})) AS {into}"), *measures)
    )


def concat_member_lists(array_col: str) -> Column:
    """Aggregate a key's ``collect_member_lists`` rows into one comma-separated string."""
    parts = f"collect_list((list_part, array_join({array_col}, ',') AS text))"
    return F.expr(
        f"array_join(sort_array({parts} FILTER (WHERE size({array_col}) > 0)).text, ',')"
    )
