"""Deduplication, top-N selection per key and duplicate key detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key by the SQL terms ``order_by``, numbered in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows from
    each input partition.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{row_number_sql} AS {rank_col}").where(
        f"{rank_col} <= {n}"
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key according to the SQL sort expressions in ``order_by``.

    Ties are broken by the non-key columns, ascending with nulls last, so the result is
    deterministic regardless of input order.
    """
    tie_breakers = [f"{name} NULLS LAST" for name in df.columns if name not in keys]
    return top_n_per_key(df, keys, [*order_by, *tie_breakers] or keys, 1, "_rank").drop(
        "_rank"
    )


def select_columns_through(df: DataFrame, last_col: str, *extra_cols: str) -> DataFrame:
    """Select the leading columns through ``last_col``, plus any ``extra_cols`` needed for ordering.

    Later columns only break ties between rows that match on these, so ``deduplicate_by_key``
    returns the same values without reading them.
    """
    return df.selectExpr(*df.columns[: df.columns.index(last_col) + 1], *extra_cols)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Return the latest row per key from a table with one row per key and period."""
    return top_n_per_key(df, keys, [f"{period_col} DESC"], 1, "_rank").drop("_rank")


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicated keys with their total (``copies``) and distinct (``versions``) row counts."""
    return (
        df.groupBy(*df.columns)
        .agg(F.expr("count(*) AS _copies"))
        .groupBy(*keys)
        .agg(F.expr("sum(_copies) AS copies"), F.expr("count(*) AS versions"))
        .where("copies > 1")
    )
