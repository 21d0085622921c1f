"""Utilities for profiling table file layout and choosing a sort order that improves compression."""

from collections.abc import Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.engagement import SKETCH_PRECISION
from martkit.operators.joins import join_dimension
from martkit.session import run_concurrently, setting
from martkit.sizing import get_task_bytes
from martkit.sources.tables import Table

# Limit concurrency because each trial writes a full copy of the table.
_MAX_CONCURRENT_TRIALS = 2

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


def list_data_files(stored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """List a table's non-empty data files with their ``size_bytes`` and ``row_count``.

    ``stored`` must be read directly from a file source. ``by`` lists its partition columns.
    """
    return (
        stored.selectExpr(
            *by, "_metadata.file_path AS path", "_metadata.file_size AS size_bytes"
        )
        .groupBy(*by, "path", "size_bytes")
        .agg(F.expr("count(*) AS row_count"))
    )


def storage_profile(
    stored: DataFrame, distinct: Sequence[str], into: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return row, file and byte counts per partition, plus a distinct count named ``into``."""
    distinct_df = stored.selectExpr(*by, *distinct).distinct()
    return (
        list_data_files(stored, by)
        .unionByName(
            distinct_df.selectExpr(*by, "true AS is_value"), allowMissingColumns=True
        )
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(row_count), 0) AS row_count"),
            F.expr(f"count(is_value) AS {into}"),
            F.expr("count(path) AS num_files"),
            F.expr("coalesce(sum(size_bytes), 0) AS size_bytes"),
        )
    )


def repartition_and_sort(df: DataFrame, by: str, sort_cols: Sequence[str]) -> DataFrame:
    """Repartition on the ``by`` column and sort within each partition.

    This is sufficient for compression and avoids the sampling pass of a global sort. The rebalance
    hint splits skewed values across tasks.
    """
    return sort_within_partitions(df.hint("rebalance", by), sort_cols)


def sort_within_partitions(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort each partition, and therefore each output file, without a shuffle."""
    return df.sortWithinPartitions(*sort_cols) if sort_cols else df


def search_sort_order(
    df: DataFrame, columns: Sequence[str], max_depth: int, table: Table
) -> dict[tuple[str, ...], int]:
    """Write the table in the best sort order found and return the size in bytes of each trial.

    The search is greedy: each step tries appending every unused column to the current best order.
    It stops at ``max_depth`` columns, or when no column reduces the size. The empty order is the
    unsorted baseline, whose files are the input to all other trials. The smallest is published.

    Each task sorts about ``spark.martkit.taskBytes`` of baseline data, regardless of table size.
    """
    spark = df.sparkSession
    split_bytes = str(min(get_task_bytes(df), spark._jconf.filesMaxPartitionBytes()))
    # A row group is the smallest unit a task can read.
    options = {"parquet.block.size": split_bytes}
    unsorted = table.stage(df, **options)
    stages = {(): unsorted}
    sizes = {(): unsorted.files.size()}

    def run_trial(order: tuple[str, ...]) -> int:
        stages[order] = table.stage(
            sort_within_partitions(unsorted.read(), order), **options
        )
        return stages[order].files.size()

    try:
        best_order = ()
        for depth in range(1, max_depth + 1):
            candidate_orders = [
                (*best_order, name) for name in columns if name not in best_order
            ]
            for batch in batched(candidate_orders, _MAX_CONCURRENT_TRIALS):
                trials = [partial(run_trial, order) for order in batch]
                with setting(spark, _MAX_PARTITION_BYTES_CONF, split_bytes):
                    sizes.update(zip(batch, run_concurrently(spark, *trials)))
                best_order = min(sizes, key=sizes.get)
                for rejected_order in stages.keys() - {(), best_order}:
                    stages.pop(rejected_order).discard()
            if len(best_order) < depth:
                break
        stages.pop(best_order).publish()
    finally:
        for stage in stages.values():
            stage.discard()
    return sizes


def build_position_index(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's row count and first and last 1-based positions, in file name order."""
    ranges = stored.selectExpr(
        *keys, "_metadata.file_path AS path", "_metadata.row_index"
    )
    ranges = ranges.groupBy("path", *keys).agg(
        F.expr("count(*) AS hits"),
        F.expr("min(row_index) AS first"),
        F.expr("max(row_index) AS last"),
    )
    # This window processes one row per file, not one per data row or key.
    directory = "regexp_replace(path, '[^/]*$', '')"
    running_count = f"sum(row_count) OVER (PARTITION BY {directory} ORDER BY path)"
    offsets = list_data_files(stored).selectExpr(
        "path", f"{running_count} - row_count + 1 AS start"
    )
    return (
        join_dimension(ranges, offsets, ["path"], "inner")
        .groupBy(*keys)
        .agg(
            F.expr("sum(hits) AS hits"),
            F.expr("min(start + first) AS first_position"),
            F.expr("max(start + last) AS last_position"),
        )
    )


def estimate_column_cardinalities(df: DataFrame) -> DataFrame:
    """Compute each column's null count and approximate distinct count in a single scan.

    ``sort_position`` ranks the columns by ascending cardinality. Sorting in that order produces
    the longest runs of equal values.
    """
    profiles = []
    for name in df.columns:
        sketch = f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {SKETCH_PRECISION})"
        profiles.append(
            f"(hll_sketch_estimate({sketch}), '{name}', count_if({name} IS NULL))"
        )
    return (
        df.selectExpr(f"sort_array(array({', '.join(profiles)})) AS profiles")
        .selectExpr("posexplode(profiles) AS (index, profile)")
        .selectExpr(
            "profile.col2 AS column_name",
            "profile.col3 AS null_count",
            "profile.col1 AS distinct_estimate",
            "index + 1 AS sort_position",
        )
    )
