"""Size-based heuristics for broadcast joins and repartitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

TASK_BYTES_SETTING = "spark.martkit.taskBytes"
DEFAULT_TASK_BYTES = 16 << 20

# Above this task count, scheduling overhead outweighs the cost of spilling to disk.
_MAX_TASKS = 50_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without running a job.

    The estimate is based on input file sizes and does not account for filters or aggregations.
    """
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the rows stay within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rebalance_by(df: DataFrame, column: str) -> DataFrame:
    """Cluster rows by ``column`` to reduce the number of output files per value.

    The rebalance hint splits skewed partitions. Small inputs are hash-partitioned instead, because
    rebalancing would coalesce them into a single task that writes every file sequentially.
    """
    if is_broadcastable(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, column)
    return df.hint("rebalance", column)


def get_task_bytes(df: DataFrame) -> int:
    """Return the configured amount of data a task should hold in memory, in on-disk bytes."""
    return int(df.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def estimate_task_count(df: DataFrame, expansion_factor: int = 1) -> int:
    """Estimate the number of tasks needed for ``expansion_factor`` times the input size.

    Inputs of unknown size are ignored.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())]
    unknown_size = df.sparkSession._jconf.defaultSizeInBytes()
    input_bytes = sum(size for size in sizes if size < unknown_size)
    return min(
        math.ceil(expansion_factor * input_bytes / get_task_bytes(df)), _MAX_TASKS
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], expansion_factor: int = 1
) -> DataFrame:
    """Repartition by ``keys`` before a step that grows the data by about ``expansion_factor``.

    Spark sizes tasks by their input, not by how much it expands. Scaling the partition count with
    the input size keeps the data per task roughly constant.
    """
    num_tasks = estimate_task_count(df, expansion_factor)
    if num_tasks <= min(
        df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    ):
        return df.repartition(*keys)
    return df.repartition(num_tasks, *keys)
