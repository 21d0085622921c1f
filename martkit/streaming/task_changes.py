"""Maintain the task table from a CDC stream with duplicate and out-of-order changes."""

from pyspark.sql import DataFrame, SparkSession

from martkit.plans.tasks import read_live_tasks, merge_changes
from martkit.sources.warehouse import Warehouse
from martkit.streaming.files import FileStream, foreach_batch_sink

TASK_CHANGES = FileStream(
    "task_changes", "task_changes", foreach_batch_sink(merge_changes)
)


def tasks_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all changes and return the live tasks. Late changes never restore a deleted task."""
    warehouse = Warehouse.scratch(spark, data_dir)
    TASK_CHANGES.replay(warehouse)
    return read_live_tasks(warehouse)
