"""The tasks table, maintained from a CDC log of creates, partial updates and deletes.

A create requires a title and sets ``done`` to false, even if the task already exists. Changes are
applied in ``change_id`` order, regardless of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.changes import ChangeLog
from martkit.sources.keyed import KeyedTable
from martkit.sources.tables import Table
from martkit.sources.warehouse import Warehouse

TASK_LOG = ChangeLog(
    key="task_id",
    sequence="change_id",
    fields={
        "title": "title",
        "description": "coalesce(description, '')",
        "done": "false",
    },
    required="title",
)


def tasks_table(warehouse: Warehouse) -> KeyedTable:
    """Return the ``TASK_LOG`` state table, which holds every task seen, including deleted ones."""
    schema = """
        task_id bigint, title string, description string, done boolean, created_seq bigint,
        written_seq bigint, deleted_seq bigint, seen_seq bigint, title_seq bigint,
        description_seq bigint, done_seq bigint"""
    return warehouse.keyed_table("tasks", schema, "task_id")


def rejects_table(warehouse: Warehouse) -> Table:
    schema = "change_id bigint, task_id bigint, op string, reason string"
    return warehouse.table("task_rejects", schema)


def read_live_tasks(warehouse: Warehouse) -> DataFrame:
    """Return the stored tasks that have been created and are not currently deleted."""
    return TASK_LOG.live(tasks_table(warehouse).read())


def merge_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert changes into the tasks table, tolerating out-of-order and duplicate delivery."""
    tasks_table(warehouse).upsert(
        changes, lambda existing: TASK_LOG.fold(changes, existing)
    )


def load_tasks(
    warehouse: Warehouse, after: int | None = None, through: int | None = None
) -> None:
    """Merge a range of change ids from the log and record the rejected changes.

    Rejects are computed against the pre-merge table state and written first, so a run that fails
    at any point can be safely retried.
    """
    changes = warehouse.raw.read("task_changes")
    if after is not None:
        changes = changes.where(F.col("change_id") > after)
    if through is not None:
        changes = changes.where(F.col("change_id") <= through)
    tasks = tasks_table(warehouse)
    rejects = rejects_table(warehouse)
    tasks.versions.recover()
    rejected_changes = TASK_LOG.rejects(changes, tasks.read(changes))
    rejects.append(rejected_changes.join(rejects.read(), "change_id", "left_anti"))
    merge_changes(warehouse, changes)


def tasks_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change log in two batches, split at the median id, and return the live tasks."""
    warehouse = Warehouse.scratch(spark, data_dir)
    changes = warehouse.raw.read("task_changes")
    median_change_id = changes.selectExpr(
        "percentile_approx(change_id, 0.5, 100)"
    ).first()[0]
    load_tasks(warehouse, through=median_change_id)
    load_tasks(warehouse, after=median_change_id)
    return read_live_tasks(warehouse)
