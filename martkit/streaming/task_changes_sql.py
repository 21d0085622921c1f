"""DuckDB reference query for ``task_changes``, identical to the one for the batch load."""

from martkit.plans.tasks_sql import TASKS_APPLY_CHANGES

TASKS_CHANGE_STREAM = TASKS_APPLY_CHANGES
