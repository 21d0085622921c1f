"""Test change log (CDC) merges against a sequential replay of the changes."""

import pytest

from martkit.plans import tasks, tasks_sql
from martkit.sources.raw import RawTables
from martkit.sources.warehouse import Warehouse
from tests.awkward import build_edge_case_tables
from tests.compare import assert_matches_sql, collect_sorted


def replay_changes(changes: list[dict]) -> dict[int, tuple]:
    live_tasks = {}
    for change in sorted(changes, key=lambda change: change["change_id"]):
        task_id, payload = change["task_id"], (
            change["title"],
            change["description"],
            change["done"],
        )
        if change["op"] == "create" and payload[0] is not None:
            live_tasks[task_id] = (
                payload[0],
                payload[1] or "",
                False,
                change["change_id"],
            )
        elif change["op"] == "update" and task_id in live_tasks:
            merged_values = [
                old if new is None else new
                for old, new in zip(live_tasks[task_id], payload)
            ]
            live_tasks[task_id] = (*merged_values, change["change_id"])
        elif change["op"] == "delete":
            live_tasks.pop(task_id, None)
    return live_tasks


def test_merge_handles_out_of_order_and_duplicate_changes(spark, awkward_dir):
    changes_df = RawTables(spark, awkward_dir).read("task_changes")
    state_df = None
    for batch_filter in ("op = 'update'", "change_id > 0", "op != 'update'"):
        state_df = tasks.TASK_LOG.fold(changes_df.where(batch_filter), state_df)
    live_tasks = {
        task_id: tuple(values)
        for task_id, *values in collect_sorted(tasks.TASK_LOG.live(state_df))
    }
    assert live_tasks and live_tasks == replay_changes(
        build_edge_case_tables()["task_changes"]
    )


def test_failed_and_repeated_runs_do_not_duplicate_rejects(
    cramped, awkward_dir, tmp_path, monkeypatch
):
    def failing_merge(warehouse, changes):
        raise ConnectionError

    warehouse = Warehouse.at(cramped, awkward_dir, str(tmp_path))
    tasks.load_tasks(warehouse, through=0)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(tasks, "merge_changes", failing_merge)
        tasks.load_tasks(warehouse, after=0)
    tasks.load_tasks(warehouse, after=0)
    tasks.load_tasks(warehouse)

    assert_matches_sql(
        tasks.read_live_tasks(warehouse), tasks_sql.TASKS_APPLY_CHANGES, awkward_dir
    )
    assert_matches_sql(
        tasks.rejects_table(warehouse).read(), tasks_sql.TASK_REJECTS, awkward_dir
    )


def test_late_arriving_invalid_change_is_rejected(warehouse_of):
    create_change = {"change_id": 5, "task_id": 1, "op": "create", "title": "t"}
    tasks.load_tasks(warehouse_of(task_changes=[create_change]))
    warehouse = warehouse_of(
        task_changes=[create_change, {"change_id": 2, "task_id": 1, "op": "rename"}]
    )
    tasks.load_tasks(warehouse)
    assert collect_sorted(tasks.rejects_table(warehouse).read()) == [
        (2, 1, "rename", "unknown_op")
    ]
