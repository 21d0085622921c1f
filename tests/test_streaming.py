"""Tests for exactly-once stream processing, including a crash between a write and its checkpoint commit."""

from datetime import datetime

import pytest

from martkit.operators.experiments import Metric, compute_user_metrics
from martkit.plans.tasks import read_live_tasks
from martkit.streaming import app_events, task_changes, web_events
from tests.compare import collect_sorted
from tests.tables import make_hit, january, write_table

NOON = datetime(2023, 1, 1, 12)


@pytest.fixture
def deliver(warehouse_of, tmp_path):
    """Return a helper that streams one file per batch, then replays the last batch to simulate a crash."""

    def run_stream(stream, *batches: list[dict]):
        warehouse = warehouse_of()
        landing_dir = tmp_path / "landing"
        for batch_id, rows in enumerate(batches):
            write_table(landing_dir / f"{batch_id}.parquet", stream.source, rows)
            stream.drain(warehouse, str(landing_dir))
        commits_dir = tmp_path / "warehouse" / "_checkpoints" / stream.name / "commits"
        for filename in (f"{len(batches) - 1}", f".{len(batches) - 1}.crc"):
            (commits_dir / filename).unlink()
        stream.drain(warehouse, str(landing_dir))
        stream.drain(warehouse, str(landing_dir))
        assert (commits_dir / f"{len(batches) - 1}").exists()
        return warehouse

    return run_stream


def make_change(change_id: int, task_id: int, op: str, **fields) -> dict:
    return {
        "change_id": change_id,
        "task_id": task_id,
        "op": op,
        "changed_at": NOON,
        **fields,
    }


def test_event_log_keeps_source_duplicates_and_is_idempotent_on_replay(deliver):
    event = {"user_id": "a", "event_name": "purchase", "event_ts": NOON}
    event["metadata"] = '{"price": "1"}'
    warehouse = deliver(app_events.EVENT_LOG, [event], [event])
    stored_df = app_events.event_log_table(warehouse).read()
    assert collect_sorted(stored_df.select("metadata")) == [({"price": "1"},)] * 2
    assert collect_sorted(
        compute_user_metrics(stored_df, [Metric("purchases", "purchase")])
    ) == [("a", 1)]


def test_clean_hits_drops_late_duplicates_and_keeps_new_late_hits(deliver):
    first_batch = [make_hit(None, 1, "12:00:00.5"), make_hit("a", 30)]
    late_batch = [
        make_hit(None, 1, "12:00:00.500", load_date=january(31)),
        make_hit("b", 1),
    ]
    stored_df = web_events.clean_hits_table(
        deliver(web_events.CLEAN_HITS, first_batch, late_batch)
    ).read()
    assert collect_sorted(stored_df.select("user_id")) == [("a",), ("b",), (None,)]


def test_unique_visitors_are_deduplicated_across_batches(deliver):
    batches = [make_hit("a", 1), make_hit("a", 2)], [
        make_hit("a", 1),
        make_hit("b", 1),
        make_hit(None, 1),
    ]
    stored_df = web_events.host_activity_table(
        deliver(web_events.HOST_ACTIVITY, *batches)
    ).read()
    counts_df = stored_df.select("event_date", "hits", "unique_visitors")
    assert collect_sorted(counts_df) == [(january(1), 3, 2), (january(2), 1, 1)]


def test_late_hit_updates_first_active_date(deliver):
    batches = [make_hit("a", 5), make_hit("a", 9), make_hit("later", 9)], [
        make_hit("a", 4),
        make_hit("a", 5),
    ]
    growth_df = web_events.user_growth(
        deliver(web_events.USER_DATES, *batches), january(5)
    )
    assert collect_sorted(growth_df) == [("a", january(4), january(5), 2, "Retained")]


def test_out_of_order_create_preserves_newer_update_and_delete(deliver):
    newer_changes = [
        make_change(3, 1, "update", done=True),
        make_change(4, 2, "delete"),
    ]
    older_changes = [
        make_change(1, 1, "create", title="kept"),
        make_change(2, 2, "create", title="gone"),
    ]
    warehouse = deliver(task_changes.TASK_CHANGES, newer_changes, older_changes)
    assert collect_sorted(read_live_tasks(warehouse)) == [(1, "kept", "", True, 3)]
