"""Tests for daily loads of date lists, monthly arrays and growth accounting states."""

from datetime import date

import pytest

from martkit.operators.growth import build_growth_history
from martkit.operators.quality import DataQualityError
from martkit.plans import activity, growth, monthly
from martkit.sources.tables import MissingSnapshotError
from tests.compare import collect_sorted
from tests.tables import create_df, make_hit, january


def compute_growth_states(
    spark, active_days: list[int], last_day: int, column: str
) -> list[str]:
    date_lists_df = create_df(
        spark, [([january(day) for day in active_days],)], "dates_active array<date>"
    )
    history_df = build_growth_history(date_lists_df, january(last_day)).orderBy(
        "snapshot_date"
    )
    return [row[column] for row in history_df.collect()]


def test_user_returning_after_eight_days_is_resurrected(spark):
    expected_daily = [
        "New",
        "Churned",
        *["Stale"] * 6,
        "Resurrected",
        "Retained",
        "Churned",
    ]
    assert (
        compute_growth_states(spark, [1, 9, 10], 11, "daily_active_state")
        == expected_daily
    )
    expected_weekly = ["New", *["Retained"] * 7, "Resurrected", "Retained"]
    assert (
        compute_growth_states(spark, [1, 9], 10, "weekly_active_state")
        == expected_weekly
    )


def test_weekly_state_is_churned_on_eighth_inactive_day(spark):
    expected_weekly = ["New", *["Retained"] * 7, "Churned", "Stale"]
    assert (
        compute_growth_states(spark, [1, 20], 10, "weekly_active_state")
        == expected_weekly
    )


def test_incremental_growth_loads_match_backfill(warehouse_of):
    warehouse = warehouse_of(
        web_events=[
            make_hit("a", 1),
            make_hit("a", 3),
            make_hit("b", 3),
            make_hit(None, 2),
        ]
    )
    growth.seed_growth(warehouse, date(2022, 12, 31))
    for day in (1, 2, 3, 3):
        growth.load_growth(warehouse, january(day))
    incremental_rows = collect_sorted(growth.growth_table(warehouse).read())

    growth.rebuild_growth(warehouse, january(3))
    assert incremental_rows == collect_sorted(growth.growth_table(warehouse).read())
    user_history = growth.read_user_history(warehouse, "a").collect()
    assert [row.daily_active_state for row in user_history] == [
        "New",
        "Churned",
        "Resurrected",
    ]


def test_restatement_matches_rebuild_and_is_idempotent(warehouse_of):
    late_hits = [
        make_hit(user, day, load_date=january(9))
        for user, day in [("a", 2), ("b", 1), ("c", 2)]
    ]
    warehouse = warehouse_of(
        web_events=[make_hit("a", 3), make_hit("c", 2), *late_hits]
    )
    table = growth.growth_table(warehouse)
    growth.rebuild_growth(warehouse, january(3))
    rebuilt_rows = collect_sorted(table.read())
    growth.rebuild_growth(warehouse, january(3), on_time_only=True)

    changes_df = growth.restate_growth(warehouse, january(3))

    assert collect_sorted(changes_df) == [
        *[("a", january(2), None, "New"), ("a", january(3), "New", "Retained")],
        *[("b", january(1), None, "New"), ("b", january(2), None, "Churned")],
        ("b", january(3), None, "Stale"),
    ]
    assert collect_sorted(table.read()) == rebuilt_rows
    assert growth.restate_growth(warehouse, january(3)).isEmpty()
    assert collect_sorted(table.read()) == rebuilt_rows


def test_catch_up_reloads_incomplete_partition_and_skips_completed_ones(
    warehouse_of, tmp_path
):
    warehouse = warehouse_of(
        web_events=[make_hit("a", 1), make_hit("a", 3), make_hit("b", 4)]
    )
    with pytest.raises(MissingSnapshotError):
        activity.catch_up(warehouse, january(4))
    activity.seed_activity(warehouse, january(1))
    activity.catch_up(warehouse, january(2))
    table_dir = tmp_path / "warehouse" / "users_cumulated"
    completed_files = set(table_dir.glob("*/*.parquet"))
    # Simulate the truncated file left by an interrupted load.
    (table_dir / "snapshot_date=2023-01-03").mkdir()
    (table_dir / "snapshot_date=2023-01-03" / "part-0.parquet").write_bytes(b"PAR1")

    table = activity.DATE_LIST_SPECS["users"].table(warehouse)
    assert table.read().count() == 2
    with pytest.raises(MissingSnapshotError):
        activity.load_activity(warehouse, january(4))
    assert activity.catch_up(warehouse, january(4)) == [january(3), january(4)]

    assert completed_files < set(table_dir.glob("*/*.parquet"))
    assert collect_sorted(table.snapshot(january(4)).drop("snapshot_date")) == [
        ("a", [january(3), january(1)]),
        ("b", [january(4)]),
    ]


def test_out_of_order_loads_update_correct_array_index(warehouse_of, tmp_path):
    december_hit = make_hit("old", 1, event_time="2022-12-31 10:00:00")
    warehouse = warehouse_of(
        web_events=[december_hit, make_hit("a", 3), make_hit("a", 3), make_hit("b", 1)]
    )
    monthly.rebuild_arrays(warehouse, date(2022, 12, 31))
    partition_dir = tmp_path / "warehouse" / "array_metrics" / "month_start=2022-12-01"
    december_files = set(partition_dir.iterdir())

    for day in (3, 1, 3):
        monthly.load_arrays(warehouse, january(day))

    stored_df = (
        monthly.REDUCED_FACTS["users"]
        .table(warehouse)
        .read()
        .select("user_id", "metric_array")
    )
    assert dict(stored_df.collect()) == {
        "a": [0, 0, 2] + [0] * 28,
        "b": [1] + [0] * 30,
        "old": [0] * 30 + [1],
    }
    assert set(partition_dir.iterdir()) == december_files


def test_month_with_mismatched_array_lengths_is_not_published(spark, warehouse_of):
    warehouse = warehouse_of(web_events=[make_hit("new", 2)])
    table = monthly.REDUCED_FACTS["users"].table(warehouse)
    short_array_rows = [("short", january(1), monthly.HITS_METRIC, [1, 1, 1])]
    table.replace(create_df(spark, short_array_rows, table.columns))
    with pytest.raises(DataQualityError):
        monthly.load_arrays(warehouse, january(2))
    assert collect_sorted(table.read()) == short_array_rows


def test_daily_totals_cover_every_day_of_leap_year_february(spark, warehouse_of):
    warehouse = warehouse_of(
        web_events=[make_hit("a", 1, event_time="2024-02-29 00:00:00")]
    )
    totals_df = monthly.daily_totals_from_arrays(
        spark, warehouse.raw.folder, date(2024, 3, 1)
    )
    expected = [
        ("site_hits", date(2024, 2, day), int(day == 29)) for day in range(1, 30)
    ]
    assert sorted(collect_sorted(totals_df)) == expected
