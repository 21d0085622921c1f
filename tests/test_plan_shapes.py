"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest

from martkit.operators.growth import build_growth_history
from martkit.plans import (
    activity,
    checks,
    devices,
    experiments,
    games,
    growth,
    journeys,
    matches,
    retention,
    traffic,
    weblog,
)
from martkit.sources.raw import RawTables
from martkit.sources.scratch import cached
from martkit.sources.warehouse import Warehouse
from tests.tables import january


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def raw(spark, sample_dir) -> RawTables:
    return RawTables(spark, sample_dir)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_date_filter_and_projection_are_pushed_down_to_scan(plan, raw):
    plan_text = plan(
        weblog.user_hits(raw, january(5), january(5)).select("user_id", "event_date")
    )
    assert (
        "GreaterThanOrEqual(event_time,2023-01-05), LessThan(event_time,2023-01-06)"
        in plan_text
    )
    assert "ReadSchema: struct<user_id:string,event_time:string>" in plan_text


def test_devices_are_broadcast_only_below_threshold(plan, raw, cramped):
    def explain_join(tables: RawTables) -> str:
        return plan(
            weblog.join_device_attributes(
                tables.read("web_events"), tables, ["os_type"]
            )
        )

    assert "SortMergeJoin" not in explain_join(raw)
    assert "SortMergeJoin" in explain_join(RawTables(cramped, raw.folder))


def test_rows_are_partially_deduplicated_before_shuffle(plan, spark, sample_dir):
    plan_text = plan(games.game_details_dedup(spark, sample_dir))
    assert "row_number(), 1, Partial" in plan_text and count_shuffles(plan_text) == 1


def test_bitmaps_and_growth_history_add_no_shuffle_to_date_lists(plan, raw):
    assert (
        count_shuffles(plan(activity.user_activity_bitmap(raw.spark, raw.folder))) == 0
    )
    assert (
        count_shuffles(
            plan(build_growth_history(growth.collect_active_dates(raw), january(31)))
        )
        == 1
    )


def test_bucketed_join_prunes_partitions_and_avoids_shuffle(plan, spark, awkward_dir):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    matches.load_matches(warehouse, buckets=2)
    plan_text = plan(
        matches.read_results_for_day(warehouse, date(2016, 1, 1), buckets=2)
    )
    assert "SortMergeJoin" in plan_text and "Exchange" not in plan_text
    assert re.search(r"PartitionFilters: .*completion_day#\d+ = 2016-01-01", plan_text)


def test_cached_aggregate_is_reused_only_inside_context_manager(plan, raw):
    with cached(devices.aggregate_device_usage(raw)) as usage_df:
        assert "InMemoryTableScan" in plan(usage_df.select("user_id"))
    assert "InMemoryTableScan" not in plan(usage_df.select("device_id"))


@pytest.mark.parametrize(
    "query",
    [journeys.journey_stats, journeys.session_page_pairs, retention.engagement_kpis],
)
def test_pair_and_rolling_window_queries_avoid_self_joins_and_python_udfs(
    plan, spark, sample_dir, query
):
    plan_text = plan(query(spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|SortMergeJoin|Python", plan_text)


@pytest.mark.parametrize(
    "query",
    [
        traffic.web_events_rollup,
        checks.check_expected_share,
        experiments.feature_gate_holdout,
        lambda *args: activity.DATE_LIST_SPECS["browsers"].as_of(
            RawTables(*args), january(31)
        ),
    ],
)
def test_hits_are_aggregated_before_first_shuffle(capsys, cramped, sample_dir, query):
    query(cramped, sample_dir).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    scan_index = next(
        index for index, line in enumerate(plan_lines) if "FileScan" in line
    )
    first_operator = next(
        line
        for line in plan_lines[scan_index::-1]
        if re.search("Exchange|Aggregate", line)
    )
    assert "web_events" in plan_lines[scan_index] and "Aggregate" in first_operator
