"""Test fact, graph and ingestion loads: reruns, audits and side outputs."""

import json
from datetime import date

import pytest

from martkit.operators.quality import DataQualityError
from martkit.plans import checks, devices, games, graph, ingest, website
from tests.compare import collect_sorted
from tests.tables import create_df, make_hit, january


def line(player_id: int, team_id: int, pts: int | None, game: int = 1) -> dict:
    return {
        "game_id": game,
        "team_id": team_id,
        "player_id": player_id,
        "team_abbreviation": f"T{team_id}",
        "pts": pts,
    }


def game(game_id: int) -> dict:
    teams = {"home_team_id": 1, "visitor_team_id": 2}
    return {"game_id": game_id, "game_date_est": january(1), "season": 2022, **teams}


def test_game_fact_load_reports_key_violations_and_is_idempotent(spark, warehouse_of):
    details = [
        line(7, 1, 10),
        line(7, 1, None),
        line(7, 1, 4, game=2),
        line(8, 1, 0, game=3),
    ]
    warehouse = warehouse_of(games=[game(1), game(2)], game_details=details)
    assert [games.load_game_facts(warehouse) for _ in range(2)] == [1, 1]
    assert collect_sorted(games.fact_table(warehouse).read().select("m_pts")) == [
        (10,),
        (4,),
    ]
    violations_df = spark.read.parquet(
        (warehouse.root / "fct_game_details_key_breaches").path
    )
    assert collect_sorted(violations_df) == [(january(1), 1, 7, 2)]


def test_reloading_one_vertex_type_preserves_other_types(warehouse_of):
    warehouse = warehouse_of(
        games=[game(1)], game_details=[line(1, 10, None), line(1, 2, None, 2)]
    )
    graph.load_game_vertices(warehouse)
    graph.load_player_vertices(warehouse)
    graph.load_game_vertices(warehouse_of(games=[game(2)]))

    vertices = graph.vertices_table(warehouse).read().collect()
    assert {
        (row.type, row.identifier): json.loads(row.properties) for row in vertices
    } == {
        ("game", "2"): {"pts_home": None, "pts_away": None, "winning_team": 2},
        ("player", "1"): {
            "player_name": None,
            "number_of_games": 2,
            "total_points": None,
            "teams": [2, 10],
        },
    }


def test_reloading_pair_edges_removes_stale_edge_types(warehouse_of):
    def read_edges() -> list[tuple]:
        edges_df = graph.edges_table(warehouse).read()
        return collect_sorted(
            edges_df.select("edge_type", "subject_identifier", "object_identifier")
        )

    warehouse = warehouse_of(game_details=[line(9, 1, 5), line(10, 2, 5)])
    graph.load_plays_on_edges(warehouse)
    graph.load_pair_edges(warehouse)
    plays_on_edges = [("plays_on", "10", "2"), ("plays_on", "9", "1")]
    assert read_edges() == [("plays_against", "10", "9"), *plays_on_edges]

    graph.load_pair_edges(warehouse_of(game_details=[line(9, 1, 5), line(10, 1, 5)]))
    assert read_edges() == [*plays_on_edges, ("shares_team", "10", "9")]


def test_strict_validation_failure_publishes_nothing(warehouse_of):
    warehouse = warehouse_of(web_events=[make_hit("a", 1), make_hit("b", 1, url=None)])
    with pytest.raises(DataQualityError, match="missing_url"):
        ingest.validate_events(warehouse, strict=True)
    assert not ingest.typed_table(warehouse).location.exists()


def test_corrected_batch_moves_from_quarantine_to_published(warehouse_of):
    def read_user_ids(get_table) -> list[tuple]:
        return collect_sorted(get_table(warehouse).read().select("user_id"))

    warehouse = warehouse_of(
        web_events=[make_hit("a", 1), make_hit("b", 2), make_hit("c", 2, host=None)]
    )
    ingest.publish_valid_batches(warehouse)
    assert (
        read_user_ids(ingest.published_table),
        read_user_ids(ingest.held_table),
    ) == ([("a",)], [("b",), ("c",)])

    ingest.publish_valid_batches(
        warehouse_of(web_events=[make_hit("b", 2), make_hit("c", 2)]), january(2)
    )
    assert read_user_ids(ingest.published_table) == [("a",), ("b",), ("c",)]
    assert read_user_ids(ingest.held_table) == []


def test_csv_load_partitions_by_month_and_overwrites_existing_data(
    warehouse_of, tmp_path
):
    for hits in (
        [make_hit("a", 5)],
        [make_hit("a", 1, event_time="2022-12-31 23:00:00")],
    ):
        warehouse = warehouse_of(web_events=hits)
        landing_dir = warehouse.export_csv("web_events", "devices")
        ingest.load_events_from_csv(warehouse, landing_dir, "month")
    stored_df = ingest.events_table(warehouse, "month").read()
    assert collect_sorted(stored_df.select("event_month")) == [(date(2022, 12, 1),)]
    assert (
        tmp_path / "warehouse" / "events_by_month" / "event_month=2022-12-01"
    ).is_dir()


def test_device_enrichment_applies_custom_function(spark, warehouse_of):
    known_devices = [{"device_id": "d1", "browser_type": "abc"}] * 2
    data_dir = warehouse_of(
        web_events=[make_hit("a", 1), make_hit(None, 1)], devices=known_devices
    ).raw.folder
    enriched_df = ingest.events_device_enrichment(
        spark, data_dir, lambda name: name[::-1]
    )
    assert collect_sorted(enriched_df.select("browser_type")) == [("cba",)]
    joined_views_df = spark.sql(
        "SELECT user_id FROM identified_events NATURAL JOIN known_devices"
    )
    assert collect_sorted(joined_views_df) == [("a",)]


def test_downstream_jobs_read_staged_usage_without_raw_hits(warehouse_of):
    devices.stage_usage(warehouse_of(web_events=[make_hit("a", 1)]), "first")
    hits = [make_hit("b", 1)] * 3 + [make_hit("b", 1, device_id="d2")]
    for _ in range(2):
        devices.stage_usage(warehouse_of(web_events=hits), "second")

    warehouse = warehouse_of()
    devices.load_device_lists(warehouse, "second")

    assert devices.read_staged_usage(warehouse, "first").count() == 1
    device_lists_df = devices.user_devices_table(warehouse).read().drop("list_part")
    assert collect_sorted(device_lists_df) == [("b", ["d1", "d2"], 3)]


def test_event_fact_reloads_by_day_and_feeds_the_mart(warehouse_of):
    website.load_event_facts(
        warehouse_of(web_events=[make_hit("a", 1), make_hit("b", 2)])
    )
    warehouse = warehouse_of(web_events=[make_hit("c", 1), make_hit("d", 2)])
    assert website.load_event_facts(warehouse, january(2)) == 0
    fact_df = website.fact_table(warehouse).read().select("user_id", "ds")
    assert collect_sorted(fact_df) == [("a", "2023-01-01"), ("d", "2023-01-02")]

    website.load_event_mart(warehouse, from_fact=True)
    mart_df = website.mart_table(warehouse).read()
    weekly_df = mart_df.where("time_grain = 'week' AND aggregation_level = 'overall'")
    expected_weeks = [(date(2022, 12, 26), 1), (january(2), 1)]
    assert collect_sorted(weekly_df.select("period_start", "m_users")) == expected_weeks


def test_corrupted_mart_fails_audit(spark, warehouse_of):
    warehouse = warehouse_of(web_events=[make_hit("a", 1)])
    checks.load_page_mart(warehouse)
    checks.audit_page_mart(warehouse, strict=True)
    table = checks.page_mart_table(warehouse)
    table.append(
        create_df(spark, [(january(1), "url", "Overall", "/x", 5, 1)], table.columns)
    )
    with pytest.raises(DataQualityError, match="'largest_value': 5"):
        checks.audit_page_mart(warehouse, strict=True)
