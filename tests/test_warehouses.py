"""Tests for persistent warehouses: reports built only from stored tables, audits, and atomic loads."""

import random
from dataclasses import replace
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martkit.operators.quality import DataQualityError
from martkit.plans import (
    activity,
    activity_sql,
    enrolment,
    experiments_sql,
    games,
    games_sql,
    graph,
    graph_sql,
    ingest,
    ingest_sql,
    league,
    league_sql,
    monthly,
    monthly_sql,
    nightly,
    players,
    players_sql,
    retention,
    retention_sql,
    website,
)
from martkit.session import run_concurrently
from martkit.sources.tables import MissingSnapshotError
from martkit.sources.warehouse import Warehouse
from martkit.streaming import app_events, readouts
from tests.compare import assert_matches_sql, collect_sorted
from tests.tables import make_hit, january, write_tables

DAY = january(31)
GAME_ROW = {
    "game_id": 1,
    "game_date_est": DAY,
    "season": 2022,
    "home_team_id": 1,
    "visitor_team_id": 2,
}
GAME_DETAIL_ROW = {
    "game_id": 1,
    "team_id": 1,
    "player_id": 1,
    "player_name": "A",
    "pts": 3,
}


def test_website_reports_depend_only_on_stored_tables(
    spark, awkward_dir, empty_dir, tmp_path
):
    nightly.seed_nightly_tables(Warehouse.at(spark, awkward_dir, str(tmp_path)), DAY)
    warehouse = Warehouse.at(spark, empty_dir, str(tmp_path))
    for report_df, sql in [
        (activity.read_user_bitmaps(warehouse, DAY), activity_sql.USER_ACTIVITY_BITMAP),
        (
            activity.read_browser_bitmaps(warehouse, DAY),
            activity_sql.DEVICE_DATELIST_INT,
        ),
        (
            retention.read_cohort_retention(warehouse, DAY),
            retention_sql.COHORT_RETENTION,
        ),
        (retention.read_retention_curve(warehouse, DAY), retention_sql.RETENTION_CURVE),
        (
            retention.read_retention_curve(warehouse, DAY, by_weekday=True),
            retention_sql.RETENTION_BY_WEEKDAY,
        ),
        (monthly.read_daily_totals(warehouse), monthly_sql.DAILY_TOTALS_FROM_ARRAYS),
    ]:
        assert_matches_sql(report_df, sql, awkward_dir)


def test_league_reports_depend_only_on_stored_tables(
    spark, awkward_dir, empty_dir, tmp_path
):
    league.load_league(Warehouse.at(spark, awkward_dir, str(tmp_path)))
    warehouse = Warehouse.at(spark, empty_dir, str(tmp_path))
    for report_df, sql in [
        (league.build_career_summaries(warehouse), league_sql.LEAGUE_WAREHOUSE_REPORT),
        (
            players.read_first_last_ratio(warehouse, 2022),
            players_sql.PLAYERS_FIRST_LAST_RATIO,
        ),
        (games.read_absence_rate(warehouse), games_sql.PLAYER_ABSENCE_RATE),
        (graph.read_best_games(warehouse), graph_sql.GRAPH_PLAYER_BEST_GAME),
        (graph.read_pair_performance(warehouse), graph_sql.GRAPH_PAIR_PERFORMANCE),
    ]:
        assert_matches_sql(report_df, sql, awkward_dir)


def test_launch_decisions_are_computed_from_streamed_event_log(
    spark, sample_dir, empty_dir, tmp_path
):
    app_events.EVENT_LOG.replay(Warehouse.at(spark, sample_dir, str(tmp_path)))
    decisions_df = readouts.compute_launch_decisions(
        Warehouse.at(spark, empty_dir, str(tmp_path))
    )
    string_cols = {
        name: F.array_join(name, ",")
        for name in ("failed_guardrails", "improved_metrics")
    }
    assert_matches_sql(
        decisions_df.withColumns(string_cols),
        experiments_sql.GUARDRAIL_VERDICT,
        sample_dir,
    )


def test_activity_frequency_weekly_window_spans_month_boundary(spark, tmp_path):
    hits = [make_hit("a", 1, event_time="2022-12-27 00:00:00"), make_hit("b", 1)]
    hits += [make_hit("c", 1, event_time="2022-12-26 23:59:59")]
    report_df = activity.activity_frequency(
        spark, write_tables(tmp_path, web_events=hits), january(2)
    )
    assert collect_sorted(report_df) == [(1, 3, 2)]


def test_nightly_report_requires_complete_load_and_reruns_are_idempotent(warehouse_of):
    warehouse = warehouse_of(
        web_events=[
            make_hit("a", 1),
            make_hit("b", 1),
            make_hit("a", 2),
            make_hit("a", 3),
        ]
    )
    nightly.seed_nightly_tables(warehouse, january(1))
    activity.load_activity(warehouse, january(2))
    with pytest.raises(MissingSnapshotError):
        nightly.cohort_report(warehouse, january(2))
    for day in (2, 3, 2):
        nightly.run_nightly_load(warehouse, january(day))
    assert collect_sorted(nightly.cohort_report_table(warehouse).read()) == [
        (january(2), january(1), 2, 1, 2, 2, 1, 0, 3),
        (january(3), january(1), 2, 1, 2, 2, 0, 0, 4),
    ]


def test_audits_detect_missing_duplicate_and_modified_records(warehouse_of):
    warehouse = warehouse_of(web_events=[make_hit("a", 1), make_hit("b", 2)])
    website.load_event_facts(warehouse)
    nightly.seed_nightly_tables(warehouse, DAY)
    assert nightly.audit_drift(warehouse, DAY, strict=True).count() == 6

    fact_table = website.fact_table(warehouse)
    array_table = monthly.REDUCED_FACTS["users"].table(warehouse)
    date_list_table = activity.DATE_LIST_SPECS["users"].table(warehouse)
    fact_table.append(fact_table.read().where("user_id = 'a'"))
    date_list_table.merge([DAY], lambda stored_df: stored_df.where("user_id = 'a'"))
    corrupted_array = F.expr("if(user_id = 'a', array(7L), metric_array)")
    array_table.replace(array_table.read().withColumn("metric_array", corrupted_array))

    failures_df = nightly.audit_drift(warehouse, DAY).where("NOT passed").drop("passed")
    assert collect_sorted(failures_df) == [
        ("event_fact", january(1), 1, 2, 0, 1, 0),
        ("user_arrays", january(1), 1, 1, 0, 0, 1),
        ("user_datelists", january(2), 1, 0, 1, 0, 0),
    ]
    assert nightly.findings_table(warehouse).read().count() == 3
    with pytest.raises(DataQualityError):
        monthly.audit_arrays(warehouse, strict=True)


def test_history_audit_detects_overlapping_intervals(warehouse_of):
    warehouse = warehouse_of(
        player_seasons=[{"player_name": "A", "season": 2020, "pts": 1.0}]
    )
    players.rebuild_history(warehouse, 2021)
    players.audit_history(warehouse, 2021, strict=True)
    history_table = players.history_table(warehouse)
    history_table.append(history_table.read())
    with pytest.raises(DataQualityError):
        players.audit_history(warehouse, 2021, strict=True)


@pytest.mark.parametrize("load", [games.load_game_facts, league.publish_box_scores])
def test_strict_load_publishes_nothing_on_key_violation(warehouse_of, load):
    load(warehouse_of(games=[GAME_ROW], game_details=[GAME_DETAIL_ROW]), strict=True)
    id_override = {"game_id": 2}
    warehouse = warehouse_of(
        games=[GAME_ROW, GAME_ROW | id_override],
        game_details=[GAME_DETAIL_ROW, GAME_DETAIL_ROW | id_override],
    )
    with pytest.raises(DataQualityError):
        load(warehouse, strict=True)
    assert collect_sorted(games.fact_table(warehouse).read().select("dim_game_id")) == [
        (1,)
    ]


def test_failed_league_load_leaves_tables_unchanged(warehouse_of, monkeypatch):
    def failing_game_facts(raw, original_game_facts=games.game_facts):
        return original_game_facts(raw).withColumn(
            "m_pts", F.raise_error("broken").cast("int")
        )

    league.load_league(warehouse_of(games=[GAME_ROW], game_details=[GAME_DETAIL_ROW]))
    warehouse = warehouse_of(
        games=[GAME_ROW], game_details=[GAME_DETAIL_ROW | {"player_id": 2}]
    )
    monkeypatch.setattr(games, "game_facts", failing_game_facts)
    with pytest.raises(PySparkException, match="broken"):
        league.load_league(warehouse)
    assert collect_sorted(league.build_career_summaries(warehouse)) == [
        (1, "A", 3, None, 0.0, None, None)
    ]


def test_roster_upsert_preserves_variants_and_never_enrols_ineligible_users(
    warehouse_of,
):
    rng = random.Random(1)
    hits = [
        make_hit(f"u{n}", 9, device_id=rng.choice(["phone", "desk"])) for n in range(30)
    ]
    hits += [
        row | {"event_time": "2023-01-05 12:00:00", "load_date": DAY} for row in hits
    ]
    warehouse = warehouse_of(
        web_events=hits, devices=[{"device_id": "phone", "os_type": "Drovid"}]
    )
    enrolment.upsert_roster(warehouse, through=january(9))
    roster_table = enrolment.roster_table(warehouse)
    initial_rows = collect_sorted(roster_table.read().drop("enrolled_at"))

    targeting = enrolment.MOBILE_BUTTON_TARGETING
    reordered_experiment = replace(
        targeting.experiment, variants=targeting.experiment.variants[::-1]
    )
    enrolment.upsert_roster(
        warehouse, january(9), None, replace(targeting, experiment=reordered_experiment)
    )
    assert collect_sorted(roster_table.read().drop("enrolled_at")) == initial_rows
    enrolment_times_df = (
        roster_table.read()
        .where("status = 'enrolled'")
        .select("enrolled_at")
        .distinct()
    )
    assert collect_sorted(enrolment_times_df) == [(datetime(2023, 1, 5, 12),)]
    desktop_users = {row["user_id"] for row in hits if row["device_id"] == "desk"}
    assert {
        user_id for user_id, status, _ in initial_rows if status == "ineligible"
    } == desktop_users


def test_concurrent_calls_use_isolated_temp_views(spark, sample_dir, awkward_dir):
    def check_traffic_mix(data_dir: str) -> None:
        traffic_mix_df = ingest.device_traffic_mix(spark, data_dir)
        assert_matches_sql(traffic_mix_df, ingest_sql.DEVICE_TRAFFIC_MIX, data_dir)

    run_concurrently(
        spark,
        *(partial(check_traffic_mix, path) for path in [sample_dir, awkward_dir] * 3),
    )
