"""Test that large loads minimise shuffles and keep task sizes bounded as the input grows."""

import re

import pytest
from pyspark.sql import functions as F

from martkit.operators.layout import list_data_files
from martkit.operators.quality import compare_entries
from martkit.plans import checks, growth, layout, players, weblog, website
from martkit.sources.tables import Stage, Table
from martkit.sources.warehouse import Warehouse
from martkit.streaming import web_events
from tests.tables import make_hit, january, write_tables

HITS, USERS, DAYS = 20_000, 2_000, 20


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write synthetic hits, including one late-arriving hit, and player seasons.

    Each user is active every other day, and each player has 3 seasons.
    """
    hits = [
        make_hit(
            f"u{n % USERS}", 1 + n * DAYS // HITS, f"12:00:00.{n:06}", url=f"/{n % 3}"
        )
        for n in range(HITS)
    ]
    hits[0]["load_date"] = january(DAYS)
    seasons = [
        {"player_name": f"p{n}", "season": season, "pts": n / season}
        for n in range(USERS)
        for season in (2018, 2019, 2021)
    ]
    return write_tables(
        tmp_path_factory.mktemp("large"), web_events=hits, player_seasons=seasons
    )


@pytest.fixture
def warehouse(spark, data_dir, tmp_path) -> Warehouse:
    """Return a warehouse with size thresholds so low that only empty tables count as small."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    session.conf.set("spark.martkit.taskBytes", "32768")
    return Warehouse.at(session, data_dir, str(tmp_path))


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the DataFrame passed to each staged write, in call order."""
    written_dfs = []
    original_write = Table._write_stage

    def spy_write_stage(table, df, *args, **kwargs):
        written_dfs.append(df)
        return original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_write_stage", spy_write_stage)
    return written_dfs


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_types(plan: str, column: str) -> list[str]:
    """Return the partitioning type of each shuffle whose keys include the column."""
    return re.findall(rf"Exchange (\w+)partitioning\(.*\b{column}#", plan)


def max_partition_share(df) -> float:
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_page_mart_expands_users_across_aggregation_levels_in_small_tasks(
    warehouse, written, plan
):
    checks.load_page_mart(warehouse)
    plan_text = plan(written[0])
    assert len(get_shuffle_types(plan_text, "user_id")) == 1
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan_text)[1]) > 8
    overall_df = (
        checks.page_mart_table(warehouse).read().where("aggregation_level = 'overall'")
    )
    assert (
        overall_df.select("hits", "users").collect()
        == [(HITS // DAYS, USERS // 2)] * DAYS
    )


def test_event_mart_does_not_shuffle_users_per_grain_and_level(warehouse, plan):
    hits_df = weblog.filter_by_event_date(warehouse.raw.read("web_events"))
    hits_df = hits_df.withColumn("user_id", F.expr("nullif(user_id, 'u0')"))
    mart_df = website.build_event_mart(
        website.build_website_events(hits_df, warehouse.raw)
    )
    assert not re.search("Exchange .*time_grain.*user_id", plan(mart_df))
    monthly_df = mart_df.where("time_grain = 'month'").select("m_events", "m_users")
    assert monthly_df.collect() == [(HITS, USERS - 1)] * len(website.MART_LEVELS)


def test_candidate_sort_order_is_written_in_bounded_sorted_runs(warehouse, monkeypatch):
    file_row_counts = []
    original_discard = Stage.discard

    def spy_discard(stage: Stage) -> None:
        stored_df = stage.read() if stage.files.exists() else stage.table.read()
        file_row_counts.append(
            [file.row_count for file in list_data_files(stored_df).collect()]
        )
        original_discard(stage)

    monkeypatch.setattr(Stage, "discard", spy_discard)
    original_split_size = warehouse.spark.conf.get("spark.sql.files.maxPartitionBytes")
    layout.optimise_layout(warehouse, ["user_id"], depth=1)
    assert (
        list(map(sum, file_row_counts)) == [HITS, HITS]
        and min(map(max, file_row_counts)) < HITS / 2
    )
    assert (
        warehouse.spark.conf.get("spark.sql.files.maxPartitionBytes")
        == original_split_size
    )


def test_event_fact_full_load_uses_one_shuffle(warehouse, written, plan):
    website.load_event_facts(warehouse)
    assert get_shuffle_types(plan(written[0]), "(?:event_ts|ds)") == ["range"]
    files = list_data_files(website.fact_table(warehouse).read()).collect()
    assert sum(file.row_count for file in files) == HITS and len(files) < 2 * DAYS


def test_compare_entries_deduplicates_expected_rows_in_the_comparison_shuffle(
    warehouse, plan
):
    ids_df = warehouse.spark.range(HITS)
    expected_df = ids_df.selectExpr("id", "explode(array('b', NULL, 'a')) AS value")
    stored_df = ids_df.where("id > 0").selectExpr(
        "id", "if(id = 1, NULL, 'a') AS value"
    )
    comparison_df = compare_entries(expected_df, stored_df, ["id"], in_ranges=True)
    assert get_shuffle_types(plan(comparison_df), "id") == ["range"]
    mismatches = comparison_df.where("expected != stored OR differs").collect()
    assert sorted(mismatches) == [
        (0, 1, 0, "a", None, False),
        (1, 1, 1, "a", None, True),
    ]


def test_player_snapshot_tasks_are_sized_for_the_output(warehouse, written):
    players.rebuild_players(warehouse, 2022)
    assert players.players_table(warehouse).read().count() == 5 * USERS
    assert max_partition_share(written[0]) < 1 / 8


def test_history_is_restored_from_latest_snapshots_only(warehouse, plan):
    players.rebuild_players(warehouse, 2022)
    stored_df = players.players_table(warehouse).read()
    restored_df = players.PLAYER_CUMULATION.restore(
        stored_df, "current_season", "position"
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2022", plan(restored_df))
    assert restored_df.count() == 3 * USERS
    truncated_df = stored_df.where("player_name != 'p0' OR current_season <= 2019")
    restored_df = players.PLAYER_CUMULATION.restore(
        truncated_df, "current_season", "position"
    )
    assert restored_df.count() == 3 * USERS - 1


def test_large_batch_of_hits_is_shuffled_once(warehouse, written, plan):
    events_df = warehouse.raw.read("web_events")
    web_events.add_unseen_hits(warehouse, events_df.where("url = '/0'"))
    web_events.add_unseen_hits(warehouse, events_df.union(events_df))
    assert get_shuffle_types(plan(written[1]), "event_(?:time|date)") == ["range"]
    stored_df = web_events.clean_hits_table(warehouse).read()
    assert stored_df.count() == stored_df.distinct().count() == HITS


def test_restatement_does_not_shuffle_unaffected_users(warehouse, written, plan):
    day = january(DAYS)
    table = growth.growth_table(warehouse)
    growth.rebuild_growth(warehouse, day, on_time_only=True)
    assert max_partition_share(written[0]) < 1 / 4
    assert {row.user_id for row in growth.restate_growth(warehouse, day).collect()} == {
        "u0"
    }
    assert "Exchange" not in plan(written[1]).partition("FileScan")[0]
    expected_df = growth.build_growth_history(
        growth.collect_active_dates(warehouse.raw), day
    ).to(table.schema)
    assert (
        table.read().count() == expected_df.count()
        and expected_df.exceptAll(table.read()).isEmpty()
    )
