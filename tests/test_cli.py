"""Tests for the CLI, run in-process with the shared test SparkSession."""

from pathlib import Path

import pytest

from martkit import cli, jobs
from tests.compare import collect_sorted
from tests.tables import make_hit


@pytest.fixture
def run(spark, monkeypatch, warehouse_of):
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    data_dir = warehouse_of(
        web_events=[make_hit("a", 1), make_hit("b", 1), make_hit("a", 2)]
    ).raw.folder
    return lambda job, *options: cli.main([job, "--data", data_dir, *map(str, options)])


def test_query_writes_results_to_output_path(run, spark, tmp_path):
    run(
        "retention.retention_curve",
        "--day",
        "2023-01-02",
        "--output",
        tmp_path / "curve",
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "curve"))) == [
        (0, 2, 2, 1.0),
        (1, 1, 2, 0.5),
    ]


def test_loads_resume_from_stored_tables(run, tmp_path):
    common_args = ("--warehouse", tmp_path / "stored", "--subject", "hosts")
    run("activity.seed_activity", *common_args, "--day", "2023-01-01")
    run("activity.catch_up", *common_args, "--last-day", "2023-01-02")
    assert (
        tmp_path / "stored" / "hosts_cumulated" / "snapshot_date=2023-01-02"
    ).is_dir()


def test_missing_required_argument_exits_with_error(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("growth.load_growth", "--warehouse", tmp_path)
    assert "--day" in capsys.readouterr().err


def test_help_lists_queries_loads_and_streams():
    help_text = cli.build_parser().format_help()
    for job in (
        "traffic.conversion_rates",
        "players.load_players",
        "web_events.clean_hits",
    ):
        assert job in help_text
    assert "tasks.merge_changes" not in help_text


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert not [
        name
        for name in jobs.discover_queries()
        if f"`{name.partition('.')[2]}`" not in query_docs
    ]
