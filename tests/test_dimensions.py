"""Tests for cumulative and SCD Type 2 dimensions: incremental loads must match the backfill."""

import pytest

from martkit.operators.cumulative import CumulativeHistory, CumulativeLatest
from martkit.operators.scd import Type2History
from martkit.plans import actors, players
from martkit.sources.tables import MissingSnapshotError
from tests.compare import collect_sorted
from tests.tables import create_df, january

HISTORY = Type2History(["key"], ["state"], "first", "last")
SPAN_SCHEMA = "key string, state string, first int, last int"

# Each key's state in periods 1 to 5: "-" marks a missing row and "?" a null state.
TIMELINES = {"returns": "AABBA", "nulls": "A??A-", "gap": "A-A--", "late": "----?"}
SPANS = [
    *[("returns", "A", 1, 2), ("returns", "B", 3, 4), ("returns", "A", 5, 5)],
    *[("nulls", "A", 1, 1), ("nulls", None, 2, 3), ("nulls", "A", 4, 4)],
    *[("gap", "A", 1, 1), ("gap", "A", 3, 3), ("late", None, 5, 5)],
]


@pytest.fixture
def snapshots(spark):
    rows = [
        (key, period, None if state == "?" else state)
        for key, timeline in TIMELINES.items()
        for period, state in enumerate(timeline, 1)
        if state != "-"
    ]
    return create_df(spark, rows, "key string, period int, state string")


def test_scd2_spans_end_at_changes_nulls_and_gaps(snapshots):
    assert collect_sorted(HISTORY.backfill(snapshots, "period")) == sorted(
        SPANS, key=repr
    )


def test_scd2_incremental_loads_match_backfill(spark, snapshots):
    spans = []
    for period in range(1, 6):
        snapshot_df = snapshots.where(f"period = {period}")
        spans = collect_sorted(
            HISTORY.step(create_df(spark, spans, SPAN_SCHEMA), snapshot_df, period)
        )
    assert spans == sorted(SPANS, key=repr)


def test_scd2_supports_date_periods(spark):
    rows = [("a", january(day), "A") for day in (1, 2, 4)]
    snapshots = create_df(spark, rows, "key string, day date, state string")
    history_df = HISTORY.step(
        HISTORY.backfill(snapshots, "day"), snapshots.limit(1), january(5)
    )
    assert [(start.day, end.day) for *_, start, end in collect_sorted(history_df)] == [
        (1, 2),
        (4, 5),
    ]


def test_as_of_join_keeps_unmatched_facts(spark):
    facts_df = create_df(
        spark, [("gap", 2), ("returns", 4), (None, 1)], "key string, period int"
    )
    assert collect_sorted(
        HISTORY.as_of(facts_df, create_df(spark, SPANS, SPAN_SCHEMA), "period")
    ) == [
        ("gap", 2, None, None, None),
        ("returns", 4, "B", 3, 4),
        (None, 1, None, None, None),
    ]


def test_check_detects_each_type_of_invalid_span(spark):
    invalid_spans = [
        ("a", "A", 1, 2),
        ("a", "B", 2, 3),
        ("a", "B", 4, 4),
        ("a", "C", 7, 6),
    ]
    dense_report = HISTORY.check(
        create_df(spark, invalid_spans, SPAN_SCHEMA), dense=True
    )
    assert [row[1:] for row in dense_report.collect()] == [(1, 4, False)] * 4
    sparse_report = HISTORY.check(create_df(spark, SPANS, SPAN_SCHEMA), dense=False)
    assert all(row.passed for row in sparse_report.collect())


def test_cumulative_history_incremental_load_matches_snapshot_and_restores_facts(
    snapshots,
):
    model = CumulativeHistory(["key"], "period", ["label"], ["state"], "history")
    facts_df = snapshots.selectExpr("*", "state AS label")
    incremental_df = model.step(
        model.snapshot(facts_df.where("period < 5")), facts_df.where("period = 5")
    )
    assert collect_sorted(incremental_df) == collect_sorted(model.snapshot(facts_df))
    restored_df = model.restore(
        model.backfill(facts_df, 7, "as_of"), "as_of", "position"
    )
    assert collect_sorted(restored_df.drop("position")) == collect_sorted(snapshots)


def test_cumulative_latest_incremental_load_matches_backfill(snapshots):
    model = CumulativeLatest(["key"], "period", ["state"])
    backfill_df = model.backfill(snapshots, 5, "as_of")
    for period in (2, 5):
        previous_df = backfill_df.where(f"as_of = {period - 1}")
        incremental_df = model.step(previous_df, snapshots.where(f"period = {period}"))
        assert collect_sorted(incremental_df) == collect_sorted(
            backfill_df.where(f"as_of = {period}").drop("as_of")
        )


def test_season_load_needs_only_previous_snapshot_and_is_idempotent(warehouse_of):
    warehouse = warehouse_of(
        player_seasons=[{"player_name": "P", "season": 1996, "pts": 21.0}]
    )
    with pytest.raises(MissingSnapshotError):
        players.load_players(warehouse, 1998)
    players.seed_players(warehouse, 1997)
    players.rebuild_history(warehouse, 1997)

    warehouse = warehouse_of(
        player_seasons=[{"player_name": "P", "season": 1998, "pts": 15.0}]
    )
    for _ in range(2):
        players.load_players(warehouse, 1998)
        players.load_history(warehouse, 1998)

    players_df = players.players_table(warehouse).read()
    careers_df = players_df.selectExpr(
        "current_season", "season_stats.season", "years_since_last_season"
    )
    assert collect_sorted(careers_df) == [(1997, [1996], 1), (1998, [1996, 1998], 0)]
    history_df = players.history_table(warehouse).read()
    assert collect_sorted(
        history_df.select("current_season", "start_season", "scoring_class")
    ) == [
        *[(1997, 1996, "star"), (1997, 1997, "star")],
        *[(1998, 1996, "star"), (1998, 1997, "star"), (1998, 1998, "average")],
    ]


def test_new_actor_films_replace_previous_films(spark, warehouse_of):
    films = [("a", 2001, 9.0), ("b", 2001, 7.0), ("c", 2003, 6.0), ("d", 2004, None)]
    actor_films = [
        {"actorid": "x", "filmid": f, "release_year": y, "rating": r}
        for f, y, r in films
    ]
    yearly_df = actors.actors_cumulate_yearly(
        spark, warehouse_of(actor_films=actor_films).raw.folder
    )
    assert collect_sorted(
        yearly_df.select("creation_year", "film_ids", "quality_class", "is_active")
    ) == [
        (2001, "a,b", "good", True),
        (2002, "a,b", "good", False),
        (2003, "c", "bad", True),
        (2004, "d", "bad", True),
    ]
