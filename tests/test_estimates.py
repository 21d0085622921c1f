"""Test approximations against exact values and the return propensity model on held-out outcomes."""

import math
import random
from datetime import date
from collections import defaultdict

import pandas as pd
import pytest

from martkit.operators.propensity import FEATURES, train_return_model
from martkit.plans import (
    growth,
    journeys,
    journeys_sql,
    layout,
    layout_sql,
    retention,
    retention_sql,
)
from martkit.plans.weblog_sql import ACTIVE_DAYS_CTE
from martkit.sources.raw import RawTables
from tests.compare import assert_matches_sql, collect_sorted, run_sql
from tests.tables import make_hit, january, write_tables

OUTCOMES_SQL = f"""
    WITH {ACTIVE_DAYS_CTE}
    SELECT user_id,
           (DATE '2023-01-24' - max(day) FILTER (day <= DATE '2023-01-24'))::INT AS days_idle,
           max(day) > DATE '2023-01-24' AS returned
    FROM active GROUP BY user_id HAVING days_idle IS NOT NULL
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * num_negatives)


def test_approx_active_users_are_within_tolerance_of_exact_counts(spark, data_dir):
    exact = {
        row[0]: row[1:4] for row in run_sql(retention_sql.ENGAGEMENT_KPIS, data_dir)[1]
    }
    estimated = {
        row[0]: row[1:]
        for row in collect_sorted(retention.active_users_approx(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    assert all(all(map(is_near, estimated[day], exact[day])) for day in exact)


def test_single_day_sketch_load_preserves_other_days(warehouse_of):
    warehouse = warehouse_of(web_events=[make_hit("a", 1), make_hit("a", 2)])
    retention.load_sketches(warehouse)
    warehouse = warehouse_of(web_events=[make_hit("a", 2), make_hit("b", 2)])
    retention.load_sketches(warehouse, january(2))
    sketches_df = retention.user_sketches_table(warehouse).read()
    counts_df = sketches_df.selectExpr("event_date", "hll_sketch_estimate(sketch)")
    assert collect_sorted(counts_df) == [(january(1), 1), (january(2), 2)]


def test_hop_percentiles_are_observed_durations_within_one_percent_rank_error(
    spark, data_dir
):
    durations_by_hop = defaultdict(list)
    for *_, from_url, to_url, micros in run_sql(
        journeys_sql.PAGE_TRANSITIONS, data_dir
    )[1]:
        durations_by_hop[from_url, to_url].append(micros)
    frequent_hops = {
        hop: sorted(durations)
        for hop, durations in durations_by_hop.items()
        if len(durations) > 100
    }

    report = journeys.hop_percentiles_approx(spark, data_dir).collect()

    assert frequent_hops and {row[:2] for row in report} == frequent_hops.keys()
    for from_url, to_url, count, *estimates in report:
        durations = frequent_hops[from_url, to_url]
        assert count == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in durations[min_rank - 1 : max_rank]


def test_columns_are_ordered_by_estimated_cardinality(spark, data_dir):
    exact = {
        name: stats
        for name, *stats in run_sql(layout_sql.EXACT_CARDINALITIES, data_dir)[1]
    }
    recommendations = layout.sort_order_advice(spark, data_dir).collect()
    assert {row.column_name for row in recommendations} == exact.keys()
    for row in recommendations:
        null_count, distinct_count = exact[row.column_name]
        assert row.null_count == null_count and is_near(
            row.distinct_estimate, distinct_count
        )
    ranked = sorted(
        recommendations, key=lambda row: (row.distinct_estimate, row.column_name)
    )
    assert [row.sort_position for row in ranked] == list(range(1, 9))


def test_return_model_outperforms_recency_baseline_on_held_out_week(spark, sample_dir):
    scored_df = retention.return_propensity_model(spark, sample_dir)
    assert_matches_sql(scored_df.drop("probability"), OUTCOMES_SQL, sample_dir)
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.probability.between(0, 1).all()
    baseline_auc = area_under_curve(-scored_pdf.days_idle, scored_pdf.returned)
    assert area_under_curve(scored_pdf.probability, scored_pdf.returned) > baseline_auc


def test_return_model_has_no_data_leakage_after_cutoff(spark, tmp_path):
    rng = random.Random(1)
    past_hits = [
        make_hit(f"u{rng.randrange(80)}", rng.randrange(1, 25)) for _ in range(300)
    ]
    future_hits = [
        make_hit(f"u{rng.randrange(99)}", rng.randrange(25, 32)) for _ in range(200)
    ]

    def score_users(dir_name: str, hits: list[dict]) -> list[tuple]:
        data_dir = write_tables(tmp_path / dir_name, web_events=hits)
        return collect_sorted(
            retention.return_propensity_model(spark, data_dir).drop("returned")
        )

    assert score_users("without", past_hits) == score_users(
        "with", past_hits + future_hits
    )


def test_return_model_falls_back_to_recency_without_a_week_of_training_data(
    spark, tmp_path
):
    hits = [make_hit("a", 1), make_hit("a", 5), make_hit("b", 3), make_hit(None, 1)]
    data_dir = write_tables(tmp_path, web_events=hits)
    scored_df = retention.return_propensity_model(spark, data_dir, cutoff=january(3))
    assert collect_sorted(scored_df) == [
        ("a", 2, True, pytest.approx(0.25)),
        ("b", 0, False, 0.5),
    ]


@pytest.mark.parametrize(
    "first_day_of_b", [1, 2], ids=["indistinguishable", "separable"]
)
def test_return_model_handles_only_two_training_users(spark, tmp_path, first_day_of_b):
    hits = [make_hit("a", 1), make_hit("a", 5), make_hit("b", first_day_of_b)]
    data_dir = write_tables(tmp_path, web_events=hits)
    scored_rows = retention.return_propensity_model(
        spark, data_dir, cutoff=january(9)
    ).collect()
    assert len(scored_rows) == 2 and all(
        0 <= row.probability <= 1 for row in scored_rows
    )


def test_return_model_trains_on_weeks_long_before_cutoff(spark, tmp_path):
    hits = [
        make_hit(f"loyal{n}", day) for n in range(20) for day in (1, 2, 3, 8, 9, 10)
    ]
    hits += [make_hit(f"once{n}", 3) for n in range(20)]
    date_lists_df = growth.collect_active_dates(
        RawTables(spark, write_tables(tmp_path, web_events=hits))
    )
    model = train_return_model(date_lists_df, date(2023, 3, 14))
    assert model.weights.keys() == FEATURES.keys()
