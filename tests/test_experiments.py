"""Tests for stable, weighted variant assignment, feature gates and A/B test analysis."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from martkit.operators import experiments
from martkit.operators.experiments import Experiment, FeatureGate, Metric, Variant
from martkit.operators.statistics import compare_means
from tests.compare import collect_sorted
from tests.tables import create_df

TRIAL_EXPERIMENT = Experiment(
    "trial", [Variant("old", 3), Variant("new", 1)], control="old", allocation=0.5
)


@pytest.fixture
def users(spark):
    return spark.range(4000).selectExpr("string(id) AS user_id")


def test_assignment_matches_weights_and_is_stable_when_allocation_increases(users):
    half_allocation = dict(
        TRIAL_EXPERIMENT.assign(users)
        .where("enrolled")
        .select("user_id", "variant")
        .collect()
    )
    full_allocation = dict(
        replace(TRIAL_EXPERIMENT, allocation=1).assign(users).drop("enrolled").collect()
    )
    assert Counter(half_allocation.values()) == pytest.approx(
        {"old": 1500, "new": 500}, rel=0.1
    )
    assert (
        half_allocation.items() < full_allocation.items()
        and None not in full_allocation.values()
    )


def test_increasing_rollout_never_disables_feature_for_a_user(users):
    user_id, eligible = F.col("user_id"), F.lit(True)
    reasons = [
        FeatureGate(rollout, holdout=0.1).reason(user_id, eligible)
        for rollout in (0.2, 0.6)
    ]
    assert collect_sorted(users.select(*reasons).distinct()) == [
        ("holdout", "holdout"),
        ("rollout", "rollout"),
        ("waiting", "rollout"),
        ("waiting", "waiting"),
    ]


def test_control_must_be_a_variant():
    with pytest.raises(ValueError, match="control"):
        replace(TRIAL_EXPERIMENT, control="other")


@pytest.mark.parametrize(("confidence", "margin"), [(0.95, 1.6003), (0.5, 0.5507)])
def test_confidence_interval_for_difference_in_means(spark, confidence, margin):
    values = {"old": [1, 2, 3], "new": [2, 3, 4], "single": [9]}
    rows = [("m", variant, value) for variant in values for value in values[variant]]
    samples_df = create_df(spark, rows, "metric string, variant string, value int")
    lifts_df = compare_means(
        samples_df, ["metric"], "variant", "old", "value", confidence
    )
    new_row, single_row = lifts_df.orderBy("variant").collect()
    assert (new_row.ci_low, new_row.ci_high) == pytest.approx(
        (1 - margin, 1 + margin), abs=1e-4
    )
    assert new_row.significant == (margin < 1)
    assert (single_row.lift, single_row.ci_low, single_row.significant) == (
        7,
        None,
        False,
    )


def test_guardrail_regression_blocks_launch_despite_positive_lift(users):
    events_df = TRIAL_EXPERIMENT.assign(users).selectExpr(
        "user_id",
        "if((variant = 'new') = (user_id % 10 > 0), 'visit', 'purchase') AS event_name",
        "TIMESTAMP_NTZ '2023-01-01' AS event_ts",
    )
    metrics = [
        Metric("visits", "visit"),
        Metric("purchases", "purchase", guardrail=True),
    ]
    lifts_df = experiments.compute_metric_lifts(
        events_df, TRIAL_EXPERIMENT, metrics, 0.95
    )
    assert collect_sorted(experiments.evaluate_launch_criteria(lifts_df, metrics)) == [
        ("new", ["purchases"], ["visits"], False)
    ]
    assert experiments.evaluate_launch_criteria(lifts_df, metrics[:1]).first().launch


def test_detects_sample_ratio_mismatch_when_variant_drops_users(users):
    assigned_df = TRIAL_EXPERIMENT.assign(users)
    imbalanced_df = assigned_df.where("variant = 'old' OR user_id % 2 = 0")
    for df, should_pass in [(assigned_df, True), (imbalanced_df, False)]:
        report = experiments.check_sample_ratio(df, TRIAL_EXPERIMENT, 0.999)
        assert [row.passed for row in report.collect()] == [should_pass] * 2
