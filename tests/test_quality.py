"""Test data quality checks: boundary values, custom rules and strict mode."""

import pytest
from pyspark.sql import functions as F

from martkit.operators import quality
from martkit.plans import checks
from tests.compare import collect_sorted
from tests.tables import create_df, make_hit, january


def days(spark, counts_by_day: dict[int, int]):
    rows = [
        (january(day), index)
        for day, count in counts_by_day.items()
        for index in range(count)
    ]
    return create_df(spark, rows, "day date, index int")


def test_period_change_equal_to_tolerance_passes(spark):
    report_df = quality.check_period_change(
        days(spark, {1: 100, 3: 129, 5: 1}), "day", 2, 0.29
    )
    results = [row.passed for row in report_df.orderBy("day").collect()]
    assert results == [None, None, True, True, False]


def test_daily_share_equal_to_threshold_fails(spark):
    subjects = {"at": F.col("index") < 29, "above": F.col("index") < 30}
    report_df = quality.check_daily_share(days(spark, {1: 100}), "day", subjects, 0.29)
    assert collect_sorted(report_df.select("subject", "passed")) == [
        ("above", True),
        ("at", False),
    ]


def test_missing_days_and_subjects_count_as_zero(spark):
    subjects = {"all": F.lit(True), "never": F.col("index") < 0}
    report_df = quality.check_daily_volume(
        days(spark, {1: 2, 3: 1}), "day", subjects, floor=1
    )
    assert report_df.count() == 6
    assert collect_sorted(report_df.where("passed")) == [(january(1), "all", 2, True)]


def test_rollup_check_fails_without_overall_row(spark):
    mart_df = create_df(
        spark, [(1, "host", 3)], "day int, aggregation_level string, hits int"
    )
    assert not quality.check_rollup(mart_df, ["day"], ["hits"]).first().passed


def test_strict_checks_raise_only_on_failure(spark, warehouse_of):
    data_dir = warehouse_of(web_events=[make_hit("a", 1), make_hit("a", 2)]).raw.folder
    passing_rules = {
        "web_events": [
            quality.not_null("url"),
            quality.has_format("user_id", "^[a-z]$"),
        ]
    }
    assert (
        checks.check_event_columns(spark, data_dir, passing_rules, strict=True).count()
        == 2
    )
    failing_rules = {"web_events": [quality.one_of("url", ["/x"])]}
    with pytest.raises(quality.DataQualityError, match="web_events.url"):
        checks.check_event_columns(spark, data_dir, failing_rules, strict=True)
    with pytest.raises(quality.DataQualityError, match="'duplicate_keys': 1"):
        checks.check_primary_keys(
            spark, data_dir, {"web_events": ["user_id"]}, strict=True
        )
