"""Test that work quadratic in group size is avoided where possible, or balanced across tasks."""

import pytest
from pyspark.sql import functions as F

from martkit.operators.property_graph import build_cooccurrence_pairs
from martkit.operators.sessions import filter_to_common_pages, compute_page_arrivals


@pytest.fixture(scope="module")
def hits(spark):
    """Return hits for 1,000 users on the same three pages and one crawler on 5,000 other pages."""
    return spark.range(8_000).selectExpr(
        "if(id < 3000, string(id DIV 3), 'crawler') AS user_id",
        "DATE '2023-01-01' AS session_date",
        "id AS micros",
        "string(if(id < 3000, id % 3, id)) AS url",
    )


def count_rows_per_task(df) -> list[int]:
    task_ids_df = df.select(F.spark_partition_id().alias("task"))
    return [row["count"] for row in task_ids_df.groupBy("task").count().collect()]


def test_common_page_filter_drops_crawler_only_pages_before_pairing(hits):
    assert compute_page_arrivals(filter_to_common_pages(hits, 101)).count() == 3 * 1000


def test_crawler_session_pairs_are_distributed_across_tasks(hits):
    counts = count_rows_per_task(compute_page_arrivals(hits))
    assert sum(counts) == 3 * 1000 + 5000 * 4999 // 2
    assert max(counts) < sum(counts) / 3


def test_skew_detection_skips_url_counts_for_short_sessions(hits, monkeypatch):
    url_grouped_dfs = []
    original_group_by = type(hits).groupBy

    def spy_group_by(df, *columns):
        if "url" in map(str, columns):
            url_grouped_dfs.append(df)
        return original_group_by(df, *columns)

    monkeypatch.setattr(type(hits), "groupBy", spy_group_by)
    compute_page_arrivals(hits)
    assert [df.count() for df in url_grouped_dfs] == [5000]


def test_large_group_pairs_are_balanced_across_tasks(cramped):
    members_df = cramped.range(63_000).selectExpr(
        "if(id < 3000, -1, id DIV 20) AS game", "id"
    )
    counts = count_rows_per_task(build_cooccurrence_pairs(members_df, "game", "id"))
    assert sum(counts) == 3000 * 2999 // 2 + 3000 * 20 * 19 // 2
    assert len(counts) == 8 and max(counts) < 2 * sum(counts) / 8


def test_pairs_are_aggregated_without_extra_shuffle(cramped, capsys):
    members_df = cramped.range(6_000).selectExpr("id DIV 20 AS game", "id % 200 AS id")
    pair_counts_df = (
        build_cooccurrence_pairs(members_df, "game", "id")
        .groupBy("subject_id", "object_id")
        .count()
    )
    pair_counts_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert not any("Exchange" in line and "object_id" in line for line in plan_lines)
    assert [row["count"] for row in pair_counts_df.collect()] == [30] * (
        10 * 20 * 19 // 2
    )


def test_pairs_are_balanced_when_one_member_is_in_every_group(cramped):
    members_df = cramped.range(20_000).selectExpr(
        "id DIV 2 AS game", "if(id % 2 = 0, 0, -id) AS id"
    )
    counts = count_rows_per_task(build_cooccurrence_pairs(members_df, "game", "id"))
    assert sum(counts) == 10_000 and max(counts) < 2 * sum(counts) / 8
