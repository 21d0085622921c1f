"""Test that skew handling distributes hot keys across tasks without changing results."""

import random
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martkit.operators import sessions
from martkit.operators.joins import join_dimension, find_new_rows
from martkit.operators.lists import concat_member_lists, collect_member_lists
from martkit.operators.ordered import (
    SLICE_COLUMN,
    SLICE_ROWS_CONF,
    split_skewed_groups,
    with_preceding_aggregates,
)
from martkit.operators.statistics import compute_ntile_buckets
from tests.compare import collect_sorted
from tests.tables import create_df, january


@pytest.fixture
def hot_facts(cramped):
    """Return skewed facts where a third of the rows have key 0 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 1000 END AS key"
    return cramped.range(0, 30_000, numPartitions=16).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cramped, hot_facts, how):
    dimension_df = cramped.range(1000).selectExpr("int(id DIV 2) AS key", "id AS value")
    salted_df = join_dimension(hot_facts, dimension_df, ["key"], how)
    assert collect_sorted(salted_df) == collect_sorted(
        hot_facts.join(dimension_df, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    facts_df = session.range(0, 30_000, numPartitions=16).selectExpr(
        "nullif(id % 3, 1) AS key"
    )

    joined_df = join_dimension(facts_df, session.range(3).toDF("key"), ["key"])

    task_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("key", "task")
        .count()
    )
    assert max(row["count"] for row in task_counts_df.collect()) < 5_000


def test_rejects_join_type_that_would_duplicate_replicated_rows(hot_facts):
    with pytest.raises(ValueError, match="full join"):
        join_dimension(hot_facts, hot_facts, ["key"], "full")


def test_find_new_rows_checks_small_batch_against_large_table(spark):
    stored_df = spark.range(3_000_000).selectExpr("id", "nullif(id % 2, 0) AS odd")
    batch_df = create_df(
        spark,
        [(2, None), (3, None), (3, None), (3, 1), (-1, 1)],
        "id bigint, odd bigint",
    )
    assert collect_sorted(find_new_rows(batch_df, stored_df, ["id", "odd"])) == [
        (-1, 1),
        (3, None),
    ]


def test_slices_are_ordered_and_bounded_for_bursty_data(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SLICE_ROWS_CONF, "1000")
    df = session.range(30_000).selectExpr(
        "if(id < 20000, 0, id) AS key",
        "if(id < 15000, id, id * 1000000000) AS position",
    )

    sliced_df = split_skewed_groups(df, ["key"], "position")

    slices = sliced_df.groupBy("key", SLICE_COLUMN).agg(
        F.count("*"), F.min("position"), F.max("position")
    )
    slices = slices.orderBy("key", SLICE_COLUMN).collect()
    hot_slices = [row for row in slices if row.key == 0]
    assert sum(row[2] for row in slices) == 30_000
    assert max(row[2] for row in hot_slices) < 2_000
    assert all(prev[4] < curr[3] for prev, curr in zip(hot_slices, hot_slices[1:]))
    assert all(row[SLICE_COLUMN] is None for row in slices if row.key != 0)


def test_sliced_running_aggregates_match_window_functions(cramped):
    df = cramped.range(400).selectExpr(
        "if(id % 2 = 0, 0, id % 50) AS key",
        "id * id DIV 7 - 500 AS position",
        "id",
        "if(id % 90 = 4, id, NULL) AS mark",
    )
    window = Window.partitionBy("key").orderBy("position", "id")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    total = F.zeroifnull(F.sum("id").over(window))
    last_mark = F.last("mark", True).over(window)

    sum_cols = {"total": F.col("id")}
    last_value_cols = {"last_mark": F.col("mark")}
    actual_df = with_preceding_aggregates(
        df, ["key"], ["position", "id"], sum_cols, last_value_cols
    )
    assert collect_sorted(actual_df) == collect_sorted(df.select("*", total, last_mark))


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_page_pairs_match_brute_force(request, session):
    rng = random.Random(3)
    hits = [
        ("long", january(1), rng.choice("aaabbcdefg"), rng.randrange(90))
        for _ in range(150)
    ]
    hits += [("short", january(day), url, 5) for day in (1, 2) for url in "ab"]
    hits += [("short", january(1), "a", 9), ("long", january(1), "once", 0)]
    gaps = defaultdict(list)
    for first, second in permutations(set(hits), 2):
        if first[:2] == second[:2] and first[3] < second[3]:
            gaps[*first[:3], second[2]].append(second[3] - first[3])

    schema = "user_id string, session_date date, url string, micros bigint"
    pairs_df = sessions.compute_page_pairs(
        create_df(request.getfixturevalue(session), hits, schema)
    )

    assert sorted(collect_sorted(pairs_df)) == sorted(
        (*k, len(v), min(v), max(v)) for k, v in gaps.items()
    )


def test_ntile_buckets_match_builtin_ntile(cramped):
    df = cramped.range(260).selectExpr(
        "least(id DIV 4, 2) AS key", "id * id % 101 DIV 2 AS value"
    )
    ntile_df = df.selectExpr(
        "*", "ntile(10) OVER (PARTITION BY key ORDER BY value) AS run"
    )
    expected_df = ntile_df.groupBy("key", "run").agg(
        F.count("*"), F.min("value"), F.max("value")
    )
    assert collect_sorted(
        compute_ntile_buckets(df, ["key"], "value", 10)
    ) == collect_sorted(expected_df)


def test_large_list_is_split_into_parts_that_concatenate_in_order(cramped):
    members = ["", "\uff5e", "\U0001f600", *(str(number**5) for number in range(100))]
    rows = [("crowded", member) for member in members] + [
        ("single", "x"),
        ("none", None),
    ]

    rows = create_df(cramped, rows, "key string, member string")
    lists_df = collect_member_lists(rows, ["key"], "member", "all")

    assert max(len(row["all"]) for row in lists_df.collect()) <= 16
    concatenated = dict(
        lists_df.groupBy("key").agg(concat_member_lists("all")).collect()
    )
    assert concatenated == {
        "crowded": ",".join(sorted(members)),
        "single": "x",
        "none": "",
    }
