"""Test graph algorithms against brute-force results over an explicit edge list."""

import random
from collections import Counter
from itertools import permutations

import pytest

from martkit.operators import networks
from tests.tables import create_df

GROUPS = [
    {1, 2, 3, 4, 5},
    {4, 5, 6, 7, 8},
    {1, 2},
    {1, 8, 9},
    {9},
    {-20},
    {30, 31},
    {30, 31},
]
MEMBERS = set().union(*GROUPS)
EDGE_WEIGHTS = Counter(pair for group in GROUPS for pair in permutations(group, 2))


def create_memberships_df(spark, groups):
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    return create_df(spark, rows, "team bigint, member bigint")


def test_long_chain_with_random_ids_is_one_connected_component(spark):
    chain = random.Random(5).sample(range(100, 160), 60)
    groups = [*zip(chain, chain[1:]), {7}, {8, 9}]
    labels = dict(
        networks.connected_components(
            create_memberships_df(spark, groups), ["team"]
        ).collect()
    )
    assert labels == {**dict.fromkeys(chain, 100), 7: 7, 8: 8, 9: 8}


def test_shortest_paths_are_measured_from_nearest_source(spark):
    sources_df = create_df(spark, [(3,), (30,)], "member bigint")
    hops = dict(
        networks.shortest_path_lengths(
            create_memberships_df(spark, GROUPS), ["team"], sources_df
        ).collect()
    )
    assert hops == {3: 0, 30: 0, 31: 1, 1: 1, 2: 1, 4: 1, 5: 1, 6: 2, 7: 2, 8: 2, 9: 2}


@pytest.mark.parametrize("small_group", [0, 3, 99])
def test_neighbour_counts_are_exact_for_any_group_size_threshold(spark, small_group):
    counts_df = networks.count_neighbours(
        create_memberships_df(spark, GROUPS), "team", small_group
    )
    assert dict(counts_df.collect()) == {
        m: sum(src == m for src, _ in EDGE_WEIGHTS) for m in MEMBERS
    }


def test_page_rank_matches_power_iteration_over_explicit_edges(spark):
    out_weights = Counter(src for src, _ in EDGE_WEIGHTS.elements())
    scores = dict.fromkeys(MEMBERS, 1 / len(MEMBERS))
    for _ in range(3):
        dangling_mass = sum(
            score for member, score in scores.items() if not out_weights[member]
        )
        contributions = dict.fromkeys(MEMBERS, dangling_mass / len(MEMBERS))
        for (src, dst), weight in EDGE_WEIGHTS.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            member: 0.2 / len(MEMBERS) + 0.8 * contributions[member]
            for member in MEMBERS
        }

    ranks = dict(
        networks.page_rank(
            create_memberships_df(spark, GROUPS), "team", 3, 0.8
        ).collect()
    )

    assert ranks == pytest.approx(scores) and sum(ranks.values()) == pytest.approx(1)
