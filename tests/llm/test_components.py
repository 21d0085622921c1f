"""Tests for distributed union-find."""

import pytest

from martkit.llm.components import union_find
from tests.tables import create_df


@pytest.mark.parametrize("fixture", ["spark", "session"])
def test_path_star_and_self_loop_each_form_one_component(request, fixture):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, 101 + n) for n in range(50)]
        + [(-1, -1)] * 2
    )
    roots_df = union_find(
        create_df(request.getfixturevalue(fixture), edges, "a long, b long")
    )
    components = {}
    for node, root in roots_df.collect():
        components.setdefault(root, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        [-1],
        [*range(41)],
        [*range(100, 151)],
    ]
    assert all(root in nodes for root, nodes in components.items())
