"""Graph algorithms for networks in which the members of each group form a clique.

The input is a membership table: distinct rows with a non-null integer ``member`` and the group key
columns. The algorithms traverse this bipartite member-group graph, so their cost scales with the
number of memberships rather than the number of edges, which is quadratic in group size.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.joins import SkewSafeJoin, join_dimension, with_group_aggregate
from martkit.operators.property_graph import build_cooccurrence_pairs
from martkit.sources.scratch import (
    materialize,
    materialize_if_large,
    materialize_with_metrics,
    release_materialized,
)

# Groups up to this size are expanded into member pairs when counting neighbours.
MAX_SMALL_GROUP_SIZE = 64

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(
    memberships: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Label each member with its ``component``, the smallest member ID reachable from it.

    Every group is reduced to a star, and the stars are merged by the alternating algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
    increases, and the number of iterations is logarithmic in the component size.
    """
    stars = with_group_aggregate(memberships, group_cols, "min(member)", "low")
    edges = stars.selectExpr("member AS high", "low").where("high > low")
    # An iteration only lowers vertex IDs or merges edges, so unchanged metrics imply convergence.
    metric_exprs = F.expr("count(*) AS edges"), F.expr(
        "sum(CAST(high AS decimal(38)) + low) AS weight"
    )
    prev_metrics, to_release = None, ()
    while True:
        edges, metrics = materialize_with_metrics(edges.distinct(), *metric_exprs)
        release_materialized(*to_release)
        if metrics == prev_metrics:
            break
        large_star_edges = materialize_if_large(_large_star(edges))
        prev_metrics = metrics
        to_release = (edges, large_star_edges)
        edges = _small_star(large_star_edges)
    members = memberships.select("member").distinct()
    labelled = members.join(edges, F.expr("member = high"), "left")
    return labelled.selectExpr("member", "coalesce(low, member) AS component")


def shortest_path_lengths(
    memberships: DataFrame, group_cols: Sequence[str], sources: DataFrame
) -> DataFrame:
    """Return the minimum number of ``hops`` from any source to each reachable ``member``.

    Runs a breadth-first search until the frontier is empty. The graph is undirected, so only the
    last two levels need to be checked for already visited members.
    """
    member_join = SkewSafeJoin(memberships, ["member"])
    group_join = SkewSafeJoin(memberships, group_cols)
    levels, to_release = [], ()
    frontier = sources.select("member")
    while True:
        level, metrics = materialize_with_metrics(
            frontier, F.expr("count(*) AS members")
        )
        levels.append(level)
        release_materialized(*to_release)
        if not metrics["members"]:
            break
        groups = materialize_if_large(
            member_join.join(level, "left_semi").select(*group_cols)
        )
        neighbours = group_join.join(groups, "left_semi").select("member").distinct()
        frontier = neighbours.join(
            reduce(DataFrame.union, levels[-2:]), "member", "left_anti"
        )
        to_release = (groups,)
    levels_with_hops = [
        level.withColumn("hops", F.lit(hops)) for hops, level in enumerate(levels)
    ]
    return reduce(DataFrame.union, levels_with_hops)


def page_rank(
    memberships: DataFrame, group_col: str, iterations: int, damping: float
) -> DataFrame:
    """Compute each member's PageRank ``score``, weighting edges by the number of shared groups.

    Isolated members (dangling nodes) distribute their score uniformly. They all have the same
    score, so it is tracked as a scalar. ``group_col`` must have the same type as ``member``.
    """
    with_sizes = with_group_aggregate(memberships, [group_col], "count(*)", "size")
    members, metrics = materialize_with_metrics(
        with_sizes.groupBy("member").agg(
            F.expr("sum(size - 1) AS weight"), F.expr("count(*) AS groups")
        ),
        F.expr("greatest(count(*), 1) AS members"),
        F.expr("count_if(weight = 0) AS isolated"),
    )
    linked_members = members.where("weight > 0")
    pools = materialize(_build_score_pools(memberships, linked_members, group_col))
    member_join = SkewSafeJoin(pools, ["member"])
    pool_join = SkewSafeJoin(pools, ["pool", "is_own"])

    base_score = 1 / metrics["members"]
    scores = checkpoint = linked_members.selectExpr(
        "member", f"{base_score!r}D AS score"
    )
    for iteration in range(1, iterations + 1):
        base_score = (
            1 - damping + damping * metrics["isolated"] * base_score
        ) / metrics["members"]
        pool_totals = member_join.join(scores).groupBy("pool", "is_own")
        pool_totals = pool_totals.agg(F.expr("sum(score * pays) AS amount"))
        score_expr = f"{base_score!r}D + {damping!r}D * sum(amount * takes) AS score"
        scores = pool_join.join(pool_totals).groupBy("member").agg(F.expr(score_expr))
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
            release_materialized(checkpoint)
            checkpoint = scores
    return scores.union(
        members.where("weight = 0").selectExpr("member", f"{base_score!r}D AS score")
    )


def count_neighbours(
    memberships: DataFrame,
    group_col: str,
    max_small_group_size: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Count each member's exact ``neighbours``: the other members that share a group with it.

    Small groups are expanded into pairs, which produces a bounded number of rows per membership.
    Large groups are not expanded. Members of the same set of large groups have the same neighbours
    through those groups, so the count is computed once per distinct set.
    """
    large_groups, metrics = materialize_with_metrics(
        memberships.groupBy(group_col)
        .count()
        .where(f"count > {max_small_group_size}")
        .select(group_col),
        F.expr("count(*) AS groups"),
    )
    pairs = build_cooccurrence_pairs(
        join_dimension(memberships, large_groups, [group_col], "left_anti"),
        group_col,
        "member",
    )
    symmetric_expr = (
        "stack(2, subject_member, object_member, object_member, subject_member)"
    )
    small_group_edges = (
        pairs.drop(group_col)
        .distinct()
        .selectExpr(f"{symmetric_expr} AS (member, other)")
    )
    partial_counts = small_group_edges.selectExpr("member", "1L AS people")
    if metrics["groups"]:
        large_memberships = join_dimension(
            memberships, large_groups, [group_col], "left_semi"
        )
        partial_counts = _count_large_group_neighbours(
            small_group_edges, large_memberships, group_col
        )
    all_counts = partial_counts.union(memberships.selectExpr("member", "0L"))
    return all_counts.groupBy("member").agg(F.expr("sum(people) AS neighbours"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (vertex, other)"
    )
    return (
        with_group_aggregate(
            symmetric_edges, ["vertex"], "min(least(vertex, other))", "low"
        )
        .where("other > vertex")
        .selectExpr("other AS high", "low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to its minimum neighbour."""
    edges = with_group_aggregate(edges, ["high"], "min(low)", "least")
    return edges.selectExpr("if(low = least, high, low) AS high", "least AS low")


def _build_score_pools(
    memberships: DataFrame, linked_members: DataFrame, group_col: str
) -> DataFrame:
    """Build the member-to-pool (``pays``) and pool-to-member (``takes``) PageRank weights.

    Each group is a pool that sums its members' contributions, and every member receives the full
    sum. That includes the member's own contribution, which a per-member pool subtracts again.
    """
    group_pools = join_dimension(
        memberships, linked_members, ["member"], "inner"
    ).selectExpr(
        "member",
        f"{group_col} AS pool",
        "false AS is_own",
        "1 / weight AS pays",
        "1L AS takes",
    )
    return group_pools.union(
        linked_members.selectExpr("member", "member", "true", "1 / weight", "-groups")
    )


def _count_large_group_neighbours(
    small_group_edges: DataFrame, large_memberships: DataFrame, group_col: str
) -> DataFrame:
    """Return partial counts: each member's large-group neighbours, plus 1 per other neighbour."""
    group_sets = materialize(
        large_memberships.groupBy("member").agg(
            F.expr(f"sort_array(collect_list({group_col})) AS crowds")
        )
    )
    distinct_sets = group_sets.select("crowds").distinct()
    counts_per_set = (
        join_dimension(
            large_memberships,
            distinct_sets.selectExpr("*", f"explode(crowds) AS {group_col}"),
            [group_col],
        )
        .groupBy("crowds")
        .agg(F.expr("count(DISTINCT member) - 1 AS people"))
    )
    large_group_counts = join_dimension(group_sets, counts_per_set, ["crowds"]).select(
        "member", "people"
    )
    edges_with_sets = join_dimension(
        join_dimension(small_group_edges, group_sets, ["member"]),
        group_sets.toDF("other", "theirs"),
        ["other"],
    )
    uncounted_edges = edges_with_sets.where(
        "NOT coalesce(arrays_overlap(crowds, theirs), false)"
    )
    return large_group_counts.union(uncounted_edges.selectExpr("member", "1L"))
