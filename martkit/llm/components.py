"""Connected components by distributed union-find over an edge list, using only DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.staging import store
from martkit.sizing import is_broadcastable
from martkit.sources.scratch import release_materialized


def union_find(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to the ``root`` of its connected component.

    In each iteration, every node takes the lowest-hash node among itself and its neighbours as its
    parent, and the edges are contracted onto the parents. Self-loops are dropped, so the edge list
    only shrinks, and hashing keeps the iteration count logarithmic regardless of node numbering.
    Path compression then resolves the parents to roots. A root is a member of its component.
    """
    parent_dfs, edge_dfs = [], []
    while True:
        edge_dfs.append(
            store(
                edges_df.selectExpr(
                    "least(a, b) AS a", "greatest(a, b) AS b"
                ).distinct()
            )
        )
        if parent_dfs and edge_dfs[-1].isEmpty():
            break
        edges_df, parents_df = _assign_parents(edge_dfs[-1])
        parent_dfs.append(parents_df)
        edges_df = replace_with_roots(
            replace_with_roots(edges_df, "a", parents_df), "b", parents_df
        ).where("a != b")
    roots_df = parent_dfs[-1]
    for parents_df in reversed(parent_dfs[:-1]):
        roots_df = replace_with_roots(parents_df, "root", roots_df)
    roots_df = store(roots_df)
    release_materialized(*edge_dfs, *parent_dfs)
    return roots_df


def replace_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    roots_df = roots_df.selectExpr("node AS _node", "root AS _root")
    joined_df = df.join(roots_df, F.expr(f"{column} = _node"), "left")
    return joined_df.withColumn(column, F.coalesce("_root", column)).drop(
        "_node", "_root"
    )


def _assign_parents(edges_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges and each node's parent.

    An edge list small enough to broadcast is coalesced to one partition to avoid further shuffles.
    """
    is_small = is_broadcastable(edges_df)
    edges_df = edges_df.coalesce(1) if is_small else edges_df
    endpoints_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", "array(a, b) AS ends"
    )
    neighbours_df = endpoints_df.selectExpr("node", "explode(ends) AS other")
    parents_df = neighbours_df.groupBy("node").agg(
        F.expr("min_by(other, xxhash64(other)) AS root")
    )
    return edges_df, parents_df if is_small else store(parents_df)
