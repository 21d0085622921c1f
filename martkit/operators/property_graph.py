"""Property graph stored as two tables: typed vertices and typed edges, with JSON properties."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.properties import to_json_object
from martkit.operators.joins import has_hot_keys, join_dimension
from martkit.sizing import is_broadcastable, get_shuffle_partitions, estimate_task_count
from martkit.sources.scratch import materialize, materialize_if_large

# Larger groups are split into blocks of about this many members.
_MEMBERS_PER_BLOCK = 256

# Assumed number of output pairs per input row, used to size tasks.
_PAIRS_PER_ROW = 8


def as_vertices(df: DataFrame, id_col: str, property_cols: Iterable[str]) -> DataFrame:
    """Add the vertex ``identifier`` and ``properties`` columns, encoding properties as JSON."""
    return df.withColumns(
        {
            "identifier": F.expr(f"string({id_col})"),
            "properties": to_json_object(*property_cols),
        }
    )


def as_edges(
    df: DataFrame,
    subject: tuple[str, str],
    target: tuple[str, str],
    property_cols: Iterable[str],
) -> DataFrame:
    """Add the edge columns. ``subject`` and ``target`` are (ID column, vertex type) pairs."""
    columns = {"properties": to_json_object(*property_cols)}
    for endpoint, (id_col, vertex_type) in {
        "subject": subject,
        "object": target,
    }.items():
        columns[f"{endpoint}_identifier"] = F.expr(f"string({id_col})")
        columns[f"{endpoint}_type"] = F.lit(vertex_type)
    return df.withColumns(columns)


def unpack_properties(df: DataFrame, property_types: Mapping[str, str]) -> DataFrame:
    """Replace vertex or edge JSON ``properties`` with columns of the given names and SQL types."""
    schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in property_types.items()
    )
    # A generator ensures the JSON is parsed once per row, however its fields are used downstream.
    parsed = f"inline_outer(array(from_json(properties, '{schema}')))"
    return df.selectExpr("* EXCEPT (properties)", parsed)


def join_endpoint_vertex(
    edges: DataFrame, vertices: DataFrame, endpoint: str, bare: DataFrame | None = None
) -> DataFrame:
    """Join edges to their ``subject`` or ``object`` vertex, prefixing its columns accordingly.

    Pass the unjoined edges as ``bare`` so that hot key detection does not recompute earlier joins.
    """
    join_keys = [f"{endpoint}_identifier", f"{endpoint}_type"]
    return join_dimension(
        edges, _prefix_columns(vertices, endpoint), join_keys, "inner", like=bare
    )


def build_cooccurrence_pairs(
    members: DataFrame, group_col: str, id_col: str
) -> DataFrame:
    """Return each pair of rows in a group once, prefixed ``subject`` (larger ID) and ``object``.

    Use this when the pairs themselves are the output, as with edges. The pair count is quadratic in
    group size, so large groups are split into blocks, each paired with the group independently.

    Objects are shuffled as arrays and partitioned by subject, so a subject's pairs can be
    aggregated without another shuffle. If any subject is a hot key, that step is skipped and the
    pairs are generated in their blocks' partitions.
    """
    members = materialize_if_large(members.where(f"{group_col} IS NOT NULL"))
    num_cores = members.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        num_cores if is_broadcastable(members) else get_shuffle_partitions(members)
    )
    num_partitions = max(num_partitions, estimate_task_count(members, _PAIRS_PER_ROW))
    member_cols = members.drop(group_col).columns

    block_counts = members.groupBy(group_col).agg(
        F.expr(f"ceil(count(*) / {_MEMBERS_PER_BLOCK}) AS _blocks")
    )
    with_blocks = join_dimension(
        members, materialize(block_counts.where("_blocks > 1")), [group_col]
    ).fillna({"_blocks": 1})
    block_member = f"if(pmod(xxhash64({id_col}), _blocks) = _block, struct({', '.join(member_cols)}), NULL)"
    lower_id_members = f"filter(_roster, _other -> _other.{id_col} < {id_col})"
    subjects = (
        with_blocks.selectExpr("*", "explode(sequence(0L, _blocks - 1)) AS _block")
        .repartition(num_partitions, group_col, "_block")
        .selectExpr(
            "*",
            f"collect_list({block_member}) OVER (PARTITION BY {group_col}, _block) AS _roster",
        )
        .selectExpr(
            group_col,
            *(f"{name} AS subject_{name}" for name in member_cols),
            f"{lower_id_members} AS _met",
        )
        .selectExpr(
            "* EXCEPT (_met)",
            *(f"_met.{name} AS object_{name}" for name in member_cols),
        )
    )
    if not has_hot_keys(members, [id_col]):
        subject_col = f"subject_{id_col}"
        subjects = subjects.repartition(
            num_partitions, subject_col
        ).sortWithinPartitions(subject_col)
    pairs = subjects.selectExpr(
        "*", f"posexplode(object_{id_col}) AS (_index, _object)"
    )
    object_cols = {
        f"object_{name}": F.expr(f"object_{name}[_index]") for name in member_cols
    }
    return pairs.withColumns(object_cols).drop("_index", "_object")


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*(f"{prefix}_{name}" for name in df.columns))
