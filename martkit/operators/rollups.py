"""Rollup and cube marts that store multiple aggregation levels in one table."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.labels import first_matching_label
from martkit.sizing import repartition_by_keys

OVERALL_LEVEL = "overall"
ROLLUP_PLACEHOLDER = "Overall"
MEMBER_PARTITION_COL = "_member_place"

Levels = Mapping[str, Sequence[str]]


def repartition_by_member(
    df: DataFrame, member: str, growth_factor: int, by: Sequence[str] = ()
) -> DataFrame:
    """Repartition by a hash of ``member`` and ``by``, added as ``MEMBER_PARTITION_COL``.

    The input should be pre-aggregated to one row per member and dimension combination. Rows with
    a null member are spread across partitions to avoid skew.
    """
    partition_key = F.when(F.isnull(member), F.xxhash64(*df.columns)).otherwise(
        F.xxhash64(member, *by)
    )
    return repartition_by_keys(
        df.withColumn(MEMBER_PARTITION_COL, partition_key),
        [MEMBER_PARTITION_COL],
        growth_factor,
    )


def aggregate_levels(
    df: DataFrame,
    levels: Levels,
    measures: Sequence[Column],
    by: Sequence[str] = (),
    member: str | None = None,
) -> DataFrame:
    """Aggregate at every level in one pass, labelling each row with its ``aggregation_level``.

    ``levels`` maps level names to the string dimensions they group by; rolled-up dimensions are
    set to ``Overall``. The ``by`` columns are grouped on at every level.

    If ``member`` is given, the input is pre-aggregated to one row per member and group, summing
    all remaining columns, so a plain count of ``member`` is an exact distinct count. The shuffle
    then happens before the rows are exploded per level, and is skipped if
    ``repartition_by_member`` has already been applied.
    """
    dimensions = list(
        dict.fromkeys(name for level_dims in levels.values() for name in level_dims)
    )

    def grouping_id(level_dims: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in level_dims
        )

    rollup_mask = F.col("_rolled_up")
    level_name = first_matching_label(
        (name, rollup_mask == grouping_id(level_dims))
        for name, level_dims in levels.items()
    )
    dimension_labels = {
        name: F.expr(
            f"if(getbit(_rolled_up, {bit}) = 1, '{ROLLUP_PLACEHOLDER}', {name})"
        )
        for bit, name in enumerate(reversed(dimensions))
    }
    if member:
        if MEMBER_PARTITION_COL not in df.columns:
            df = repartition_by_member(df, member, len(levels), by)
        group_cols = [*by, *dimensions, "_rolled_up"]
        sum_cols = df.drop(*group_cols, member, MEMBER_PARTITION_COL).columns
        mart = (
            df.withColumn(
                "_rolled_up", F.explode(F.lit(list(map(grouping_id, levels.values()))))
            )
            .withColumns(dimension_labels)
            .groupBy(*group_cols, member, MEMBER_PARTITION_COL)
            .agg(*(F.sum(name).alias(name) for name in sum_cols))
            .groupBy(*group_cols)
            .agg(*measures)
        )
    else:
        mart = (
            df.groupingSets(
                [[*by, *level_dims] for level_dims in levels.values()], *by, *dimensions
            )
            .agg(F.expr("grouping_id() AS _rolled_up"), *measures)
            .withColumns(dimension_labels)
        )
    remaining_cols = [name for name in mart.columns if name not in (*by, "_rolled_up")]
    return mart.withColumn("aggregation_level", level_name).selectExpr(
        *by, "aggregation_level", *remaining_cols
    )


def build_rollup_levels(dimensions: Mapping[str, str]) -> Levels:
    """Build ROLLUP levels from a mapping of short names to columns, ordered coarse to fine."""
    names = list(dimensions)
    return _build_named_levels(
        dimensions, [names[:size] for size in range(len(names), -1, -1)]
    )


def build_cube_levels(dimensions: Mapping[str, str]) -> Levels:
    """Build CUBE levels, one per dimension subset, from a mapping of short names to columns."""
    sizes = range(len(dimensions), -1, -1)
    return _build_named_levels(
        dimensions,
        [subset for size in sizes for subset in combinations(dimensions, size)],
    )


def _build_named_levels(
    dimensions: Mapping[str, str], subsets: Sequence[Sequence[str]]
) -> Levels:
    return {
        "_".join(subset) or OVERALL_LEVEL: [dimensions[name] for name in subset]
        for subset in subsets
    }
