"""Skew-safe running aggregates over ordered groups.

A standard window sorts each group in a single task. Here, skewed groups are first split into
consecutive slices. Windows then run within each slice, and one summary row per slice propagates
state from earlier slices to later ones. Groups that are not skewed are not split.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martkit.operators.joins import join_dimension
from martkit.sizing import estimate_size_bytes
from martkit.sources.scratch import cached, materialize

SLICE_COLUMN = "_slice"
SLICE_ROWS_CONF = "spark.martkit.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# Assumed row size, used to detect without a scan that the input roughly fits in one slice.
_STORED_BYTES_PER_ROW = 16

# Expected number of split points in a group of the configured size. Groups with fewer aren't split.
_SPLITS_PER_OVERSIZED_SLICE = 8

# Split points are looked up in a tree with this average fan-out. Each level appends the child
# index to the slice ID, using a fixed number of bits.
_FAN_OUT = 32
_BITS_PER_LEVEL = 10


def get_max_slice_rows(df: DataFrame) -> int:
    """Return the session's limit on the number of rows of one group that a task should sort."""
    return int(df.sparkSession.conf.get(SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS)))


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Split groups with more than about ``spark.martkit.sliceRows`` positions into slices.

    If any group is skewed, the result has an extra ``SLICE_COLUMN``. It increases with
    ``order_col``, is equal for equal values, and is null for groups that were not split.

    Split points are sampled from ``order_col`` by hash, so they follow the data distribution and
    are deterministic across task retries. Sparser samples form the upper levels of a skip list,
    which assigns each row to its slice in one or a few joins. No rows are dropped.
    """
    max_rows = get_max_slice_rows(df)
    if estimate_size_bytes(df) <= max_rows * _STORED_BYTES_PER_ROW:
        return df
    sample_interval = max(max_rows // _SPLITS_PER_OVERSIZED_SLICE, 1)

    def is_split_point(level: int) -> str:
        return (
            f"xxhash64(_group, {order_col}) % {sample_interval * _FAN_OUT**level} = 0"
        )

    tagged = df.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _group")
    with cached(
        tagged.where(is_split_point(0)).selectExpr("_group", order_col)
    ) as candidates:
        skewed_groups = (
            candidates.groupBy("_group")
            .count()
            .where(f"count >= {_SPLITS_PER_OVERSIZED_SLICE}")
        )
        largest_group = skewed_groups.orderBy(F.desc("count")).first()
        if largest_group is None:
            return df
        roots = materialize(skewed_groups.selectExpr("_group", f"0L AS {SLICE_COLUMN}"))
        tagged = join_dimension(tagged, roots, ["_group"])
        split_points = join_dimension(candidates.distinct(), roots, ["_group"], "inner")
        for level in reversed(
            range(math.ceil(math.log(largest_group["count"], _FAN_OUT)))
        ):
            nodes = split_points.where(is_split_point(level)).groupBy(
                "_group", SLICE_COLUMN
            )
            nodes = materialize(
                nodes.agg(F.sort_array(F.collect_list(order_col)).alias("_cuts"))
            )
            tagged, split_points = _assign_subslices(
                tagged, nodes, order_col
            ), _assign_subslices(split_points, nodes, order_col)
    return tagged.selectExpr(*df.columns, SLICE_COLUMN)


def get_slice_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the columns that identify a slice in the output of ``split_skewed_groups``."""
    return [*keys, SLICE_COLUMN] if SLICE_COLUMN in df.columns else list(keys)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the rows that strictly precede each row in its group.

    ``sums`` defines running totals, which are zero on the first row. ``latest`` defines last
    non-null values. Keys must be non-null, and ``order_cols`` must be unique within each group.
    """
    sums, latest = sums or {}, latest or {}
    df = split_skewed_groups(df, keys, order_cols[0])
    slice_keys = get_slice_keys(df, keys)
    windowed = df.withColumns(
        _build_preceding_columns(
            sums, latest, Window.partitionBy(*slice_keys).orderBy(*order_cols)
        )
    )
    if SLICE_COLUMN not in slice_keys:
        return windowed

    merged_cols = {name: F.expr(f"{name} + coalesce(_{name}, 0)") for name in sums}
    merged_cols |= {name: F.coalesce(name, f"_{name}") for name in latest}
    joined = windowed.join(
        _aggregate_prior_slices(df, keys, order_cols, sums, latest), slice_keys, "left"
    )
    return (
        joined.withColumns(merged_cols).selectExpr(*windowed.columns).drop(SLICE_COLUMN)
    )


def _aggregate_prior_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, Column],
    latest: Mapping[str, Column],
) -> DataFrame:
    """For each slice, aggregate all earlier slices of its group into ``_<name>`` columns."""
    sort_key = F.struct(*order_cols)
    agg_exprs = [F.sum(value).alias(f"_{name}") for name, value in sums.items()]
    for name, value in latest.items():
        agg_exprs.append(
            F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(f"_{name}")
        )
    slices = (
        df.where(f"{SLICE_COLUMN} IS NOT NULL")
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*agg_exprs)
    )
    return slices.withColumns(
        _build_preceding_columns(
            {f"_{name}": F.col(f"_{name}") for name in sums},
            {f"_{name}": F.col(f"_{name}") for name in latest},
            Window.partitionBy(*keys).orderBy(SLICE_COLUMN),
        )
    )


def _build_preceding_columns(
    sums: Mapping[str, Column], latest: Mapping[str, Column], window: WindowSpec
) -> dict[str, Column]:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    totals = {
        name: F.zeroifnull(F.sum(value).over(preceding)) for name, value in sums.items()
    }
    return totals | {
        name: F.last(value, True).over(preceding) for name, value in latest.items()
    }


def _assign_subslices(df: DataFrame, nodes: DataFrame, order_col: str) -> DataFrame:
    """Assign each row to a subslice by binary search over its slice's sorted split points."""
    steps = ", ".join(str(1 << bit) for bit in reversed(range(_BITS_PER_LEVEL)))
    search_step = (
        f"(n, step) -> if(get(_cuts, n + step - 1) <= {order_col}, n + step, n)"
    )
    child_index = f"if(_cuts IS NULL, 0, aggregate(array({steps}), 0, {search_step}))"
    subslice_id = F.expr(
        f"shiftleft({SLICE_COLUMN}, {_BITS_PER_LEVEL}) + {child_index}"
    )
    return (
        join_dimension(df, nodes, ["_group", SLICE_COLUMN])
        .withColumn(SLICE_COLUMN, subslice_id)
        .drop("_cuts")
    )
