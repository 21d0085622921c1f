"""Join operators that handle data skew from hot keys."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.sizing import is_broadcastable, get_shuffle_partitions

_SAMPLE_FRACTION = 0.01

# Salt buckets are hash-partitioned, so keep each small enough for several to share a task.
_SALTS_PER_TASK = 4

_BITMAP_FILTER_WORDS = 1 << 18


class SkewSafeJoin:
    """Wraps the large side of one or more equi-joins on the same join keys.

    The other side is broadcast if it is small. Otherwise, each hot key is salted across several
    tasks, and the other side's rows for that key are replicated for each salt. Spark's built-in
    skew join handling is not sufficient because it is skipped when the other side is an aggregate.

    ``like`` is an optional DataFrame with the same keys that is cheaper to sample for hot keys.
    """

    def __init__(
        self, facts: DataFrame, keys: Sequence[str], like: DataFrame | None = None
    ) -> None:
        self._facts = facts
        self._keys = list(keys)
        self._like = facts if like is None else like

    @property
    def is_skewed(self) -> bool:
        return self._hot_keys is not None

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``other`` with an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would repeat the copied rows")
        if is_broadcastable(other):
            return self._facts.join(F.broadcast(other), self._keys, how)
        if self._hot_keys is None:
            return self._facts.join(other, self._keys, how)
        # Salt by input partition ID: it spreads even identical rows and is stable on task retries.
        facts = self._salted(
            self._facts, "pmod(spark_partition_id(), coalesce(_salts, 1))"
        )
        other = self._salted(other, "explode(sequence(0, coalesce(_salts, 1) - 1))")
        return facts.join(other, [*self._keys, "_salt"], how).drop("_salt")

    def _salted(self, df: DataFrame, salt_sql: str) -> DataFrame:
        is_hot = self._key_hash == F.col("_hot_key")
        tagged = df.join(F.broadcast(self._hot_keys), is_hot, "left")
        return tagged.withColumn("_salt", F.expr(salt_sql)).drop("_hot_key", "_salts")

    @cached_property
    def _key_hash(self) -> Column:
        return _hash_join_keys(self._facts, self._keys)

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        """The hash and salt count of each key with more rows than an average shuffle partition.

        There are always fewer hot keys than shuffle partitions. They are detected from a sample,
        which affects only partitioning and never the join result.
        """
        if is_broadcastable(self._like):
            return None
        num_partitions = get_shuffle_partitions(self._facts)
        key_hashes = self._like.select(self._key_hash.alias("key"))
        counts = key_hashes.sample(_SAMPLE_FRACTION, seed=0).rollup("key").count()
        top_counts = dict(
            counts.orderBy(F.desc("count")).limit(num_partitions + 1).collect()
        )
        total = top_counts.pop(None, 0)
        hot_key_rows = [
            f"({key}L, {math.ceil(_SALTS_PER_TASK * num_partitions * count / total)})"
            for key, count in top_counts.items()
            if count * num_partitions > total
        ]
        if not hot_key_rows:
            return None
        return self._facts.sparkSession.sql(
            f"VALUES {', '.join(hot_key_rows)} AS hot(_hot_key, _salts)"
        )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension, broadcasting it if small and salting hot keys otherwise."""
    return SkewSafeJoin(facts, keys, like).join(dimension, how)


def has_hot_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any key has more rows than an average shuffle partition."""
    return SkewSafeJoin(df, keys).is_skewed


def should_range_partition(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the input is large and balanced enough to range-partition unaggregated."""
    return not is_broadcastable(df) and not has_hot_keys(df, keys)


def with_group_aggregate(
    df: DataFrame, keys: Sequence[str], agg_sql: str, into: str
) -> DataFrame:
    """Add a column with a SQL aggregate computed over all rows that share the same non-null keys.

    A window needs only one shuffle but sends each group to a single task, so it is used only for
    small inputs.
    """
    if is_broadcastable(df):
        return df.selectExpr(
            "*", f"{agg_sql} OVER (PARTITION BY {', '.join(keys)}) AS {into}"
        )
    aggregated = df.groupBy(*keys).agg(F.expr(f"{agg_sql} AS {into}"))
    return join_dimension(df, aggregated, keys, "inner").selectExpr(*df.columns, into)


def prefilter_by_hash(
    df: DataFrame, lookup_hashes: DataFrame, hash_col: str, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose hash may be in ``lookup_hashes``, without shuffling ``df``.

    The lookup hashes are aggregated into a fixed-size broadcast bitmap, similar to a Bloom filter.
    The false positive rate grows with the number of hashes, so an exact join must follow. With
    ``left_anti``, returns the remaining rows, which are guaranteed not to match.
    """
    word_index_sql = f"shiftright({hash_col}, 6) & {_BITMAP_FILTER_WORDS - 1}"
    mask_sql = f"shiftleft(1L, int({hash_col} & 63))"
    bitmap = lookup_hashes.groupBy(F.expr(f"{word_index_sql} AS _word")).agg(
        F.expr(f"bit_or({mask_sql}) AS _bits")
    )
    is_set = F.expr(f"_word = ({word_index_sql}) AND _bits & {mask_sql} != 0")
    return df.join(F.broadcast(bitmap), is_set, how)


def find_new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    in_ranges: bool = False,
) -> DataFrame:
    """Return the distinct incoming rows whose keys are not in ``existing``, using null-safe equality.

    A large existing table is prefiltered by key hash during the scan, so only candidate matches are
    shuffled. If ``incoming`` has only key columns, its rows are then shuffled once, and
    ``in_ranges`` range-partitions the result by key.
    """
    if not is_broadcastable(existing):
        key_hash = _hash_join_keys(incoming, keys).alias("_hash")
        incoming_hashes = incoming.select(key_hash)
        existing = existing.select(*keys, key_hash)
        if is_broadcastable(incoming):
            existing = existing.join(F.broadcast(incoming_hashes), "_hash", "left_semi")
        else:
            matched_hashes = incoming_hashes.distinct().join(
                existing.select("_hash"), "_hash", "left_semi"
            )
            existing = prefilter_by_hash(existing, matched_hashes, "_hash")
    if set(keys) != set(incoming.columns):
        existing_keys = existing.selectExpr(
            *(f"{key} AS _stored_{key}" for key in keys)
        )
        join_condition = F.expr(
            " AND ".join(f"{key} <=> _stored_{key}" for key in keys)
        )
        return incoming.distinct().join(existing_keys, join_condition, "left_anti")
    combined = incoming.selectExpr("*", "false AS _seen")
    combined = combined.unionByName(existing.selectExpr(*keys, "true AS _seen"))
    if in_ranges:
        combined = combined.repartitionByRange(*keys)
    flagged = combined.groupBy(*incoming.columns).agg(F.expr("bool_or(_seen) AS _seen"))
    return flagged.where("NOT _seen").drop("_seen")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target``, matching rows on non-null keys.

    For matched rows, the columns in ``update`` (all by default) are overwritten, even with nulls.
    """
    keys = list(keys)
    if update is None:
        return target.join(source, keys, "left_anti").unionByName(
            source.select(target.columns)
        )
    value_cols = [name for name in target.columns if name not in keys]
    old = target.select(*keys, F.struct(*value_cols).alias("old"))
    new = source.select(*keys, F.struct(*value_cols).alias("new"))
    merge_exprs = [
        f"coalesce({'new, old' if name in update else 'old, new'}).{name} AS {name}"
        for name in value_cols
    ]
    return old.join(new, keys, "full").selectExpr(*keys, *merge_exprs)


def _hash_join_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in ``df`` so that both sides hash identically."""
    return F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys))
