"""Merge-on-read tables with one row per key, supporting upserts without a full rewrite."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.dedup import get_latest_per_key
from martkit.sizing import is_broadcastable
from martkit.sources.tables import Table

VERSION_COLUMN = "version"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table in which each upsert appends a partition containing only changed rows.

    Reads return the latest row per key. The table is compacted into a single partition once it has
    more than ``max_versions`` partitions.
    """

    versions: Table
    key: str
    max_versions: int = 32

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally limited to the keys in ``filter_df``.

        A small key set is broadcast to filter rows during the scan, avoiding a full table shuffle.
        """
        df = self.versions.read()
        if filter_df is not None:
            keys_df = filter_df.select(self.key).distinct()
            df = df.join(
                F.broadcast(keys_df) if is_broadcastable(keys_df) else keys_df,
                self.key,
                "left_semi",
            )
        if len(self.versions.stored_partitions()) > 1:
            df = get_latest_per_key(df, [self.key], VERSION_COLUMN)
        return df.select(self.versions.schema.names).drop(VERSION_COLUMN)

    def upsert(
        self, batch_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``merge_fn`` to the current rows for the batch's keys and write new or changed rows.

        ``merge_fn`` must be idempotent so that an interrupted upsert can be safely retried.
        """
        self.versions.recover()
        existing_versions = [
            int(version) for version in self.versions.stored_partitions()
        ]
        next_version = max(existing_versions, default=0) + 1
        current_df = self.read(batch_df)
        changed_df = merge_fn(current_df).select(current_df.columns)
        if existing_versions:
            changed_df = changed_df.subtract(current_df)
        self.versions.append(
            changed_df.withColumn(VERSION_COLUMN, F.lit(next_version)), [next_version]
        )
        if len(self.versions.stored_partitions()) > self.max_versions:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a single partition containing only the latest row per key."""
        self.versions.recover()
        self.versions.replace(
            self.read().withColumn(VERSION_COLUMN, F.lit(0)), gather=False
        )
