"""Access to a job's raw inputs and output tables."""

from __future__ import annotations

import atexit
import hashlib
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import SparkSession

from martkit.session import run_concurrently
from martkit.sources.catalog import BucketSpec, CatalogTable
from martkit.sources.constraints import Constraints
from martkit.sources.csv import write_csv
from martkit.sources.folders import HadoopPath, ManagedFolder
from martkit.sources.keyed import VERSION_COLUMN, KeyedTable
from martkit.sources.raw import RawTables
from martkit.sources.scratch import create_scratch_folder
from martkit.sources.tables import SnapshotTable, Table


@dataclass(frozen=True)
class Warehouse:
    """The raw tables and a root directory with one subdirectory per modelled table."""

    raw: RawTables
    root: HadoopPath
    is_scratch: bool = False

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str, root: str) -> Warehouse:
        """Open a persistent warehouse at ``root``, whose state carries over between loads."""
        return cls(RawTables(spark, data_dir), HadoopPath(spark, root).qualified())

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Create an empty warehouse in the session's scratch space."""
        return cls(
            RawTables(spark, data_dir),
            create_scratch_folder(spark, "warehouse").qualified(),
            True,
        )

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    def seeing(self, raw_table: str, condition: str) -> Warehouse:
        """Return a view of this warehouse with ``raw_table`` filtered by a SQL condition."""
        conditions = {**self.raw.conditions, raw_table: condition}
        return replace(self, raw=replace(self.raw, conditions=conditions))

    def export_csv(self, *table_names: str) -> str:
        """Export raw tables as CSV to a new directory, one subdirectory each. Return its path."""
        landing_dir = ManagedFolder(self.root, "landing")
        exports = [
            partial(write_csv, self.raw.read(name), (landing_dir / name).path)
            for name in table_names
        ]
        run_concurrently(self.spark, *exports)
        return landing_dir.path

    def table(
        self,
        name: str,
        columns: str,
        partition_by: str | None = None,
        constraints: Constraints = Constraints(),
    ) -> Table:
        return Table(self.root / name, columns, partition_by, constraints)

    def snapshots(
        self,
        name: str,
        columns: str,
        period_column: str,
        constraints: Constraints = Constraints(),
    ) -> SnapshotTable:
        return SnapshotTable(self.root / name, columns, period_column, constraints)

    def keyed_table(self, name: str, columns: str, key: str) -> KeyedTable:
        return KeyedTable(
            self.table(name, f"{columns}, {VERSION_COLUMN} int", VERSION_COLUMN), key
        )

    def catalog_table(
        self,
        name: str,
        columns: str,
        partition_by: str | None = None,
        buckets: BucketSpec | None = None,
    ) -> CatalogTable:
        """Return a catalog table, creating the warehouse's database if needed.

        Each persistent warehouse has its own database, named from a hash of its root to avoid
        collisions. An application's scratch warehouses share one database, dropped on exit.
        """
        # Use one directory per bucket count, since reading with the wrong count corrupts joins.
        folder = self.root / (f"{name}_{buckets.count}" if buckets else name)
        db_location = (
            self.root.path.rpartition("/")[0] if self.is_scratch else self.root.path
        )
        database = f"martkit_{_short_hash(db_location)}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :home",
            {"home": db_location},
        )
        if self.is_scratch:
            name = f"{name}_{_short_hash(self.root.path)}"
            _drop_at_exit(self.spark, database)
        return CatalogTable(
            f"{database}.{name}", folder, columns, partition_by, buckets
        )


def _short_hash(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()[:12]


@cache
def _drop_at_exit(spark: SparkSession, database: str) -> None:
    @atexit.register
    def drop_database() -> None:
        if spark.sparkContext._jsc is not None:
            spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
