"""Parquet tables with a declared schema and safely retryable loads.

Each write attempt uses its own staging directory, and existing data is not modified until all new
rows are written. A load that fails or is interrupted while writing leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.session import MAX_CONCURRENT_ACTIONS, run_concurrently
from martkit.sizing import rebalance_by, is_broadcastable
from martkit.sources.constraints import Constraints
from martkit.sources.folders import HadoopPath, ManagedFolder

_STAGING_DIR = "_staging"
_COMPLETE = "_COMPLETE"

# A staged write has a single marker file during publishing, which is renamed to track progress.
_REPLACE_TABLE = "_REPLACE_TABLE"
_REPLACE_PARTITIONS = "_REPLACE_PARTITIONS"
_MOVE = "_MOVE"
_PUBLISHED = "_PUBLISHED"

# Up to this many partitions, writing one file per task and partition is cheaper than a shuffle.
_SMALL_PARTITION_COUNT = 4


class MissingSnapshotError(LookupError):
    """Raised when a requested snapshot was never loaded or is incomplete."""


class UnfinishedMergeError(RuntimeError):
    """Raised when a table must be recovered from an interrupted publish before it can be used."""


@dataclass(frozen=True)
class Table:
    """A single-writer Parquet table, optionally partitioned by one column.

    Partition values must be dates, numbers or strings that need no escaping in a path.
    Writes resolve columns by name and ignore any that are not in the table schema.
    """

    location: HadoopPath
    columns: str
    partition_by: str | None = None
    constraints: Constraints = Constraints()

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table has never been written."""
        self._require_no_open_merge()
        return self._read([self.location] if self.location.exists() else [])

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        self._require_no_open_merge()
        folders = self._existing_partitions(values)
        return (
            self._read(folders, basePath=self.location.path)
            if folders
            else self._read([])
        )

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the distinct partition values in ``rows``."""
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def stored_partitions(self) -> list[str]:
        """Return the values of the existing partition directories as strings."""
        return _list_partition_values(self.location)

    def append(
        self, rows: DataFrame, values: Sequence = (), gather: bool = True
    ) -> None:
        """Append rows. If they span few partitions, list those in ``values`` to skip a shuffle.

        An interrupted append may add only some of its files, and the rest are never added later.
        """
        self.recover()
        stage = self._write_stage(
            self._gathered(self._bind(rows), values, gather), None
        )
        stage.files.move_contents_to(self.location)
        stage.discard()

    def replace(self, rows: DataFrame, gather: bool = True) -> None:
        """Overwrite the table. Unpartitioned tables preserve the input's layout and order.

        Disable ``gather`` to skip the shuffle if each task can fill a file for every partition.
        """
        self.stage(rows, gather).publish()

    def stage(self, rows: DataFrame, gather: bool = True, **options: str) -> Stage:
        """Stage a full overwrite without publishing it. ``options`` go to the Parquet writer."""
        self.recover()
        rows = self._gathered(self._bind(rows), gather=gather)
        return self._write_stage(rows, _REPLACE_TABLE, **options)

    def stage_partitions(
        self, rows: DataFrame, values: Sequence, gather: bool = True
    ) -> Stage:
        """Stage the equivalent of ``replace_partitions`` without publishing it."""
        self.recover()
        rows = self._gathered(self._bind(rows), values, gather)
        stage = self._write_stage(rows, _REPLACE_PARTITIONS)
        self._declare_partitions(stage.files, values)
        return stage

    def replace_partitions(self, rows: DataFrame, values: Sequence = ()) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others in ``values``.

        Spark commits the partitions only after every task succeeds, so a failed load or a
        constraint violation leaves the table unchanged.
        """
        self._require_no_open_merge()
        files_before = [
            (folder, folder.names()) for folder in self._existing_partitions(values)
        ]
        self._overwrite(self._gathered(self._bind(rows), values), "dynamic")
        # File names are unique per write, so an unchanged listing means the partition got no rows.
        for folder, file_names in files_before:
            if folder.names() == file_names:
                self._empty_partition(folder)

    def replace_partition(self, rows: DataFrame, value: object) -> None:
        """Overwrite a single partition. ``rows`` need not include the partition column."""
        self.replace_partitions(
            rows.withColumn(self.partition_by, F.lit(value)), [value]
        )

    def merge(
        self,
        values: Sequence,
        transform: Callable[[DataFrame], DataFrame],
        audit: Callable[[DataFrame], object] | None = None,
        gather: bool = True,
    ) -> None:
        """Rewrite the given partitions by applying ``transform``, which may update and insert rows.

        The result is written once, to staging, and passed to ``audit`` before it is published.
        Disable ``gather`` to skip the shuffle if ``transform`` mostly preserves the partitioning.
        """
        self.recover()
        if not values:
            return
        stage = self.stage_partitions(
            transform(self.read_partitions(values)), values, gather
        )
        stage.publish(audit)

    def recover(self) -> None:
        """Complete any interrupted publish."""
        for folder, marker in self._open_stages():
            self._publish(folder, marker)

    @property
    def _staging(self) -> HadoopPath:
        parent, _, name = self.location.path.rstrip("/").rpartition("/")
        return HadoopPath(self.spark, parent) / _STAGING_DIR / name

    def _write_stage(self, rows: DataFrame, scope: str | None, **options: str) -> Stage:
        stage = Stage(self, ManagedFolder(self._staging, "stage"), scope)
        try:
            self._writer(rows).options(**options).parquet(stage.files.path)
        except Exception:
            stage.discard()
            raise
        return stage

    def _declare_partitions(self, folder: HadoopPath, values: Iterable) -> None:
        for value in values:
            (folder / f"{self.partition_by}={value}").make_folder()

    def _open_stages(self) -> list[tuple[HadoopPath, str]]:
        folders = [self._staging / name for name in self._staging.names()]
        markers = (_REPLACE_TABLE, _REPLACE_PARTITIONS, _MOVE)
        return [
            (path, name)
            for path in folders
            for name in markers
            if (path / name).exists()
        ]

    def _require_no_open_merge(self) -> None:
        if self._open_stages():
            raise UnfinishedMergeError(f"recover {self.location.path} before using it")

    def _publish(self, stage_dir: HadoopPath, marker: str) -> None:
        """Truncate the data being replaced and move in staged files. Each step is idempotent."""
        files_dir = stage_dir / Stage.FILES
        if marker == _REPLACE_TABLE:
            self._overwrite(self._read([]), "static")
        elif marker == _REPLACE_PARTITIONS:
            partition_dirs = self._existing_partitions(
                _list_partition_values(files_dir)
            )
            run_concurrently(
                self.spark,
                *(partial(self._empty_partition, path) for path in partition_dirs),
            )
        if marker != _MOVE:
            (stage_dir / marker).move_to(stage_dir / _MOVE)
        if files_dir.exists():
            files_dir.move_contents_to(self.location)
        (stage_dir / _MOVE).move_to(stage_dir / _PUBLISHED)

    def _empty_partition(self, folder: HadoopPath) -> None:
        self._read([]).drop(self.partition_by).write.parquet(
            folder.path, mode="overwrite"
        )

    def _read(self, folders: Sequence[HadoopPath], **options: str) -> DataFrame:
        reader = self.spark.read.schema(self.columns).options(**options)
        return reader.parquet(*(folder.path for folder in folders)).to(self.schema)

    def _bind(self, rows: DataFrame) -> DataFrame:
        rows = self.constraints.enforce(rows)
        missing = set(self.schema.names) - set(rows.columns)
        if missing:
            raise ValueError(
                f"rows for {self.location.path} lack the columns {sorted(missing)}"
            )
        return rows.to(self.schema)

    def _gathered(
        self, rows: DataFrame, values: Sequence = (), gather: bool = True
    ) -> DataFrame:
        if (
            not gather
            or self.partition_by is None
            or 0 < len(values) <= _SMALL_PARTITION_COUNT
        ):
            return rows
        return rebalance_by(rows, self.partition_by)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return (
            rows.write.partitionBy(self.partition_by)
            if self.partition_by
            else rows.write
        )

    def _overwrite(self, rows: DataFrame, scope: str) -> None:
        writer = self._writer(rows).option("partitionOverwriteMode", scope)
        writer.parquet(self.location.path, mode="overwrite")

    def _partition(self, value: object) -> HadoopPath:
        return self.location / f"{self.partition_by}={value}"

    def _existing_partitions(self, values: Iterable) -> list[HadoopPath]:
        return [folder for folder in map(self._partition, values) if folder.exists()]


@dataclass(frozen=True)
class Stage:
    """Data that is fully written to staging but not yet visible to the table's readers."""

    FILES = "files"

    table: Table
    folder: ManagedFolder
    scope: str | None

    @property
    def files(self) -> HadoopPath:
        return self.folder / self.FILES

    def read(self) -> DataFrame:
        return self.table._read([self.files])

    def discard(self) -> None:
        self.folder.remove()

    def publish[T](self, audit: Callable[[DataFrame], T] | None = None) -> T | None:
        """Run ``audit`` on the staged rows, publish them unless it raises, and return its result.

        If publishing is interrupted, reads fail until the table's next load or ``recover`` call.
        """
        try:
            audit_result = audit(self.read()) if audit else None
        except Exception:
            self.discard()
            raise
        if self.table.location.exists():
            (self.folder / self.scope).touch()
            self.table._publish(self.folder, self.scope)
        else:
            self.files.move_contents_to(self.table.location)
        self.discard()
        return audit_result


def stage_and_publish_all(spark: SparkSession, *stage_fns: Callable[[], Stage]) -> None:
    """Stage several writes concurrently and publish them only if all succeed."""
    stages = []

    def run_stage_fn(stage_fn: Callable[[], Stage]) -> None:
        stages.append(stage_fn())

    try:
        run_concurrently(
            spark, *(partial(run_stage_fn, stage_fn) for stage_fn in stage_fns)
        )
    except Exception:
        for stage in stages:
            stage.discard()
        raise
    for stage in stages:
        stage.publish()


class SnapshotTable(Table):
    """A table with one full snapshot per period, each with a completion marker once written."""

    def write_snapshot(self, rows: DataFrame, period: object) -> None:
        """Write the snapshot for one period, leaving other periods unchanged."""
        self.replace_partition(rows, period)
        self._declare_partitions(self.location, [period])

    def rebuild(self, rows: DataFrame, last_period: object) -> None:
        """Overwrite the table with the snapshots for all periods through ``last_period``.

        In a large backfill, each task has enough rows to fill a file for every period. The rows,
        already multiplied by the number of periods, are therefore written without another shuffle.
        """
        stage = self.stage(rows, gather=is_broadcastable(rows))
        self._declare_partitions(
            stage.files, {*_list_partition_values(stage.files), str(last_period)}
        )
        stage.publish()

    def has_snapshot(self, period: object) -> bool:
        return (self._partition(period) / _COMPLETE).exists()

    def snapshot(self, period: object) -> DataFrame:
        """Read the snapshot for one period. An incomplete snapshot is treated as missing."""
        if not self.has_snapshot(period):
            raise MissingSnapshotError(
                f"{self.location.path} has no snapshot for {period}"
            )
        return self.read_partitions([period])

    def periods(self) -> list[str]:
        """Return the periods that have a complete snapshot, as strings."""
        return [
            period for period in self.stored_partitions() if self.has_snapshot(period)
        ]

    def read(self) -> DataFrame:
        """Read all complete snapshots."""
        return self.read_partitions(self.periods())

    def _declare_partitions(self, folder: HadoopPath, values: Iterable) -> None:
        markers = [
            folder / f"{self.partition_by}={value}" / _COMPLETE for value in values
        ]
        with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
            list(pool.map(HadoopPath.touch, markers))


def _list_partition_values(folder: HadoopPath) -> list[str]:
    return [name.partition("=")[2] for name in folder.names() if "=" in name]
