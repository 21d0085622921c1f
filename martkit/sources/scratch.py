"""Helpers for caching intermediate results or materializing them to scratch storage."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from martkit.sizing import is_broadcastable
from martkit.sources.folders import HadoopPath, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a new scratch directory under ``spark.checkpoint.dir``, deleted on application exit.

    A checkpoint directory is required except in local mode, which falls back to the system temp
    directory.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = Path(tempfile.gettempdir()).as_uri()
    if root not in _application_folders:
        folder = ManagedFolder(HadoopPath(spark, root), "martkit")
        folder.remove_at_exit()
        _application_folders[root] = folder.path
    return ManagedFolder(HadoopPath(spark, _application_folders[root]), prefix)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to scratch storage with the given Parquet ``options`` and read them back.

    This truncates lineage, tolerates executor loss and gives later joins accurate size statistics.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    rows.write.options(**options).parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch files of ``materialize`` results, which must not be read afterwards.

    DataFrames that were not returned by ``materialize`` are ignored.
    """
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless the input is small enough that recomputing it is cheaper."""
    return rows if is_broadcastable(rows) else materialize(rows)


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and also return the named metrics observed during the write."""
    observation = Observation()
    return materialize(rows.observe(observation, *metrics)), observation.get


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()
