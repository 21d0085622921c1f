"""Tables registered in the session catalog, as required for SQL access and bucketed joins."""

import secrets
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sizing import rebalance_by
from martkit.sources.folders import HadoopPath
from martkit.sources.scratch import materialize, release_materialized

# Hadoop's output committer stages files under this attempt ID and commits everything found there.
_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing spec. Tables with the same spec join on the column without a shuffle."""

    count: int
    column: str


@dataclass(frozen=True)
class CatalogTable:
    """An external Parquet table. ``columns`` is a DDL schema and may include ``DEFAULT`` clauses."""

    name: str
    location: HadoopPath
    columns: str
    partition_by: str | None = None
    buckets: BucketSpec | None = None

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    def create(self) -> None:
        """Create the table if it does not exist, recovering any partitions already in storage."""
        if self.spark.catalog.tableExists(self.name):
            return
        location_existed = self.location.exists()
        self.location.make_folder()
        clauses = [
            f"CREATE TABLE {self.name} ({self.columns}) USING parquet",
            "OPTIONS (partitionOverwriteMode 'static')",
        ]
        if self.partition_by:
            clauses.append(f"PARTITIONED BY ({self.partition_by})")
        if self.buckets:
            clauses.append(f"CLUSTERED BY ({self.buckets.column})")
            clauses.append(f"INTO {self.buckets.count} BUCKETS")
        self.spark.sql(
            " ".join([*clauses, "LOCATION :path"]), {"path": self.location.path}
        )
        if location_existed and self.partition_by:
            self.spark.catalog.recoverPartitions(self.name)

    def drop(self) -> None:
        """Drop the table from the catalog without deleting its data files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def recreate(self, df: DataFrame) -> None:
        """Drop and recreate the table, possibly with a new bucket spec, and load ``df`` into it."""
        write_fn = self.replace if self.location.exists() else self.append
        self.drop()
        self.create()
        write_fn(df)

    def read(self) -> DataFrame:
        """Read the table, first registering it if an earlier application wrote its files."""
        if self.location.exists():
            self.create()
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. Missing columns get their default values."""
        self._insert(f"INTO {self.name}", df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._overwrite(self.name, df)

    def replace_partition(self, df: DataFrame, partition_value: object) -> None:
        """Overwrite one partition with ``df``, which must not include the partition column."""
        self._overwrite(
            f"{self.name} PARTITION ({self.partition_by} = :value)", df, partition_value
        )

    def _overwrite(
        self, target: str, df: DataFrame, partition_value: object = None
    ) -> None:
        """Overwrite ``target``, materializing ``df`` first if the table location is not empty.

        Spark clears the target before writing, so a failure computing ``df`` would otherwise lose data.
        """
        staged_df = materialize(df) if self.location.names() else None
        self._insert(
            f"OVERWRITE {target}",
            df if staged_df is None else staged_df,
            partition_value,
        )
        if staged_df is not None:
            release_materialized(staged_df)

    def _insert(
        self, target: str, df: DataFrame, partition_value: object = None
    ) -> None:
        if self.buckets:
            # Cluster by bucket and partition so that each task does not write a file to all of them.
            bucket_id = F.expr(
                f"pmod(hash({self.buckets.column}), {self.buckets.count})"
            )
            partition_cols = (
                [self.partition_by] if self.partition_by in df.columns else []
            )
            df = df.withColumn("_file", F.hash(bucket_id, *partition_cols))
            df = rebalance_by(df, "_file").drop("_file")
        # Use a random attempt ID to avoid committing files left over from an interrupted write.
        self.spark.conf.set(_ATTEMPT_SETTING, str(secrets.randbits(30) + 1))
        sql_args = None if partition_value is None else {"value": partition_value}
        self.spark.sql(
            f"INSERT {target} BY NAME SELECT * FROM {{rows}}", sql_args, rows=df
        )
