"""Materialization of intermediate tables for multi-step operators."""

from pyspark.sql import DataFrame

from martkit.session import setting
from martkit.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet options for tables of hashes, which gain nothing from dictionary encoding or compression.
INCOMPRESSIBLE = {"parquet.enable.dictionary": "false", "compression": "none"}


def store(rows: DataFrame, **options: str) -> DataFrame:
    """Write the DataFrame to the shared checkpoint folder and read it back.

    The table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    Joins between stored tables also have the simple plan that Spark's skew join handling requires.
    """
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP, "true"):
        return materialize(rows, **options)
