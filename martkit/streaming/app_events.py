"""Exactly-once ingestion of app events into the event log used for experiment analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martkit.functions.properties import parse_property_map
from martkit.sources.tables import Table
from martkit.sources.warehouse import Warehouse
from martkit.streaming.files import FileStream


def event_log_table(warehouse: Warehouse) -> Table:
    """Return the app event log table.

    ``metadata_digest`` hashes the raw metadata to distinguish events whose parsed maps are equal.
    """
    columns = """
        user_id string, event_name string, event_value string, metadata map<string, string>,
        event_ts timestamp_ntz, metadata_digest binary"""
    return warehouse.table("app_event_log", columns)


def _append_events(warehouse: Warehouse, events: DataFrame) -> DataStreamWriter:
    # Spark's file sink keeps a commit log, so readers see only committed files.
    parsed_df = events.withColumn("metadata_digest", F.unhex(F.md5("metadata")))
    parsed_df = parsed_df.withColumn("metadata", parse_property_map(F.col("metadata")))
    path = event_log_table(warehouse).location.path
    return parsed_df.writeStream.format("parquet").option("path", path)


EVENT_LOG = FileStream("event_log", "app_events", _append_events)


def event_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream and return all app events with price and item extracted from metadata."""
    warehouse = Warehouse.scratch(spark, data_dir)
    EVENT_LOG.replay(warehouse)
    events_df = event_log_table(warehouse).read()
    return events_df.selectExpr(
        "* EXCEPT (metadata, metadata_digest)",
        "array_size(map_keys(metadata)) AS metadata_keys",
        "metadata['price'] AS price",
        "metadata['item_name'] AS item_name",
    )
