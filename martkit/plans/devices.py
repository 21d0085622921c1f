"""User-to-device mappings, built from a staged aggregate shared by several jobs.

All hits from signed-in users are included, regardless of event time. Device ids derive from the
user agent, so they are heavily skewed; the list tables split a hot key across several rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.lists import concat_member_lists, collect_member_lists
from martkit.plans.weblog import filter_signed_in, join_device_attributes
from martkit.sources.catalog import CatalogTable
from martkit.sources.raw import RawTables
from martkit.sources.scratch import cached
from martkit.sources.tables import Table
from martkit.sources.warehouse import Warehouse

DEFAULT_DS = "2023-01-01"


def staging_table(warehouse: Warehouse) -> CatalogTable:
    schema = """
        user_id string, device_id string, event_counts bigint, host_array array<string>,
        ds string"""
    return warehouse.catalog_table("user_device_staging", schema, "ds")


def user_devices_table(warehouse: Warehouse) -> Table:
    schema = "user_id string, list_part bigint, devices array<string>, max_hits bigint"
    return warehouse.table("devices_per_user", schema)


def device_users_table(warehouse: Warehouse) -> Table:
    schema = (
        "device_id string, device_type string, list_part bigint, users array<string>"
    )
    return warehouse.table("users_per_device", schema)


def aggregate_device_usage(raw: RawTables) -> DataFrame:
    """Aggregate hits and distinct hosts per user and device. A null device id is its own group."""
    grouped = filter_signed_in(raw.read("web_events")).groupBy("user_id", "device_id")
    return grouped.agg(
        F.expr("count(*) AS event_counts"),
        F.expr("sort_array(collect_set(host)) AS host_array"),
    )


def stage_usage(warehouse: Warehouse, ds: str) -> None:
    """Stage the output of ``aggregate_device_usage``, overwriting only the ``ds`` partition."""
    table = staging_table(warehouse)
    table.create()
    table.replace_partition(aggregate_device_usage(warehouse.raw), ds)


def read_staged_usage(warehouse: Warehouse, ds: str) -> DataFrame:
    """Read the ``ds`` partition of the usage staged by this or an earlier Spark application."""
    return staging_table(warehouse).read().where(F.col("ds") == ds)


def load_device_lists(warehouse: Warehouse, ds: str | None = None) -> None:
    """Overwrite both list tables from staging partition ``ds``, or one scan of the hits if None."""
    usage = (
        aggregate_device_usage(warehouse.raw)
        if ds is None
        else read_staged_usage(warehouse, ds)
    )
    with cached(usage.drop("host_array")) as cached_usage:
        _write_user_devices(warehouse, cached_usage)
        _write_device_users(warehouse, cached_usage)


def events_aggregated_staging(
    spark: SparkSession, data_dir: str, ds: str = DEFAULT_DS
) -> DataFrame:
    """Stage and return hits and hosts per user and device.

    Unlike a cache, the staging table persists after the job ends.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    stage_usage(warehouse, ds)
    return read_staged_usage(warehouse, ds).withColumn(
        "host_array", F.array_join("host_array", ",")
    )


def devices_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's devices and the hit count on their most-used device."""
    warehouse = Warehouse.scratch(spark, data_dir)
    _write_user_devices(warehouse, aggregate_device_usage(warehouse.raw))
    by_user = user_devices_table(warehouse).read().groupBy("user_id")
    return by_user.agg(
        F.expr("max(max_hits) AS max_hits"),
        F.expr("sum(size(devices)) AS device_count"),
        concat_member_lists("devices").alias("devices"),
    )


def users_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users of each known device as a comma-separated string."""
    warehouse = Warehouse.scratch(spark, data_dir)
    _write_device_users(warehouse, aggregate_device_usage(warehouse.raw))
    by_device = device_users_table(warehouse).read().groupBy("device_id", "device_type")
    return by_device.agg(
        F.expr("sum(size(users)) AS user_count"),
        concat_member_lists("users").alias("users"),
    )


def device_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distributions of devices per user and users per known device.

    These show how reliable a device id is as a proxy for a user, which guest traffic relies on.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    load_device_lists(warehouse)
    users = user_devices_table(warehouse).read()
    devices = device_users_table(warehouse).read()
    return (
        users.selectExpr("'user'", "user_id", "size(devices)")
        .union(devices.selectExpr("'device'", "device_id", "size(users)"))
        .toDF("side", "id", "links")
        .groupBy("side", "id")
        .agg(F.expr("sum(links) AS links"))
        .groupBy("side", "links")
        .agg(F.expr("count(*) AS entities"))
    )


def _write_user_devices(warehouse: Warehouse, usage: DataFrame) -> None:
    max_hits = F.expr("max(event_counts) AS max_hits")
    device_lists = collect_member_lists(
        usage, ["user_id"], "device_id", "devices", max_hits
    )
    user_devices_table(warehouse).replace(device_lists)


def _write_device_users(warehouse: Warehouse, usage: DataFrame) -> None:
    user_lists = collect_member_lists(
        usage.where("device_id IS NOT NULL"), ["device_id"], "user_id", "users"
    )
    known_devices = join_device_attributes(
        user_lists, warehouse.raw, ["device_type"], "inner"
    )
    device_users_table(warehouse).replace(known_devices)
