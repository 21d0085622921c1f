"""Ingest raw hits into the warehouse: type casting, validation, auditing and pseudonymisation.

A hit is valid if it has a host, a URL and a parseable event time; empty strings do not count as
missing. Loads never drop rows: unpublished rows are quarantined or held unchanged so that they can
be repaired.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.labels import first_matching_label
from martkit.functions.numbers import to_decimal_literal
from martkit.functions.parsing import parse_time
from martkit.functions.udfs import scalar_udf
from martkit.operators.joins import join_dimension
from martkit.operators.quality import raise_on_failed_checks
from martkit.plans.weblog import filter_signed_in
from martkit.session import run_concurrently
from martkit.sizing import rebalance_by
from martkit.sources.catalog import CatalogTable
from martkit.sources.csv import read_csv_text
from martkit.sources.raw import RAW_COLUMNS, RawTables
from martkit.sources.scratch import materialize
from martkit.sources.tables import Table
from martkit.sources.warehouse import Warehouse

REQUIRED_COLUMNS = ("host", "url", "event_time")
ACCEPTED = "accepted"

# Default value for a null referrer. The misspelling is intentional.
DEFAULT_REFERRER = "unknow"

# Maps each events table grain to its partition column's name, data type and SQL expression.
PARTITION_GRAINS = {
    "year": ("event_year", "int", "year(event_date)"),
    "month": ("event_month", "date", "trunc(event_date, 'month')"),
    "day": ("event_day", "date", "event_date"),
}

_RAW_HIT_SCHEMA = RAW_COLUMNS["web_events"]


def events_table(warehouse: Warehouse, grain: str = "year") -> CatalogTable:
    partition_col, partition_type, _ = PARTITION_GRAINS[grain]
    schema = f"""
        url string, referrer string, browser_family string, os_family string, device_family string,
        host string, event_time timestamp_ntz, event_date date, {partition_col} {partition_type}"""
    return warehouse.catalog_table(f"events_by_{grain}", schema, partition_col)


def typed_table(warehouse: Warehouse) -> Table:
    schema = _RAW_HIT_SCHEMA.replace("event_time string", "event_time timestamp_ntz")
    return warehouse.table("typed_events", schema)


def quarantine_table(warehouse: Warehouse) -> Table:
    return warehouse.table("quarantined_events", f"{_RAW_HIT_SCHEMA}, outcome string")


def published_table(warehouse: Warehouse) -> Table:
    return warehouse.table("published_events", _RAW_HIT_SCHEMA, "load_date")


def held_table(warehouse: Warehouse) -> Table:
    return warehouse.table("held_events", _RAW_HIT_SCHEMA, "load_date")


def pseudonymous_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "pseudonymous_events", _RAW_HIT_SCHEMA.replace(" ip ", " visitor_id ")
    )


def get_validation_outcome() -> Column:
    """Return a column naming the first validation rule a raw hit fails, or ``accepted``."""
    rules = [(f"missing_{name}", F.isnull(name)) for name in REQUIRED_COLUMNS]
    rules.append(("bad_event_time", F.isnull(parse_time(F.col("event_time")))))
    return first_matching_label(rules, ACCEPTED)


def register_views(raw: RawTables) -> tuple[DataFrame, DataFrame]:
    """Register and return temp views of hits with user and device ids, and of distinct devices."""
    events = filter_signed_in(raw.read("web_events")).where("device_id IS NOT NULL")
    devices = raw.read("devices").distinct()
    events.createOrReplaceTempView("identified_events")
    devices.createOrReplaceTempView("known_devices")
    return events, devices


def load_events_from_csv(
    warehouse: Warehouse, landing_dir: str, grain: str = "year"
) -> None:
    """Overwrite the events table from the ``web_events`` and ``devices`` landing CSV files."""
    events = read_csv_text(warehouse.spark, f"{landing_dir}/web_events")
    devices = read_csv_text(warehouse.spark, f"{landing_dir}/devices").selectExpr(
        "device_id",
        "browser_type AS browser_family",
        "os_type AS os_family",
        "device_type AS device_family",
    )
    partition_col, _, partition_expr = PARTITION_GRAINS[grain]
    typed_events = (
        join_dimension(events, devices.distinct(), ["device_id"])
        .withColumn("event_time", parse_time(F.col("event_time")))
        .withColumn("event_date", F.expr("date(event_time)"))
        .withColumn(partition_col, F.expr(partition_expr))
    )
    if grain == "day":
        typed_events = rebalance_by(typed_events, partition_col)
    table = events_table(warehouse, grain)
    table.create()
    table.replace(typed_events.selectExpr(*table.read().columns))


def validate_events(warehouse: Warehouse, strict: bool = False) -> None:
    """Write valid hits to the typed table and invalid hits, unchanged, to the quarantine table.

    With ``strict``, any invalid hit fails the run before anything is written.
    """
    events = warehouse.raw.read("web_events").withColumn(
        "outcome", get_validation_outcome()
    )
    is_valid = F.col("outcome") == ACCEPTED
    if strict:
        raise_on_failed_checks(
            events.groupBy("outcome").count().withColumn("passed", is_valid)
        )
    typed_events = events.where(is_valid).withColumn(
        "event_time", parse_time(F.col("event_time"))
    )
    run_concurrently(
        warehouse.spark,
        lambda: typed_table(warehouse).replace(typed_events),
        lambda: quarantine_table(warehouse).replace(events.where(~is_valid)),
    )


def publish_valid_batches(
    warehouse: Warehouse, day: date | None = None, max_bad_share: float = 0.02
) -> DataFrame:
    """Publish the valid rows of each daily batch that passes the audit, and hold all other rows.

    If ``day`` is given, only that load date is processed. All batches are audited before any row
    is written. Returns the audit result for each batch.
    """
    hits = warehouse.raw.read("web_events").withColumn(
        "is_bad", get_validation_outcome() != ACCEPTED
    )
    if day:
        hits = hits.where(F.col("load_date") == day)
    audit_results = materialize(
        hits.groupBy("load_date")
        .agg(
            F.expr("count(*) AS delivered_rows"), F.expr("count_if(is_bad) AS bad_rows")
        )
        .selectExpr(
            "*",
            f"bad_rows <= delivered_rows * {to_decimal_literal(max_bad_share)} AS passed",
        )
    )
    audited_hits = join_dimension(hits, audit_results, ["load_date"], "inner")
    published = published_table(warehouse)
    held = held_table(warehouse)
    load_dates = published.partitions_of(audit_results)
    run_concurrently(
        warehouse.spark,
        lambda: published.replace_partitions(
            audited_hits.where("passed AND NOT is_bad"), load_dates
        ),
        lambda: held.replace_partitions(
            audited_hits.where("is_bad OR NOT passed"), load_dates
        ),
    )
    return audit_results


def pseudonymise_events(warehouse: Warehouse) -> None:
    """Write all hits with the IP address replaced by its MD5 hash.

    The visitor id is deterministic but not secret: anyone can recompute it from an IP address.
    """
    events = warehouse.raw.read("web_events").withColumn("visitor_id", F.md5("ip"))
    pseudonymous_table(warehouse).replace(events)


def events_csv_ingest(
    spark: SparkSession, data_dir: str, grain: str = "year"
) -> DataFrame:
    """Load and return the typed events table from CSV, preserving every hit and its text values."""
    warehouse = Warehouse.scratch(spark, data_dir)
    landing_dir = warehouse.export_csv("web_events", "devices")
    load_events_from_csv(warehouse, landing_dir, grain)
    return events_table(warehouse, grain).read()


def events_typed_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate hits and count them by load date and outcome (accepted or quarantine reason)."""
    warehouse = Warehouse.scratch(spark, data_dir)
    validate_events(warehouse, strict)
    accepted = (
        typed_table(warehouse)
        .read()
        .selectExpr("load_date", f"'{ACCEPTED}' AS outcome")
    )
    quarantined = quarantine_table(warehouse).read().select("load_date", "outcome")
    outcomes = accepted.union(quarantined)
    return outcomes.groupBy("load_date", "outcome").agg(F.expr("count(*) AS row_count"))


def audited_daily_publish(
    spark: SparkSession, data_dir: str, max_bad_share: float = 0.02
) -> DataFrame:
    """Return each daily batch's audit result with its published and held row counts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    report = publish_valid_batches(warehouse, max_bad_share=max_bad_share)
    outputs = {
        "published_rows": published_table(warehouse),
        "held_rows": held_table(warehouse),
    }
    for count_col, table in outputs.items():
        row_counts = (
            table.read().groupBy("load_date").agg(F.expr(f"count(*) AS {count_col}"))
        )
        report = report.join(row_counts, "load_date", "left")
    return report.fillna(0)


def visitor_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and distinct users per pseudonymous visitor id, without exposing IP addresses."""
    warehouse = Warehouse.scratch(spark, data_dir)
    pseudonymise_events(warehouse)
    by_visitor = pseudonymous_table(warehouse).read().groupBy("visitor_id")
    return by_visitor.agg(
        F.expr("count(*) AS hits"), F.expr("count(DISTINCT user_id) AS users")
    )


def events_device_enrichment(
    spark: SparkSession, data_dir: str, browser_name: Callable[[str], str] = str.upper
) -> DataFrame:
    """Join signed-in hits to known devices, mapping the browser type with a Python UDF.

    ``browser_name`` runs on the device table instead of on every hit. Both inputs stay registered
    as the temp views ``identified_events`` and ``known_devices`` for ad hoc SQL queries.
    """
    events, devices = register_views(RawTables(spark, data_dir))
    mapped_devices = devices.withColumn(
        "browser_type", scalar_udf(browser_name)(F.col("browser_type"))
    )
    return join_dimension(events, mapped_devices, ["device_id"], "inner").selectExpr(
        "user_id",
        "device_id",
        "browser_type",
        "os_type",
        "device_type",
        f"coalesce(referrer, '{DEFAULT_REFERRER}') AS referrer",
        "host",
        "url",
        "event_time",
    )


def device_traffic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signed-in hits and devices by OS and device type using Spark SQL.

    The query binds the DataFrames directly because a concurrent call could replace the temp views.
    """
    events, devices = register_views(RawTables(spark, data_dir))
    query = """
        WITH usage AS (SELECT device_id, count(*) AS hits FROM {events} GROUP BY device_id)
        SELECT os_type, device_type, count(*) AS devices, sum(hits) AS hits
        FROM usage JOIN {devices} USING (device_id)
        GROUP BY os_type, device_type"""
    return spark.sql(query, events=events, devices=devices)
